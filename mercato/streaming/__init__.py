"""Structured Streaming versions of the marts and the CSV file loader."""
