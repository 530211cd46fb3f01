"""Whole jobs built from the operators: model builds, refreshes and published results."""
