"""Raw table schemas, file readers (CSV, ZIP, text) and the versioned table store."""
