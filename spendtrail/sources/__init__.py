"""Table schemas, and readers and writers for files, layers and databases."""
