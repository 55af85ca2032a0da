"""Table sources and sinks: parquet tables, exported CSV lines, encrypted columns, written results."""
