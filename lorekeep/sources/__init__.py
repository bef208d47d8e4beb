"""Table schemas, readers and writers: Parquet tables, JSON arrays, JSON Lines and DOT text."""
