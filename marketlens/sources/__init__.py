"""Table schemas, plus readers and writers for Parquet folders, CSV files and stored tables."""
