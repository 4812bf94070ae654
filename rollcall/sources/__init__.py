"""Data sources: Parquet tables, subscription and dictionary files, and feed downloads."""
