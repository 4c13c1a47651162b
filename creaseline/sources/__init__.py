"""Reading and writing tables: Parquet, CSV and the crash-safe warehouse."""
