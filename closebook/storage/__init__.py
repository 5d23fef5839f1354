"""Storage for job outputs: plain Parquet, CSV and JSON folders that are written first and then published."""
