"""Storage for job output: plain Parquet tables, resumable loads and tables that support upserts."""
