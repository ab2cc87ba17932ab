"""Table I/O: Parquet directories, the desk log and shared scratch storage."""
