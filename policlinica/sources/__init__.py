"""Reading and writing the clinic's tables: typed Parquet scans, versioned table sets, database snapshots."""
