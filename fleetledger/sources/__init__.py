"""External I/O: Parquet tables, snapshots, locks, SQL databases and HTTP APIs."""
