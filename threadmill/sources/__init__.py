"""Table sources and sinks: Parquet datasets, JDBC and scratch storage."""
