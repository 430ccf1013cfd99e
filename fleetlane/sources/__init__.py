"""Sources and sinks: Parquet table folders, snapshots and raw device messages."""
