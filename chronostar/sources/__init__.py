"""Sources and sinks: register readers and the Parquet warehouse store."""
