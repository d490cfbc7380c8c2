"""Table, JSON Lines, JSON array, layered Parquet and JDBC sources and sinks."""
