"""Sources and sinks: CSV files, Parquet layers, data folders and relational databases."""
