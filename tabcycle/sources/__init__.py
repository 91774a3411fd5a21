"""Sources and sinks: CSV files, landing zone downloads, feed responses, file-based tables and SQL databases."""
