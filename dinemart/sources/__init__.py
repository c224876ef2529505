"""Data sources and sinks: feed files, Parquet tables and the warehouse catalog."""
