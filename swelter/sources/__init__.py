"""Data sources and sinks: Parquet directories, message topics and relational databases."""
