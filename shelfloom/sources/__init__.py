"""Data sources and sinks: input tables, raw files, Parquet tables and relational databases."""
