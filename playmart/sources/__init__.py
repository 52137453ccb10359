"""Data sources and sinks: raw JSON, Parquet folders and the warehouse."""
