"""Data sources and sinks: raw files, Parquet tables, CSV outputs and persisted state."""
