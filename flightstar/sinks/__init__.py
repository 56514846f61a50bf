"""Output sinks: published CSV and JSON files, and incrementally updated Parquet tables."""
