"""Data sources and sinks: Parquet folders, JSON feeds, the shop's API and databases."""
