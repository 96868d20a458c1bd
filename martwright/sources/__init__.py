"""Data sources and sinks: feeds, CSV files and the warehouse's Parquet tables."""
