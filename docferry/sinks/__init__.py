"""Sinks for a load: Parquet tables, databases and bulk-load files."""
