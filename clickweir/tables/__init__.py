"""Versioned Parquet tables with upsert support, and their maintenance jobs."""
