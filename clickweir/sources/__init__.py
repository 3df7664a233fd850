"""Data sources: Kafka, Parquet directories, replays and synthetic traffic."""
