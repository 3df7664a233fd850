"""Batch jobs that load, repair and monitor the streaming sources and sinks."""
