"""Streaming and batch analytics for e-commerce clickstream events on Apache Spark."""

__version__ = "0.1.0"
