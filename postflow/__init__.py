"""Ingestion, storage and analytics for a feed of short social posts, built on PySpark."""

__version__ = "0.1.0"
