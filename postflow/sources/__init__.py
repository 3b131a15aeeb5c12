"""Data sources and sinks: snapshots, topics, text archives, tables and databases."""
