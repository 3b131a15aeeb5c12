"""Structured Streaming jobs.

Each job has two entry points: a ``start_*`` function that takes a stream and a directory for
checkpoints and outputs, and a ``(spark, data_dir)`` function that runs it over a full snapshot.
Restarting a job with the same directory resumes it from its checkpoint.
"""
