"""Batch jobs.

Each job has a transformation over DataFrames and tables, and a ``(spark, data_dir)``
entry point that runs it on a snapshot directory.
"""
