"""Replay a snapshot through a job whose result depends on arrival order.

Snapshot files are unordered, so a single shuffle-free pass partitions the rows into consecutive
time slices. Slices are published one at a time, and the job resumes from its checkpoint for each.
The job's state therefore never extends more than one slice beyond its normal retention.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import time_bucket
from postflow.session import work_folder
from postflow.sources.snapshots import TABLE_SCHEMAS, read_table
from postflow.sources.storage import Folder
from postflow.sources.topics import stream_folder
from postflow.streaming.runner import RunningJob

# Slice boundaries determine which events arrive too late for a closed window. The slice count is
# therefore set by the user through this session config and never derived from the cluster size.
REPLAY_SLICES_KEY = "spark.postflow.replaySlices"
DEFAULT_SLICES = 2


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_job: Callable[..., RunningJob],
    num_slices: int | None = None,
) -> DataFrame:
    """Replay topics through ``start_job(*streams, folder)`` in log order and return the result."""
    folder = work_folder(spark, "job")

    def process_slice(*streams: DataFrame) -> RunningJob:
        return start_job(*streams, folder).wait()

    return replay_in_slices(
        spark, data_dir, tables, "logged_at", process_slice, num_slices
    ).read()


def replay_in_slices[Result](
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    time_col: str,
    process_slice: Callable[..., Result],
    num_slices: int | None = None,
) -> Result:
    """Call ``process_slice(*streams)`` after publishing each slice and return the last result.

    Each slice is one micro-batch. ``num_slices`` defaults to ``spark.postflow.replaySlices``.
    """
    folder = Folder(spark, work_folder(spark, "replay"))
    staging_dir = folder.child("held")
    input_dir = folder.child("released")
    timestamp_dfs = [
        read_table(spark, data_dir, name).select(time_col) for name in tables
    ]
    num_slices = num_slices or int(
        spark.conf.get(REPLAY_SLICES_KEY, str(DEFAULT_SLICES))
    )
    slice_id = _slice_number(
        reduce(DataFrame.union, timestamp_dfs), time_col, num_slices
    )
    for name in tables:
        sliced = read_table(spark, data_dir, name).withColumn("slice", slice_id)
        sliced.write.partitionBy("slice").parquet(staging_dir.child(name).path)

    streams = [
        stream_folder(spark, input_dir.child(name).path, TABLE_SCHEMAS[name])
        for name in tables
    ]
    for partitions in _folders_by_slice(staging_dir, tables) or [[]]:
        for partition in partitions:
            staging_dir.child(partition).publish_as(input_dir.child(partition))
        result = process_slice(*streams)
    return result


def _slice_number(timestamps: DataFrame, time_col: str, num_slices: int) -> Column:
    """Assign rows to time slices of roughly equal row count, even when timestamps are skewed.

    Boundaries are exact percentiles of the minute buckets, so they depend only on the data.
    """
    minute = time_bucket(time_col, 60)
    quantiles = [(i + 1) / num_slices for i in range(num_slices)]
    upper_bounds = timestamps.agg(F.percentile(minute, quantiles)).first()[0] or [0]
    return F.size(F.filter(F.lit(upper_bounds), lambda bound: bound < minute))


def _folders_by_slice(staging_dir: Folder, tables: Sequence[str]) -> list[list[str]]:
    """Return the partition directories of all tables, grouped and ordered by slice."""
    folders = defaultdict(list)
    for name in tables:
        for partition in staging_dir.child(name).names("slice="):
            folders[int(partition.removeprefix("slice="))].append(f"{name}/{partition}")
    return [folders[slice_id] for slice_id in sorted(folders)]
