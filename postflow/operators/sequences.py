"""Window calculations over ordered sequences too large for a single task.

A window function sends all rows of a key to one task. Here the rows are first range-partitioned by
(keys, order) into chunks of roughly equal size, regardless of key skew, and windows run within each
chunk. Only a chunk's first and last key can span other chunks, so the state carried across chunk
boundaries is at most two rows per chunk, and is broadcast.

``order`` must uniquely identify each row within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postflow.session import cached, materialize, shuffle_partitions

_CHUNK = "_chunk"


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the same key; null if there is none."""
    chunked = _range_partition(df, keys, order)
    chunk_keys = [*keys, _CHUNK]
    prior_chunk_max = (
        chunked.groupBy(*chunk_keys)
        .agg(F.max(value).alias("_greatest"))
        .select(
            *chunk_keys,
            F.max("_greatest")
            .over(_preceding_rows_window(keys, [_CHUNK]))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        _repartition_by_chunk(chunked)
        .withColumn(
            output_col, F.max(value).over(_preceding_rows_window(chunk_keys, order))
        )
        .join(F.broadcast(prior_chunk_max), chunk_keys, "left")
        .select(*df.columns, F.greatest(output_col, "_carried").alias(output_col))
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add a struct ``previous`` with the ``order`` and ``columns`` of the key's preceding row."""
    return with_preceding_max(df, keys, order, F.struct(*order, *columns), "previous")


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global, 1-based row number sorted by ``order``."""
    chunked = _range_partition(df, [], order)
    rows_before = F.coalesce(
        F.sum("count").over(_preceding_rows_window([], [_CHUNK])), F.lit(0)
    )
    offsets = (
        chunked.groupBy(_CHUNK).count().select(_CHUNK, rows_before.alias("_offset"))
    )
    return (
        _repartition_by_chunk(chunked)
        .withColumn(
            output_col, F.row_number().over(Window.partitionBy(_CHUNK).orderBy(*order))
        )
        .join(F.broadcast(offsets), _CHUNK)
        .select(*df.columns, (F.col("_offset") + F.col(output_col)).alias(output_col))
    )


def runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse a key's consecutive rows with the same non-null ``value_col`` into one row per run.

    ``run_no`` starts at 1 and ``run_rows`` is the run length. ``valid_from`` is the first ``order``
    column of the run's first row. ``valid_to`` is the next run's ``valid_from``, null for the last.
    """
    chunk_keys = [*keys, _CHUNK]
    row_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    run_window = Window.partitionBy(*chunk_keys).orderBy("run_no")
    chunk_runs = materialize(
        _repartition_by_chunk(_range_partition(df, keys, order))
        .withColumn(
            "_changed", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(row_window))
        )
        .withColumn("run_no", F.count_if("_changed").over(row_window))
        .groupBy(*chunk_keys, "run_no", value_col)
        .agg(F.min(order[0]).alias("valid_from"), F.count("*").alias("run_rows"))
        .withColumn("valid_to", F.lead("valid_from").over(run_window))
    )
    boundary_keys = F.broadcast(_chunk_boundary_keys(chunk_runs, keys))
    interior_runs = chunk_runs.join(boundary_keys, list(keys), "left_anti").drop(_CHUNK)
    boundary_runs = chunk_runs.join(boundary_keys, list(keys), "left_semi")
    return _merge_runs_across_chunks(boundary_runs, keys, value_col).unionByName(
        interior_runs
    )


def _chunk_boundary_keys(chunked: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_bounds = F.array(F.min(F.struct(*keys)), F.max(F.struct(*keys)))
    return (
        chunked.groupBy(_CHUNK).agg(key_bounds.alias("ends")).select(F.inline("ends"))
    )


def _merge_runs_across_chunks(
    boundary_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber runs across chunks and merge those split by a chunk boundary."""
    chunk_window = Window.partitionBy(*keys).orderBy(_CHUNK)
    chunk_stats = boundary_runs.groupBy(*keys, _CHUNK).agg(
        F.count("*").alias("runs"),
        F.min_by(value_col, "run_no").alias("first_value"),
        F.max_by(value_col, "run_no").alias("last_value"),
        F.min("valid_from").alias("chunk_from"),
    )
    continues_run = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(chunk_window)
    )
    offsets = chunk_stats.withColumn(
        "begun", F.col("runs") - continues_run.cast("int")
    ).select(
        *keys,
        _CHUNK,
        (F.sum("begun").over(chunk_window) - F.col("runs")).alias("_offset"),
        F.lead("chunk_from").over(chunk_window).alias("_next_chunk_from"),
    )
    return (
        boundary_runs.join(F.broadcast(offsets), [*keys, _CHUNK])
        .groupBy(*keys, (F.col("_offset") + F.col("run_no")).alias("run_no"), value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "_next_chunk_from"), _CHUNK).alias(
                "valid_to"
            ),
            F.sum("run_rows").alias("run_rows"),
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    with cached(df):
        partitioned = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *keys, *order
        )
        return materialize(partitioned.withColumn(_CHUNK, F.spark_partition_id()))


def _repartition_by_chunk(chunked: DataFrame) -> DataFrame:
    """Give each chunk its own partition; a window's hash partitioning would be uneven."""
    return chunked.repartitionById(shuffle_partitions(chunked.sparkSession), _CHUNK)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
