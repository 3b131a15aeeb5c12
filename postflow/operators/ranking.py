"""First, last and top-N rows. Map-side selection means a hot key shuffles few rows per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``aggregates`` over the key's rows."""
    return _pick_per_key(df, keys, order, F.min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any ``aggregates`` over the key's rows."""
    return _pick_per_key(df, keys, order, F.max_by, aggregates)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, numbered from 1 in a leading ``line_no`` column."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("line_no"), "*"
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        select_row(F.struct(*non_key_cols), F.struct(*order)).alias("_row"), *aggregates
    )
    columns = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 1 :])
