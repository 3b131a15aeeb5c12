"""Shared model utilities for time-based train/test splits and reproducible results."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import materialize

# By default, models are trained on posts before this timestamp and tested on the rest.
TRAINING_CUTOFF = datetime(2022, 3, 12, tzinfo=UTC)

SCORE_UNIT = 1e-9


def sent_before(cutoff: datetime) -> Column:
    """Return whether a post was sent before ``cutoff``, or null if it has no send time."""
    return F.col("send_time") < F.lit(cutoff)


def to_fixed_point(score: Column) -> Column:
    """Convert a score to a fixed-point integer, so that sums do not depend on addition order."""
    return F.floor(score / SCORE_UNIT)


def repartition_deterministically(
    df: DataFrame, key: str, rows_per_partition: int
) -> DataFrame:
    """Partition, sort and materialize by a unique ``key``, so the layout depends only on the data.

    MLlib's random sampling depends on row position, so a seed alone is not reproducible.
    """
    df = materialize(df)
    num_partitions = max(1, math.ceil(df.count() / rows_per_partition))
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))
