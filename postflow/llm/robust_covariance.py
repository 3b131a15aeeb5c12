"""Minimum covariance determinant (MCD) estimates for any number of groups at once.

Concentration steps (Rousseeuw and Van Driessen, 1999) start from the medians and refit each group
to the points nearest to its previous estimate, until all determinants converge. Each step is one
pass over all points: they are pre-aggregated into distance bins (``shell``) before the shuffle, so
group size does not matter, and the nearest bins produce the next estimate.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.arrays import unpack_struct
from postflow.llm.corpus import coalesce_and_materialize
from postflow.operators.joins import prepare_lookup

SUPPORT_FRACTION = 0.6
MAX_ITERATIONS = 30
MIN_GAIN = 0.02
BINS_PER_LOG_UNIT = 16


def fit_mcd(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Estimate the ``center`` and row-major ``precision`` matrix of ``point`` for each ``group``.

    ``size`` is the group's point count. The squares of ``min_stddevs`` are added to the variances,
    which keeps the matrix invertible when most points have the same value in some coordinate.
    """
    axes = range(len(min_stddevs))
    # Rounding bounds the number of distinct values that an exact median has to count.
    medians = [F.median(F.rint(F.col("point")[axis] * 100)) / 100 for axis in axes]
    initial_precision = [
        float(row == column) / min_stddevs[row] ** 2 for row in axes for column in axes
    ]
    estimates = coalesce_and_materialize(
        points.groupBy("group")
        .agg(F.count("*").alias("size"), F.array(*medians).alias("center"))
        .withColumns(
            {
                "precision": F.lit(initial_precision),
                "log_determinant": F.lit(float("inf")),
            }
        )
    )
    join_estimates = prepare_lookup(points, estimates, ["group"])
    refit = _concentration_step(min_stddevs)
    for _ in range(MAX_ITERATIONS):
        estimates = coalesce_and_materialize(refit(join_estimates(estimates)))
        if (
            estimates.filter(
                F.col("before") - F.col("log_determinant") > MIN_GAIN
            ).count()
            == 0
        ):
            break
    return estimates.select("group", "size", "center", "precision")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center`` under ``precision``."""
    terms = [
        f"{1 if row == column else 2} * precision[{row * dimensions + column}]"
        f" * (point[{row}] - center[{row}]) * (point[{column}] - center[{column}])"
        for row, column in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def _concentration_step(
    min_stddevs: Sequence[float],
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that refits each group to the nearest ``SUPPORT_FRACTION`` of its points.

    The output column ``before`` holds the previous log determinant.
    """
    axes = range(len(min_stddevs))
    moments = {f"m{axis}": f"point[{axis}]" for axis in axes} | {
        f"m{row}_{column}": f"point[{row}] * point[{column}]"
        for row, column in combinations_with_replacement(axes, 2)
    }
    sums = [F.expr(f"sum({product}) AS {name}") for name, product in moments.items()]
    means = [F.expr(f"sum(weight * {name}) AS {name}") for name in moments]
    distance_bin = F.floor(
        F.log(squared_distance(len(axes)) + 1e-3) * BINS_PER_LOG_UNIT
    )

    group_window = Window.partitionBy("group")
    support_size = F.ceil(SUPPORT_FRACTION * F.sum("points").over(group_window))
    n_closer = F.sum("points").over(group_window.orderBy("shell")) - F.col("points")
    weight = (
        F.greatest(F.least(support_size - n_closer, "points"), F.lit(0))
        / F.col("points")
        / support_size
    )

    def covariance(row: int, column: int) -> Column:
        regularization = min_stddevs[row] ** 2 if row == column else 0
        return F.expr(
            f"m{min(row, column)}_{max(row, column)} - m{row} * m{column} + {regularization}D"
        )

    matrix = F.array(*(covariance(row, column) for row in axes for column in axes))
    center = F.array(*(f"m{axis}" for axis in axes)).alias("center")
    inverse = unpack_struct(_invert_covariance(matrix, len(axes)))
    return lambda points: (
        points.groupBy("group", distance_bin.alias("shell"))
        .agg(
            F.count("*").alias("points"),
            F.max("log_determinant").alias("before"),
            *sums,
        )
        .withColumn("weight", weight)
        .groupBy("group")
        .agg(F.sum("points").alias("size"), F.max("before").alias("before"), *means)
        .select("group", "size", "before", center, inverse)
    )


def _invert_covariance(matrix: Column, dimensions: int) -> Column:
    """Compute ``precision`` and ``log_determinant`` from a covariance by Gauss-Jordan elimination."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return F.struct(
            entries.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(state: Column, axis: Column) -> Column:
        entries = state["precision"]
        pivot = entries[axis * dimensions + axis]

        def update_entry(value: Column, index: Column) -> Column:
            column = index % dimensions
            row_start = index - column
            factor = F.when(column == axis, 1.0).otherwise(
                entries[axis * dimensions + column]
            )
            base_value = F.when(column == axis, 0.0).otherwise(value)
            return F.when(row_start == axis * dimensions, factor / pivot).otherwise(
                base_value - entries[row_start + axis] * factor / pivot
            )

        return make_state(
            F.transform(entries, update_entry), state["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(dimensions))), make_state(matrix, F.lit(0.0)), eliminate
    )
