"""Forecast daily posts per hashtag as an outlier-capped level times a weekday seasonal factor."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from postflow.functions.clock import WEEKDAYS, weekday_number
from postflow.models.training import TRAINING_CUTOFF
from postflow.operators.posts import daily_tag_counts, with_send_day
from postflow.session import materialize
from postflow.sources.snapshots import read_table

FORECAST_DAYS = 14
HALF_LIFE_DAYS = 90
MIN_TRAINING_POSTS = 28

# A day is a burst if it lies this many Poisson standard deviations above the tag's median level.
BURST_DEVIATIONS = 3


def forecast_tags(
    posts: DataFrame,
    start_date: date = TRAINING_CUTOFF.date(),
    num_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast ``num_days`` days from ``start_date`` for each tag with enough earlier posts.

    Each row includes the actual count and the tag's unweighted daily mean for comparison.
    A tag's level is estimated over all training days, with recent days weighted more heavily.
    Bursts are one-off events, so they are capped first.
    """
    day = F.col("send_day")
    daily_counts = materialize(daily_tag_counts(posts))
    min_date = with_send_day(posts).agg(F.min(day)).first()[0] or start_date
    training_days = max((start_date - min_date).days, 1)
    training_counts = daily_counts.filter(day < start_date)
    eligible_tags = (
        training_counts.groupBy("hashtag")
        .agg(F.sum("posts").alias("total"))
        .filter(F.col("total") >= MIN_TRAINING_POSTS)
        .select("hashtag", (F.col("total") / training_days).alias("baseline_posts"))
    )
    seasonality = F.lit(_compute_weekday_factors(training_counts))[weekday_number(day)]
    weight = F.pow(0.5, F.datediff(F.lit(start_date), day) / HALF_LIFE_DAYS)
    calendar = posts.sparkSession.range(1, training_days + 1).select(
        F.date_sub(F.lit(start_date), F.col("id").cast("int")).alias("send_day")
    )
    total_weight, total_seasonal_weight = calendar.agg(
        _deterministic_sum(weight), _deterministic_sum(weight * seasonality)
    ).first()

    # Days without posts have no row, so find the weighted median by scanning in descending order.
    tag_window = Window.partitionBy("hashtag")
    level = F.col("posts") / seasonality
    cumulative_weight = _deterministic_sum(weight, tag_window.orderBy(level.desc()))
    expected = (
        F.zeroifnull(F.max(F.when(F.col("is_calm"), level)).over(tag_window))
        * seasonality
    )
    capped_posts = F.least(
        "posts", expected + BURST_DEVIATIONS * F.sqrt(expected + 0.5)
    )
    levels = (
        training_counts.join(eligible_tags, "hashtag")
        .withColumn("is_calm", cumulative_weight >= total_weight / 2)
        .withColumn("calm", capped_posts)
        .groupBy("hashtag", "baseline_posts")
        .agg(
            (_deterministic_sum(weight * F.col("calm")) / total_seasonal_weight).alias(
                "level"
            )
        )
    )
    return _densify_daily_counts(levels, daily_counts, start_date, num_days).select(
        "hashtag",
        day,
        F.col("posts").alias("actual_posts"),
        "baseline_posts",
        (F.col("level") * seasonality).alias("forecast_posts"),
    )


def forecast_hashtag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily posts per regularly used tag, as a reference for anomalies.

    Returns one row per tag and day.
    """
    return forecast_tags(read_table(spark, data_dir, "stored_posts"))


def _compute_weekday_factors(daily_counts: DataFrame) -> list[float]:
    """Return each weekday's median total volume, divided by the mean of the weekday medians."""
    totals = daily_counts.groupBy("send_day").agg(F.sum("posts").alias("posts"))
    medians = dict(
        totals.groupBy(weekday_number("send_day")).agg(F.median("posts")).take(7)
    )
    mean = sum(medians.values()) / len(medians) if medians else 1.0
    return [medians.get(weekday, mean) / mean for weekday in range(len(WEEKDAYS))]


def _densify_daily_counts(
    tags: DataFrame, daily_counts: DataFrame, start_date: date, num_days: int
) -> DataFrame:
    """Return one row per tag and day in the date range, filling missing ``posts`` with 0."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(num_days - 1)))
    return (
        tags.withColumn("day_no", day_offset)
        .withColumn("send_day", F.date_add(F.lit(start_date), F.col("day_no")))
        .join(daily_counts, ["hashtag", "send_day"], "left")
        .fillna(0, ["posts"])
    )


def _deterministic_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    total = F.sum(value.cast("decimal(28, 15)"))
    return (total.over(window) if window else total).cast("double")
