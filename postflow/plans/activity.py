"""Reports on posting volume, active senders and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import (
    PERSIAN_DATE_PATTERN,
    WEEKDAYS,
    extract_persian_date_parts,
    tehran_hour,
    week_start,
    weekday_number,
)
from postflow.operators.posts import count_posts, with_send_day, filter_not_null
from postflow.sources.snapshots import read_table

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def roll_up_calendar(posts: DataFrame) -> DataFrame:
    """Count posts, quotes and distinct senders per Persian day, month and year, and overall."""
    date_parts = extract_persian_date_parts("send_time_persian")
    sender_days = (
        posts.filter(F.col("send_time_persian").rlike(rf"\A{PERSIAN_DATE_PATTERN}"))
        .withColumns(date_parts)
        .groupBy(*date_parts, "sender_username")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("post_type") == "quote").alias("quote_posts"),
        )
    )
    totals = sender_days.rollup(*date_parts).agg(
        F.sum("posts").alias("posts"),
        F.sum("quote_posts").alias("quote_posts"),
        F.count_distinct("sender_username").alias("senders"),
    )
    # A rollup of empty input has no grand total, so union a row of zeros to guarantee one.
    metrics = ("posts", "quote_posts", "senders")
    zero_row = posts.sparkSession.range(1).select(
        *[F.col("id").alias(name) for name in metrics]
    )
    grain = (
        F.when(F.col("persian_year").isNull(), "all")
        .when(F.col("persian_month").isNull(), "year")
        .when(F.col("persian_day").isNull(), "month")
        .otherwise("day")
    )
    return (
        totals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(grain.alias("grain"), *date_parts)
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def activity_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posting volume by Persian day, month and year, with a grand total.

    ``grain`` is the row's aggregation level. Distinct senders are counted separately at each grain.
    """
    return roll_up_calendar(read_table(spark, data_dir, "stored_posts"))


def hour_by_weekday(posts: DataFrame) -> DataFrame:
    """Count posts per post type for all 24 Tehran hours, pivoted by weekday."""
    cell_index = tehran_hour("send_time") * len(WEEKDAYS) + weekday_number("send_day")
    grids = (
        count_posts(with_send_day(posts), "post_type", cell_index.alias("cell"))
        .groupBy("post_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "posts"))).alias("grid")
        )
        .withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    hour_offset = F.col("local_hour") * len(WEEKDAYS)
    weekday_cols = [
        F.coalesce(F.col("grid")[hour_offset + day_index], F.lit(0)).alias(name)
        for day_index, name in enumerate(WEEKDAYS)
    ]
    return grids.select("post_type", "local_hour", *weekday_cols)


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posting volume by hour and weekday, e.g. for capacity and maintenance planning.

    Returns 24 rows per post type, one for each Tehran hour, with a column per weekday.
    """
    return hour_by_weekday(read_table(spark, data_dir, "stored_posts"))


def count_active_senders(posts: DataFrame) -> DataFrame:
    """Count new senders and exact daily, weekly and monthly active senders per day with a post.

    Each sender is counted once per day, through their most recent active day. Active days are
    pre-aggregated by how long they remain the most recent, so only that small aggregate is
    exploded over the following days.
    """
    day = F.col("send_day")
    age = F.col("age")
    senders = F.col("senders")
    by_day = Window.partitionBy("sender_username").orderBy(day)
    valid_days = F.least(
        F.datediff(F.lead(day).over(by_day), day), F.lit(max(ACTIVE_WINDOW_DAYS))
    )
    active_days = (
        _sender_days(posts)
        .distinct()
        .select(
            day,
            valid_days.alias("latest_for"),
            F.lag(day).over(by_day).isNull().alias("is_first"),
        )
    )
    new_senders = F.when(F.col("is_first") & (age == 0), senders).otherwise(0)
    return (
        count_posts(active_days, day, "latest_for", "is_first", name="senders")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1)))
        .groupBy(F.date_add(day, age).alias("send_day"))
        .agg(
            F.sum(new_senders).alias("new_senders"),
            *[
                F.sum(F.when(age < window_days, senders)).alias(
                    f"senders_{window_days}d"
                )
                for window_days in ACTIVE_WINDOW_DAYS
            ],
        )
        .filter(F.col("senders_1d") > 0)
    )


def rolling_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active senders over rolling windows of 1, 7 and 30 days.

    Returns a row per Tehran day with a post. All counts are exact.
    """
    return count_active_senders(read_table(spark, data_dir, "stored_posts"))


def measure_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of senders who first posted in the same week."""
    weeks = _sender_days(posts).select(
        "sender_username", week_start("send_day").alias("week")
    )
    cohorts = weeks.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("sender_username"))
    )
    weeks_later = (F.datediff("week", "cohort_week") / len(WEEKDAYS)).cast("int")
    active_counts = count_posts(
        cohorts, "cohort_week", weeks_later.alias("weeks_later"), name="active_senders"
    )
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_senders",
        (F.col("active_senders") / cohort_size).alias("retention"),
    )


def sender_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sender retention, with cohorts defined by the week of the first post.

    Returns a row per cohort and week with an active sender. Weeks begin on Saturday.
    """
    return measure_retention(read_table(spark, data_dir, "stored_posts"))


def _sender_days(posts: DataFrame) -> DataFrame:
    return with_send_day(filter_not_null(posts, "sender_username")).select(
        "sender_username", "send_day"
    )
