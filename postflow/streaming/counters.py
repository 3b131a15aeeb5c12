"""Streaming counts of hashtags per sliding window, daily activity per sender, and post types.

These aggregations have no watermark, so late data is never dropped and state grows with the number
of groups. The jobs in ``hashtags`` evict old windows and can run indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.counts import (
    ACTIVITY_LEADERBOARD_SIZE,
    ACTIVITY_KEYS,
    LEADERBOARD_YEAR,
    LeaderboardConfig,
    activity_leaderboard_order,
    count_hashtag_windows,
    count_post_types,
    count_user_activity,
    hashtag_leaderboard_order,
    register_posts_view,
    timed_posts,
    post_type_leaderboard_order,
)
from postflow.session import work_folder
from postflow.sources.commits import FolderTable, KeyedTable
from postflow.sources.snapshots import stream_table
from postflow.streaming.runner import (
    RunningJob,
    start_table_sink,
    start_upsert_sink,
    start_writer,
)

ACTIVITY_VIEW = "user_activity"
UNLIMITED_ROWS = 2**30


def start_hashtag_counts(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    rules: LeaderboardConfig = LeaderboardConfig(),
) -> RunningJob:
    """Upsert counts per window and hashtag. Reads sort by latest window, then highest count."""
    job = start_upsert_sink(
        _hashtag_leaderboard_counts(messages, rules),
        ["window_start", "hashtag"],
        folder,
        every,
    )
    return RunningJob(
        job.query, lambda: job.read().orderBy(*hashtag_leaderboard_order())
    )


def start_user_activity(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    year: str = LEADERBOARD_YEAR,
) -> RunningJob:
    """Maintain daily message counts per sender for a Persian year, highest count first.

    Registers the fully parsed stream as the ``tagged_posts`` view. The ``user_activity`` view
    reflects the latest batch and can be queried while the job runs.
    """
    activity = count_user_activity(messages, year)
    register_posts_view(messages)
    table = KeyedTable(
        messages.sparkSession, f"{folder}/result", activity.schema, ACTIVITY_KEYS
    )

    def read_result() -> DataFrame:
        return table.read().orderBy(*activity_leaderboard_order())

    def refresh_view() -> None:
        read_result().createOrReplaceTempView(ACTIVITY_VIEW)

    refresh_view()
    return RunningJob(
        start_table_sink(activity, table, "update", folder, every, refresh_view).query,
        read_result,
    )


def start_post_type_counts(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    year: str = LEADERBOARD_YEAR,
) -> RunningJob:
    """Maintain message counts per post type for a Persian year.

    Uses complete output mode because the result is small. Registers the fully parsed stream as
    the ``tagged_posts`` view.
    """
    counts = count_post_types(messages, year)
    register_posts_view(messages)
    table = FolderTable(messages.sparkSession, f"{folder}/result", counts.schema)
    query = start_table_sink(counts, table, "complete", folder, every).query
    return RunningJob(
        query, lambda: table.read().orderBy(*post_type_leaderboard_order())
    )


def hashtag_leaderboard(
    messages: DataFrame, rules: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Return the top hashtags in the latest windows, most frequent first."""
    return (
        _hashtag_leaderboard_counts(messages, rules)
        .orderBy(*hashtag_leaderboard_order())
        .limit(rules.lines)
    )


def activity_leaderboard(
    messages: DataFrame, year: str = LEADERBOARD_YEAR
) -> DataFrame:
    """Return the (sender, day) pairs with the most messages in a Persian year."""
    activity = count_user_activity(messages, year)
    return activity.orderBy(*activity_leaderboard_order()).limit(
        ACTIVITY_LEADERBOARD_SIZE
    )


def post_type_leaderboard(
    messages: DataFrame, year: str = LEADERBOARD_YEAR
) -> DataFrame:
    """Return post type counts for a Persian year, most frequent first."""
    return count_post_types(messages, year).orderBy(*post_type_leaderboard_order())


def start_console_leaderboard(
    leaderboard: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Print the full, sorted leaderboard to the console after each micro-batch."""
    writer = leaderboard.writeStream.outputMode("complete").format("console")
    untruncated_writer = writer.options(truncate=False, numRows=UNLIMITED_ROWS)
    return start_writer(leaderboard.sparkSession, untruncated_writer, folder, every)


def hashtag_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in one-hour windows that slide every 30 minutes, in Tehran time.

    Returns each (window, hashtag) pair with at least three occurrences. Duplicate messages and
    repeated hashtags are all counted.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_hashtag_counts(messages, work_folder(spark, "hashtag-counts"))
        .wait()
        .read()
    )


def user_activity_stream(
    spark: SparkSession, data_dir: str, year: str = LEADERBOARD_YEAR
) -> DataFrame:
    """Count messages per sender and day for a Persian year.

    Days are extracted from the raw Persian timestamp string. Messages with no sender form one group.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_user_activity(messages, work_folder(spark, "activity"), year=year)
        .wait()
        .read()
    )


def post_type_counts_stream(
    spark: SparkSession, data_dir: str, year: str = LEADERBOARD_YEAR
) -> DataFrame:
    """Count messages by post type (plain post, quote, etc.) for a Persian year.

    Returns one row per type, including one for messages with no type.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_post_type_counts(messages, work_folder(spark, "types"), year=year)
        .wait()
        .read()
    )


def _hashtag_leaderboard_counts(
    messages: DataFrame, rules: LeaderboardConfig
) -> DataFrame:
    posts = timed_posts(messages, "hashtags")
    return count_hashtag_windows(posts, rules.length, rules.slide, rules.min_uses)
