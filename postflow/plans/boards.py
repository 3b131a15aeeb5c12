"""Hashtag leaderboard history, computed in batch from the log without replaying it.

An entry's count changes at only a few refreshes. Each value is forward-filled until the next
change, or until later windows permanently evict its window from the leaderboard.
The two single-partition steps process one row per ten minutes or per window, not per message.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import to_tehran_event_time, time_bucket
from postflow.operators.counts import (
    LeaderboardConfig,
    hashtag_leaderboard_order,
    sliding_window,
    window_bounds,
)
from postflow.operators.joins import lookup
from postflow.operators.messages import parse_tagged
from postflow.operators.posts import count_posts, filter_not_null
from postflow.operators.ranking import top_per_key
from postflow.session import materialize, work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table

REFRESH_INTERVAL_SECONDS = 600


def replay_leaderboards(
    messages: DataFrame, rules: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Return the ranked leaderboard at the end of each ten-minute interval with a valid message."""
    shown_at = (
        time_bucket("logged_at", REFRESH_INTERVAL_SECONDS) + 1
    ) * REFRESH_INTERVAL_SECONDS
    tag_uses = filter_not_null(
        parse_tagged(messages, "send_time", "hashtags"), "sent_at", "hashtags"
    ).select(
        to_tehran_event_time("sent_at").alias("event_time"),
        F.timestamp_seconds(shown_at).alias("shown_at"),
        F.explode_outer("hashtags").alias("hashtag"),
    )
    window = sliding_window(rules.length, rules.slide)
    deltas = materialize(
        count_posts(tag_uses, window, "hashtag", "shown_at", name="uses")
    )
    refresh_id = F.row_number().over(Window.orderBy("shown_at"))
    refreshes = materialize(
        deltas.select("shown_at").distinct().withColumn("board_no", refresh_id)
    )

    by_refresh = Window.partitionBy("window", "hashtag").orderBy("board_no")
    counts = materialize(
        lookup(filter_not_null(deltas, "hashtag"), refreshes, ["shown_at"])
        .select(
            *window_bounds(),
            "hashtag",
            F.sum("uses").over(by_refresh).alias("use_count"),
            F.col("board_no").alias("since"),
            F.lead("board_no", default=refreshes.count() + 1)
            .over(by_refresh)
            .alias("until"),
        )
        .filter(F.col("use_count") >= rules.min_uses)
    )
    valid_until = F.least("until", "pushed_off")
    candidates = (
        lookup(
            counts,
            materialize(_window_expirations(counts, rules.lines)),
            ["window_start"],
        )
        .filter(F.col("since") < valid_until)
        .withColumn("board_no", F.explode(F.sequence("since", valid_until - 1)))
    )
    ranked = top_per_key(
        candidates, ["board_no"], hashtag_leaderboard_order(), rules.lines, "line_no"
    )
    return lookup(ranked, refreshes, ["board_no"]).select(
        "shown_at", "line_no", "window_start", "window_end", "hashtag", "use_count"
    )


def hashtag_board_history(
    spark: SparkSession, data_dir: str, rules: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Build the point-in-time history of the live leaderboard, unaffected by later messages.

    Writes the history to a table and returns it.
    """
    history = replay_leaderboards(read_table(spark, data_dir, "tagged_messages"), rules)
    table = FolderTable(spark, work_folder(spark, "board-history"), history.schema)
    table.replace(history)
    return table.read()


def _window_expirations(counts: DataFrame, limit: int) -> DataFrame:
    """For each window, find a refresh from which the next few windows fill all ``limit`` ranks."""
    first_seen = counts.groupBy("window_start", "hashtag").agg(
        F.min("since").alias("since")
    )
    following = Window.orderBy("window_start").rowsBetween(1, limit)
    later_arrivals = F.sort_array(F.flatten(F.collect_list("arrivals").over(following)))
    return (
        top_per_key(first_seen, ["window_start"], ["since"], limit, "rank")
        .groupBy("window_start")
        .agg(F.collect_list("since").alias("arrivals"))
        .select("window_start", F.get(later_arrivals, limit - 1).alias("pushed_off"))
    )
