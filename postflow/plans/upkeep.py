"""Maintenance jobs for the posts table and its derived tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import parse_persian_clock, tehran_day
from postflow.functions.json_values import (
    parse_json_boolean,
    parse_json_count,
    parse_json_array,
    parse_json_string,
    member,
)
from postflow.functions.text import (
    extract_hashtags,
    join_tags,
    filter_non_empty_tags,
    null_if_empty,
)
from postflow.operators.joins import (
    broadcast_if_small,
    find_new_rows,
    prefilter_by_keys,
)
from postflow.operators.messages import (
    filter_accepted,
    as_stored_posts,
    parse_payloads,
    parse_tagged,
    rejected,
    with_rejection_reason,
    rejection_reason,
)
from postflow.operators.posts import count_posts, daily_tag_counts, filter_not_null
from postflow.operators.ranking import first_per_key, last_per_key
from postflow.schemas import (
    LOG_ORDER,
    REJECTED_MESSAGE_SCHEMA,
    STORED_POST_SCHEMA,
    TAGGED_FIELDS,
)
from postflow.session import cached, materialize, work_folder
from postflow.sources.commits import DayPartitionedTable, FolderTable
from postflow.sources.posts_table import PostsFolder, id_ranges
from postflow.sources.snapshots import copy_posts_table, read_table

DAILY_COUNT_SCHEMA = "send_day date, hashtag string, posts bigint, added_posts bigint"
COUNTED_POST_SCHEMA = "post_id string, send_day date, tags array<string>"
WIDE_POST_SCHEMA = (
    f"{STORED_POST_SCHEMA}, parent_id string, like_count bigint, client_kind string, "
    "is_verified boolean, file_count int, payload_at timestamp"
)


def merge_latest(messages: DataFrame, folder: str, table: PostsFolder) -> DataFrame:
    """Upsert each post's latest valid message into ``table`` and quarantine invalid messages.

    Writes only new or changed rows, in one commit. Returns their id and ``merge_action``.
    """
    rejected_table = FolderTable(
        table.spark, f"{folder}/rejected", REJECTED_MESSAGE_SCHEMA
    )
    with cached(
        with_rejection_reason(parse_tagged(messages), rejection_reason())
    ) as validated:
        # Collect the id ranges for pruning the table scan in the pass that parses the messages.
        observation = Observation()
        valid_id = F.when(F.col("reason").isNull(), F.col("post_id"))
        rejected_table.replace(
            rejected(
                validated.observe(observation, id_ranges(valid_id).alias("ranges"))
            )
        )
        versions = as_stored_posts(filter_accepted(validated))
        latest = last_per_key(versions, ["post_id"], LOG_ORDER)
        row_struct = F.struct(*TAGGED_FIELDS)
        stored = prefilter_by_keys(
            table.read_within(observation.get["ranges"]), versions.select("post_id")
        )
        stored = stored.select("post_id", row_struct.alias("stored")).hint("merge")
        action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        # The join reuses the shuffle that selects the latest versions.
        changes = (
            latest.withColumn("hashtags", null_if_empty("hashtags"))
            .join(stored, "post_id", "left")
            .filter(~row_struct.eqNullSafe(F.col("stored")))
            .select(*TAGGED_FIELDS, action.alias("merge_action"))
        )
        return _apply_changes(changes, table).select("post_id", "merge_action")


def upsert_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edits into the posts table, since regular loads keep only a post's first version.

    Runs on a copy and returns all of its rows, marked as inserted, updated or unchanged.
    """
    table = copy_posts_table(spark, data_dir)
    messages = read_table(spark, data_dir, "tagged_messages")
    actions = merge_latest(messages, work_folder(spark, "merge"), table)
    # Only updates replace existing rows; all other upserted rows are inserts.
    updates = materialize(actions.filter(F.col("merge_action") == "updated"))
    unchanged, upserted = table.read_apart(replaced=updates)
    with_action = upserted.join(broadcast_if_small(updates), "post_id", "left")
    merged = with_action.fillna({"merge_action": "inserted"})
    return unchanged.withColumn("merge_action", F.lit("unchanged")).unionByName(merged)


def repair_hashtags(table: PostsFolder) -> DataFrame:
    """Re-extract tags from post content, update the rows that differ and return the changes."""
    extracted_tags = F.coalesce(join_tags(extract_hashtags("content")), F.lit(""))
    repairs = (
        filter_not_null(table.read(), "content")
        .filter(F.coalesce("hashtags", F.lit("")) != extracted_tags)
        .withColumns(
            {
                "old_hashtags": F.col("hashtags"),
                "hashtags": null_if_empty(extracted_tags),
            }
        )
    )
    return _apply_changes(repairs, table).select(
        "post_id", "old_hashtags", F.col("hashtags").alias("new_hashtags")
    )


def backfill_stored_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored tags so that they match the post content.

    Runs on a copy and returns the old and new tags of each repaired post.
    """
    return repair_hashtags(copy_posts_table(spark, data_dir))


def repair_send_times(table: PostsFolder) -> DataFrame:
    """Fill null send times from the minute-precision Persian timestamp and return those posts.

    Daily and hourly reports exclude posts without a send time.
    """
    missing_send_time = table.read().filter(F.col("send_time").isNull())
    recovered = missing_send_time.withColumn(
        "send_time", parse_persian_clock("send_time_persian")
    )
    repairs = _apply_changes(filter_not_null(recovered, "send_time"), table)
    return repairs.select("post_id", "send_time_persian", "send_time")


def backfill_send_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing send times from the Persian timestamp so daily reports count those posts.

    Runs on a copy and returns the repaired posts.
    """
    return repair_send_times(copy_posts_table(spark, data_dir))


def widen_posts(table: PostsFolder, messages: DataFrame) -> PostsFolder:
    """Add typed columns from the payload of each post's latest raw message, in one commit.

    Posts whose messages have expired keep their values from earlier runs. Readers using the
    original eight-column schema are unaffected, and their upserts preserve the added columns.
    The returned table exposes the full schema.
    """
    payload = F.col("payload")
    payload_fields = F.struct(
        parse_json_string(payload["parentId"]).alias("parent_id"),
        parse_json_count(payload["likeCount"]).alias("like_count"),
        parse_json_string(member(payload["client"], "kind")).alias("client_kind"),
        parse_json_boolean(payload["verified"]).alias("is_verified"),
        F.array_size(parse_json_array(payload["files"])).alias("file_count"),
        F.col("logged_at").alias("payload_at"),
    )
    versions = parse_payloads(messages, "post_id").select(
        "post_id", payload_fields.alias("new"), *LOG_ORDER
    )
    latest = last_per_key(versions, ["post_id"], LOG_ORDER).select("post_id", "new")
    wide_table = PostsFolder(table.spark, table.folder.path, WIDE_POST_SCHEMA)
    existing_fields = F.struct(*wide_table.schema.names[len(TAGGED_FIELDS) :])
    joined = wide_table.read().join(latest.hint("shuffle_hash"), "post_id", "left")
    enriched = joined.withColumn("new", F.coalesce("new", existing_fields))
    wide_table.replace(enriched.select(*TAGGED_FIELDS, "new.*"))
    return wide_table


def widen_table_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the posts table with like counts, parent ids and other fields only in raw messages.

    Runs on a copy and returns all of its rows, with nulls for missing or mistyped payload values.
    """
    messages = read_table(spark, data_dir, "raw_messages")
    return widen_posts(copy_posts_table(spark, data_dir), messages).read()


class DailyHashtagCounts:
    """Incrementally maintained post counts per Tehran day and tag.

    New posts are first committed to a ledger of counted ids. Each ledger commit is then applied
    to the counts under its own idempotency token, so the next refresh completes an interrupted one.
    Counted ids are stored sorted, so a refresh reads only the id ranges around its input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = DayPartitionedTable(
            spark, f"{folder}/counts", DAILY_COUNT_SCHEMA, "send_day"
        )
        self._base_ids = PostsFolder(spark, f"{folder}/base-ids", "post_id string")
        self._ledger = PostsFolder(spark, f"{folder}/ledger", COUNTED_POST_SCHEMA)

    def build(self, posts: DataFrame) -> None:
        """Build the initial counts from historical posts. No-op if already built."""
        self._base_ids.append(posts, token="base")
        base_counts = daily_tag_counts(posts).withColumn(
            "added_posts", F.lit(0).cast("bigint")
        )
        self.counts.replace_days(base_counts, token="base")

    def refresh(self, messages: DataFrame) -> None:
        """Add uncounted posts from ``messages``, using the first valid message for each post."""
        parsed = parse_tagged(messages, "post_id", "send_time", "hashtags")
        valid_posts = parsed.filter(rejection_reason().isNull()).select(
            "post_id",
            tehran_day("sent_at").alias("send_day"),
            F.array_distinct(filter_non_empty_tags("hashtags")).alias("tags"),
            *LOG_ORDER,
        )
        deduplicated = materialize(
            first_per_key(valid_posts, ["post_id"], LOG_ORDER).drop(*LOG_ORDER)
        )
        counted_ids = self._base_ids.ids_near(deduplicated).union(
            self._ledger.ids_near(deduplicated)
        )
        new_posts = materialize(find_new_rows(deduplicated, counted_ids, ["post_id"]))
        if not new_posts.isEmpty():
            self._ledger.append(new_posts)
        applied_tokens = self.counts.tokens()
        for commit in self._ledger.commits():
            if commit.token not in applied_tokens:
                self._add(self._ledger.read_commits([commit]), commit.token)

    def _add(self, posts: DataFrame, token: str) -> None:
        post_tags = posts.select("send_day", F.explode("tags").alias("hashtag"))
        increments = count_posts(post_tags, "send_day", "hashtag").withColumn(
            "added_posts", F.col("posts")
        )
        # Collects only one value per day; filtering on literals enables partition pruning.
        affected_days = post_tags.agg(F.collect_set("send_day")).first()[0]
        merged = (
            self.counts.read()
            .filter(F.col("send_day").isin(affected_days))
            .unionByName(increments)
            .groupBy("send_day", "hashtag")
            .agg(
                F.sum("posts").alias("posts"), F.sum("added_posts").alias("added_posts")
            )
        )
        self.counts.replace_days(merged, token)


def refresh_daily_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily tag counts from the tagged topic.

    Returns one row per Tehran day and tag, with the total posts and those added from the topic.
    """
    daily = DailyHashtagCounts(spark, work_folder(spark, "daily-counts"))
    daily.build(read_table(spark, data_dir, "stored_posts"))
    daily.refresh(read_table(spark, data_dir, "tagged_messages"))
    return daily.counts.read()


def _apply_changes(changes: DataFrame, table: PostsFolder) -> DataFrame:
    """Upsert the changed posts, if any, and return them materialized."""
    observation = Observation()
    changes = materialize(changes.observe(observation, F.count("*").alias("posts")))
    if observation.get["posts"]:
        table.upsert(changes)
    return changes
