"""Stage 1: ingest landed feed pages into the raw topic as cleaned messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.feed import (
    REJECTED_ITEM_SCHEMA,
    accepted_messages,
    published_payload,
    screen_items,
)
from postflow.operators.messages import parse_tagged
from postflow.schemas import POST_FIELDS
from postflow.session import work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import stream_table
from postflow.sources.topics import FolderTopic, Topic
from postflow.streaming.runner import RunningJob, start_foreach_batch


def start_ingestion(
    pages: DataFrame, folder: str, topic: Topic, every: str | None = None
) -> RunningJob:
    """Publish one message per accepted item, keyed by ID. Write the rest to the rejected table."""
    rejected_table = FolderTable(
        pages.sparkSession, f"{folder}/rejected", REJECTED_ITEM_SCHEMA
    )

    def write_batch(items: DataFrame, token: str) -> None:
        topic.publish(accepted_messages(items), token)

    query = start_foreach_batch(
        screen_items(pages), write_batch, folder, every, rejected_table
    )
    return RunningJob(query, topic.read, rejected_table.read)


def ingest_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode feed pages into messages, so downstream stages receive individual, complete posts.

    Returns the published messages, parsed into one row per accepted item of each page.
    ``raw_data`` holds the item's JSON and ``raw_fields`` lists its top-level keys.
    """
    folder = work_folder(spark, "ingestion")
    pages = stream_table(spark, data_dir, "feed_pages")
    published = (
        start_ingestion(pages, folder, FolderTopic(spark, f"{folder}/topic"))
        .wait()
        .read()
    )
    parsed = parse_tagged(published, *POST_FIELDS).withColumn(
        "raw_data", published_payload()
    )
    return parsed.select(
        F.col("log_partition").alias("fetch_id"),
        F.col("log_offset").cast("int").alias("item_index"),
        *POST_FIELDS,
        "raw_data",
        F.array_join(F.sort_array(F.json_object_keys("raw_data")), ",").alias(
            "raw_fields"
        ),
    )
