"""Snapshot directories, with one Parquet table ``<name>.parquet`` per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from postflow import schemas
from postflow.session import batch_bytes, work_folder
from postflow.sources.posts_table import PostsFolder

TABLE_SCHEMAS = {
    "feed_pages": schemas.FEED_PAGE_SCHEMA,
    "raw_messages": schemas.MESSAGE_SCHEMA,
    "tagged_messages": schemas.MESSAGE_SCHEMA,
    "consumer_offsets": schemas.CONSUMER_OFFSET_SCHEMA,
    "archive_files": schemas.ARCHIVE_FILE_SCHEMA,
    "archive_manifest": schemas.ARCHIVE_MANIFEST_SCHEMA,
    "stored_posts": schemas.STORED_POST_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a snapshot table in size-limited micro-batches, with no ordering guarantee."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    glob_pattern = table_path(data_dir, f"{{{table_name}}}")
    return reader.option("maxBytesPerTrigger", batch_bytes(spark)).parquet(glob_pattern)


def copy_posts_table(spark: SparkSession, data_dir: str) -> PostsFolder:
    """Copy a snapshot's posts into a writable working table."""
    table = PostsFolder(spark, work_folder(spark, "posts"))
    table.append(read_table(spark, data_dir, "stored_posts"))
    return table
