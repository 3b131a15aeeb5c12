"""Export the posts table to downstream consumers as TSV, messages or a hashtag index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import split_tags
from postflow.operators.messages import as_tagged_messages, parse_tagged
from postflow.schemas import STORED_POST_SCHEMA, TAGGED_FIELDS
from postflow.session import shuffle_partitions, work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.lossless_tsv import read_lossless, write_lossless
from postflow.sources.snapshots import read_table
from postflow.sources.topics import FolderTopic

INDEX_BUCKETS = 32
INDEX_ENTRY_SCHEMA = (
    "hashtag string, post_id string, first_position int, uses int, send_time timestamp, "
    "sender_username string"
)


def export_posts_tsv_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts table for text-based tools as TSV that round-trips without loss.

    Returns the rows read back from the export.
    """
    path = work_folder(spark, "export")
    write_lossless(read_table(spark, data_dir, "stored_posts"), path)
    return read_lossless(spark, path, STORED_POST_SCHEMA)


def republish_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored posts to a topic to backfill a new consumer.

    Returns each published message, both as raw text and as parsed fields.
    """
    topic = FolderTopic(spark, work_folder(spark, "republished"))
    topic.publish(as_tagged_messages(read_table(spark, data_dir, "stored_posts")))
    return parse_tagged(topic.read()).select(
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        *TAGGED_FIELDS,
    )


class HashtagIndex:
    """An inverted index with a row per tag and post, holding the tag's first position and count.

    The table is partitioned by a hash bucket of the tag. Files in a partition are sorted by tag, so
    a lookup skips most of them using min/max statistics, while a very common tag spans many files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = FolderTable(
            spark, path, f"{INDEX_ENTRY_SCHEMA}, bucket int", ["bucket"]
        )

    def rebuild(self, posts: DataFrame) -> None:
        sort_keys = ("bucket", "hashtag", "post_id")
        tag_uses = posts.select(
            F.posexplode(split_tags("hashtags")).alias("place", "hashtag"),
            "post_id",
            "send_time",
            "sender_username",
        )
        first_position = F.min("place") + 1
        use_count = F.count("*").cast("int")
        self._table.replace(
            tag_uses.withColumn("bucket", _bucket(F.col("hashtag")))
            .repartitionByRange(shuffle_partitions(posts.sparkSession), *sort_keys)
            .groupBy(*sort_keys, "send_time", "sender_username")
            .agg(first_position.alias("first_position"), use_count.alias("uses"))
            .sortWithinPartitions(*sort_keys)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def find(self, hashtag: str) -> DataFrame:
        """Return the index entries for ``hashtag``."""
        bucket_entries = self._table.read().filter(
            F.col("bucket") == _bucket(F.lit(hashtag))
        )
        return bucket_entries.filter(F.col("hashtag") == hashtag).drop("bucket")


def post_hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from tags to posts, so that tag lookups avoid a full table scan.

    Returns the index, which has a row per tag and post.
    """
    index = HashtagIndex(spark, work_folder(spark, "hashtag-index"))
    index.rebuild(read_table(spark, data_dir, "stored_posts"))
    return index.read()


def _bucket(hashtag: Column) -> Column:
    return F.pmod(F.hash(hashtag), F.lit(INDEX_BUCKETS))
