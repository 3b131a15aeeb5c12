"""Topics of keyed messages, backed by Kafka or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schemas import LOG_ORDER, MESSAGE_SCHEMA, MESSAGE_COLUMNS
from postflow.session import batch_bytes
from postflow.sources.commits import FolderTable
from postflow.sources.storage import Folder

MESSAGES_PER_CORE = 500_000


class Topic(Protocol):
    """A log of messages conforming to ``schemas.MESSAGE_SCHEMA``."""

    def stream(self) -> DataFrame:
        """Stream from the earliest offset in bounded micro-batches, tolerating data loss."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Append messages, using ``token`` as the batch's idempotency key where supported."""


class FolderTopic:
    """A Parquet-backed topic with exactly-once publishing.

    Messages retain the log position they are published with. Jobs propagate the position of each
    source record, which preserves feed order through every stage.

    Each micro-batch reads the oldest files, up to ``max_batch_bytes``. File contents and
    modification times follow log order, so ordering is preserved across batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_batch_bytes: int | None = None
    ):
        self._table = FolderTable(spark, path, MESSAGE_SCHEMA)
        self._limit = {"maxBytesPerTrigger": max_batch_bytes or batch_bytes(spark)}

    def stream(self) -> DataFrame:
        return stream_folder(
            self._table.spark, self._table.folder.path, MESSAGE_SCHEMA, **self._limit
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        def write_files(path: str) -> None:
            messages.select(*MESSAGE_COLUMNS).orderBy(*LOG_ORDER).write.parquet(path)
            output_dir = Folder(self._table.spark, path)
            output_dir.date_in_order(sorted(output_dir.names("part-"), key=len))

        self._table.commit(write_files, token)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Publishing is at-least-once, and the broker assigns log positions. ``options`` are passed to
    the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Allow a hot Kafka partition to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        max_offsets = MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return {"maxOffsetsPerTrigger": str(max_offsets), **self.read_options()}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.stream_options())
        )

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self.read_options()))

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        to_kafka(messages).write.save(format="kafka", **self.write_options())


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("logged_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the key and value columns expected by the Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def stream_folder(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    Each micro-batch reads all available files unless ``options`` set a limit. Files that expire
    before they are read are skipped.
    """
    Folder(spark, path).create()
    reader = spark.readStream.schema(schema).options(ignoreMissingFiles=True, **options)
    return reader.parquet(path, recursiveFileLookup=True)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic at ``kafka://host:port[,host:port]/name[?option=value]`` or a directory path."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location)
    url = urlsplit(location)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaTopic(spark, url.netloc, topic_name, dict(parse_qsl(url.query)))
