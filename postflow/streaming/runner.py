"""Helpers for starting streaming queries and writing their output to sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.operators.messages import write_rejected
from postflow.schemas import MESSAGE_COLUMNS, REJECTED_MESSAGE_SCHEMA
from postflow.session import cached, default_settings
from postflow.sources.commits import FolderTable, KeyedTable
from postflow.streaming.progress import late_updates

# Store state in RocksDB instead of on the heap, and merge each sender's sessions locally before
# the shuffle. Values already set on the Spark session take precedence.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# No-data micro-batches only benefit queries that emit windows as they close. Other queries can
# evict expired state in the next batch that has input.
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query, with readers for its output and rejected messages so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    read_rejected: Callable[[], DataFrame] | None = None

    def wait(self) -> "RunningJob":
        """Block until the query terminates, raising its exception if it fails."""
        self.query.awaitTermination()
        return self

    def dropped_as_late(self) -> int:
        """Return the number of late state updates dropped in recent micro-batches."""
        return sum(map(late_updates, self.query.recentProgress))


def get_checkpoint_dir(folder: str) -> str:
    """Return the checkpoint directory for a job's offsets and state, separate from its output."""
    return f"{folder}/progress"


def rejected_messages_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return a job's dead-letter table, with each message's raw bytes and rejection reason."""
    return FolderTable(spark, f"{folder}/rejected", REJECTED_MESSAGE_SCHEMA)


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # The number of state partitions is fixed on the first run. Default to one per core.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, {**STREAM_DEFAULTS, **shuffle_conf}):
        return writer.trigger(**trigger).start(
            checkpointLocation=get_checkpoint_dir(folder)
        )


def start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    folder: str,
    every: str | None = None,
    rejected_table: FolderTable | None = None,
) -> StreamingQuery:
    """Call ``write_fn(batch_df, token)`` for each non-empty micro-batch.

    Each batch is cached, so it is computed once even with multiple outputs. The idempotency token
    is stable across retries of a batch and unique across all batches and queries.

    If ``rejected_table`` is given, rows with a ``reason`` are first appended to it, in the same
    pass that computes and counts the batch. ``write_fn`` still receives all rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = _get_idempotency_token(batch_df, batch_id)
        with cached(batch_df):
            if rejected_table is not None and token not in rejected_table.tokens():
                row_count, _ = write_rejected(
                    batch_df, partial(rejected_table.append, token=token)
                )
            else:
                # The count also updates the state when the sinks skip an already committed batch.
                row_count = batch_df.count()
            if row_count:
                write_fn(batch_df, token)

    writer = stream_df.writeStream.foreachBatch(write_batch)
    return start_writer(stream_df.sparkSession, writer, folder, every)


def start_table_sink(
    stream_df: DataFrame,
    table: FolderTable,
    mode: str,
    folder: str,
    every: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> RunningJob:
    """Write each micro-batch directly to ``table``, without caching or counting it.

    The output ``mode`` determines whether a batch is appended, upserted or overwrites the table.
    """
    write_fn = getattr(
        table, {"append": "append", "update": "upsert", "complete": "replace"}[mode]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = _get_idempotency_token(batch_df, batch_id)
        if token in table.tokens():
            # An already committed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, token)
        after_batch()

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    with default_settings(stream_df.sparkSession, DISABLE_NO_DATA_BATCHES):
        return RunningJob(
            start_writer(stream_df.sparkSession, writer, folder, every), table.read
        )


def start_append_sink(
    stream_df: DataFrame,
    folder: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> RunningJob:
    """Append finalized rows to the job's output exactly once, using Spark's file sink."""
    spark = stream_df.sparkSession
    path = f"{folder}/result"
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    query = start_writer(spark, writer, folder, every)
    return RunningJob(query, lambda: spark.read.schema(stream_df.schema).parquet(path))


def start_split_sink(
    validated_df: DataFrame,
    columns: Sequence[str],
    folder: str,
    every: str | None = None,
) -> RunningJob:
    """Append the ``columns`` of accepted messages to one folder, and rejected messages to another.

    The folders are partitions of a single file sink, so each batch commits to both atomically.
    """
    output_columns = dict.fromkeys((*MESSAGE_COLUMNS, "reason", *columns))
    output_df = validated_df.select(
        *output_columns, F.col("reason").isNotNull().alias("rejected")
    )
    with default_settings(validated_df.sparkSession, DISABLE_NO_DATA_BATCHES):
        job = start_append_sink(output_df, folder, every, partition_by=["rejected"])
    return RunningJob(
        job.query,
        lambda: job.read().filter(~F.col("rejected")).select(*columns),
        lambda: job.read().filter("rejected").drop("rejected"),
    )


def start_upsert_sink(
    stream_df: DataFrame, keys: Sequence[str], folder: str, every: str | None = None
) -> RunningJob:
    """Upsert the changed rows of a streaming aggregation into the job's result table."""
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/result", stream_df.schema, keys
    )
    return start_table_sink(stream_df, table, "update", folder, every)


def _get_idempotency_token(batch_df: DataFrame, batch_id: int) -> str:
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"
