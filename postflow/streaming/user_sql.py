"""Run user-supplied SQL as a streaming query over the tagged topic."""

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postflow.operators.counts import POSTS_VIEW, register_posts_view
from postflow.plans.user_sql import run_query
from postflow.session import work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import stream_table
from postflow.streaming.runner import RunningJob, start_table_sink

MONTHLY_TAG_COUNTS_SQL = f"""
    SELECT
        persian_year,
        persian_month,
        array_size(hashtags) AS tag_count,
        count(*) AS messages,
        sum(coalesce(length(content), 0)) AS content_chars,
        max(tehran_time) AS last_tehran_time
    FROM {POSTS_VIEW}
    GROUP BY ALL
"""


def start_statement(
    messages: DataFrame, folder: str, statement: str, every: str | None = None
) -> RunningJob:
    """Start a streaming SQL query over the ``tagged_posts`` view and maintain its result table.

    Tries append mode first, then complete mode, which rewrites an aggregate after each batch. If
    neither is supported, raises ``ValueError`` with Spark's error messages. Each statement has its
    own subdirectory, so it never resumes from another statement's checkpoint.
    """
    spark = messages.sparkSession
    register_posts_view(messages)
    result_df = run_query(spark, statement)
    if not result_df.isStreaming:
        raise ValueError(f"the statement does not read the stream {POSTS_VIEW}")
    statement_dir = f"{folder}/{hashlib.sha256(statement.encode()).hexdigest()[:32]}"
    table = FolderTable(spark, f"{statement_dir}/result", result_df.schema)
    errors = []
    for mode in ("append", "complete"):
        try:
            return start_table_sink(result_df, table, mode, statement_dir, every)
        except AnalysisException as error:
            errors.append(str(error).partition("\n")[0])
    raise ValueError(
        f"the statement cannot run on a stream: {' '.join(dict.fromkeys(errors))}"
    )


def user_sql_stream(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_TAG_COUNTS_SQL
) -> DataFrame:
    """Run a SQL statement over the tagged topic, updating its result as messages arrive.

    By default, returns message counts grouped by Persian month and hashtag count.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_statement(messages, work_folder(spark, "statement"), statement)
        .wait()
        .read()
    )
