"""Helpers to collect Spark and DuckDB results in a common format and compare them."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row

from postflow.sources.snapshots import TABLE_SCHEMAS, table_path
from postflow.statements import duckdb_statement


def collect_rows(df):
    """Collect a DataFrame's rows, converting arrays to tuples and aware timestamps to UTC."""
    return _arrow_to_rows(df.toArrow())


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in collect_rows(df.select(*columns))]
    return sorted(
        rows if len(columns) > 1 else [row[0] for row in rows], key=_nulls_first
    )


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each input and return the results."""
    input_df = spark.createDataFrame(pa.table({"input": pa.array(inputs)}))
    output_df = input_df.select(
        column_fn(input_df["input"].cast(data_type)).alias("output")
    )
    return [row.output for row in collect_rows(output_df)]


def run_duckdb_query(name, data_dir):
    """Run one of the library's DuckDB statements against a snapshot and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return _arrow_to_rows(connection.sql(duckdb_statement(name)).to_arrow_table())


def read_table_rows(data_dir, table_name):
    """Read all rows of a snapshot table."""
    return _arrow_to_rows(pq.read_table(table_path(data_dir, table_name)))


def get_distinct_tags(post):
    """Return the distinct tags of a stored post."""
    return set((post.hashtags or "").split(",")) - {""}


def tags_by_sender(posts):
    """Map each non-null sender to their distinct tags, omitting senders with no tags."""
    sender_tags = defaultdict(set)
    for post in posts:
        if post.sender_username is not None and get_distinct_tags(post):
            sender_tags[post.sender_username] |= get_distinct_tags(post)
    return sender_tags


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, including column names.

    Doubles are compared to nine significant digits.
    """
    actual, expected = (
        Counter(map(_comparison_key, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def assert_closed_windows(rows, data_dir):
    """Assert one row per closed window and tag, with a count between its on-time and total uses."""
    bounds = {
        row[:3]: row[3:] for row in run_duckdb_query("closed_window_bounds", data_dir)
    }
    counts = {row[:3]: row.use_count for row in rows}
    assert len(counts) == len(rows)
    assert counts.keys() >= {
        key for key, (on_time_count, _) in bounds.items() if on_time_count > 2
    }
    assert all(
        max(3, bounds[key][0]) <= count <= bounds[key][1]
        for key, count in counts.items()
    )


def assert_deduplicated_within_watermark(rows, data_dir):
    """Assert one row per ID and send time, matching one of that key's on-time records."""
    on_time_rows = run_duckdb_query("timely_copies", data_dir)
    assert sorted(row[:2] for row in rows) == sorted({row[:2] for row in on_time_rows})
    assert set(rows) <= set(on_time_rows)


def _arrow_to_rows(table):
    return [
        Row(**{name: _normalize_value(row[name]) for name in row})
        for row in table.to_pylist()
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, Decimal):
        return int(value)
    return tuple(value) if isinstance(value, list) else value


def _comparison_key(row):
    return tuple(
        (name, f"{value:.9g}" if isinstance(value, float) else value)
        for name, value in row.asDict().items()
    )


def _nulls_first(value):
    if isinstance(value, tuple):
        return True, tuple(map(_nulls_first, value))
    return value is not None, value
