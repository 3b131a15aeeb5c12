"""Test that jobs using the eight-column post schema preserve columns added by schema evolution."""

from pyspark.sql import functions as F
from postflow.sources.commits import KeyedTable
from tests.results import values


def test_compaction_preserves_columns_missing_from_writer_schema(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("postflow.sources.commits.MAX_LIVE_COMMITS", 2)
    narrow_table = KeyedTable(spark, folder, "id bigint", ["id"])
    wide_table = KeyedTable(spark, folder, "id bigint, likes int", ["id"])
    wide_table.replace(spark.range(5_000).withColumn("likes", F.lit(1)))
    wide_table.upsert(spark.range(1).withColumn("likes", F.lit(2)))
    for start_id, row_count, expected_effect in (
        (10**5, 1, "merges"),
        (10**6, 50_000, "replaces"),
    ):
        narrow_table.append(spark.range(start_id, start_id + row_count))
        narrow_table.compact_if_due()
        assert narrow_table.commits()[-1].effect == expected_effect
        assert wide_table.read().agg(F.sum("likes")).first()[0] == 5_001
