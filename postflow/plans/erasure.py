"""Erase senders from every pipeline stage, so that a replay or reload cannot restore their data.

A *unit* is a page item, a message, an archive record or a stored post. It is keyed by ``stage``,
``holder`` (the key of its row) and ``place`` (its position in that row). Deletions are computed on
a narrow table of all units; the stage tables are then only filtered or rewritten from the result.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.arrays import remove_at_indices
from postflow.functions.json_values import (
    parse_json_array,
    parse_json_object,
    to_json_bytes,
    member,
    protect_json_literals,
    restore_json_literals,
    decode_utf8,
)
from postflow.operators.joins import lookup
from postflow.operators.parsing import with_pushdown_barrier, with_json_members
from postflow.operators.posts import count_posts, filter_not_null
from postflow.schemas import LOG_POSITION, RAW_PAYLOAD
from postflow.session import materialize, work_folder
from postflow.sources.archive import records_in, without_records
from postflow.sources.snapshots import read_table, table_path

# Stage -> the columns that uniquely identify its rows.
STAGE_ROW_KEYS = {
    "feed_pages": ("fetch_id",),
    "raw_messages": LOG_POSITION,
    "tagged_messages": LOG_POSITION,
    "archive_files": ("file_name",),
    "stored_posts": ("post_id",),
}
STAGE_TABLES = (*STAGE_ROW_KEYS, "archive_manifest")
UNREADABLE_TABLE = "unreadable"

_UNIT_KEYS = ("stage", "holder", "place")
_COUNT_COLUMNS = ("units_before", "erased_by_name", "erased_by_id", "units_after")


def erase_senders(
    tables: Mapping[str, DataFrame], usernames: DataFrame, path: str
) -> DataFrame:
    """Write the ``STAGE_TABLES`` to a new snapshot under ``path``, with ``usernames`` erased.

    A unit is erased by name if its sender or its payload's sender is in ``usernames``, and by id
    if its id or key matches the id of such a unit in any stage. Remaining unparseable data is
    listed in the snapshot's ``unreadable`` table. Returns per-stage counts, with ``units_after``
    computed from the written output.
    """
    spark = usernames.sparkSession
    units = materialize(_all_units(tables)).filter("is_unit")
    erased = materialize(
        _find_units_to_erase(units, materialize(usernames.toDF("value").distinct()))
    )
    positions = materialize(
        erased.groupBy("stage", "holder").agg(F.collect_list("place").alias("places"))
    )

    marked = {
        stage: _with_erasure_positions(stage, tables[stage], positions)
        for stage in STAGE_ROW_KEYS
    }
    cleaned = {stage: _apply_erasure(stage, df) for stage, df in marked.items()}
    cleaned["archive_manifest"] = _update_manifest_sizes(
        tables["archive_manifest"], marked["archive_files"]
    )
    for name, df in cleaned.items():
        df.select(*tables[name].columns).write.parquet(table_path(path, name))

    written = {name: read_table(spark, path, name) for name in STAGE_ROW_KEYS}
    remaining = materialize(_all_units(written))
    unreadable = remaining.filter(~F.col("is_readable")).select(*_UNIT_KEYS)
    unreadable.write.parquet(table_path(path, UNREADABLE_TABLE))
    metric_dfs = [
        spark.range(1).select(F.explode(F.lit(list(STAGE_ROW_KEYS))), F.lit("")),
        units.select("stage", F.lit("units_before")),
        erased.select("stage", "cause"),
        remaining.filter("is_unit").select("stage", F.lit("units_after")),
    ]
    counts = [F.count_if(F.col("count") == name).alias(name) for name in _COUNT_COLUMNS]
    return (
        reduce(DataFrame.union, metric_dfs)
        .toDF("stage", "count")
        .groupBy("stage")
        .agg(*counts)
    )


def erase_senders_everywhere(
    spark: SparkSession, data_dir: str, usernames: DataFrame | None = None
) -> DataFrame:
    """Apply an erasure request to the feed pages, both topics, the archive and the posts table.

    ``usernames`` is a single-column DataFrame of any size and defaults to the sender with the most
    stored posts. Writes to a copy and returns the erasure counts for each stage.
    """
    tables = {name: read_table(spark, data_dir, name) for name in STAGE_TABLES}
    if usernames is None:
        senders = count_posts(
            filter_not_null(tables["stored_posts"], "sender_username"),
            "sender_username",
        )
        usernames = (
            senders.orderBy(F.desc("posts"), "sender_username").limit(1).drop("posts")
        )
    return erase_senders(tables, usernames, work_folder(spark, "erased"))


def _all_units(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [_extract_units(stage, tables[stage]) for stage in STAGE_ROW_KEYS],
    )


def _extract_units(stage: str, df: DataFrame) -> DataFrame:
    """Extract each unit's ``names`` and ``ids``, plus a row for data too malformed to be a unit."""
    post, true_lit = F.col("post"), F.lit(True)
    names = [post["senderUsername"], member(post[RAW_PAYLOAD], "senderUsername")]
    ids, position, is_unit, is_readable = (
        [post["id"]],
        F.lit(0),
        true_lit,
        post.isNotNull(),
    )
    if stage == "feed_pages":
        items = parse_json_array(F.col("page")["items"])
        pages = with_json_members(df, "page", F.col("body")).withColumn("items", items)
        df = pages.filter(~F.array_size("items").eqNullSafe(0)).select(
            "fetch_id", F.posexplode_outer("items").alias("place", "item")
        )
        df = with_pushdown_barrier(df, post=parse_json_object(F.col("item")))
        position = F.col("place")
        is_unit = F.col("place").isNotNull()
    elif STAGE_ROW_KEYS[stage] == LOG_POSITION:
        df = with_json_members(df, "post", decode_utf8(F.col("msg_value")))
        ids.append(decode_utf8(F.col("msg_key")))
    else:
        names, ids, is_readable = (
            [F.col("sender_username")],
            [F.col("post_id")],
            true_lit,
        )
    if stage == "archive_files":
        df = records_in(df, "place")
        position = F.col("place")
        is_unit = is_readable = F.col("malformed_text").isNull()
    return df.select(
        F.lit(stage).alias("stage"),
        _row_key(stage),
        position.alias("place"),
        F.array(*(name.cast("string") for name in names)).alias("names"),
        F.array(*(id_col.cast("string") for id_col in ids)).alias("ids"),
        is_unit.alias("is_unit"),
        is_readable.alias("is_readable"),
    )


def _find_units_to_erase(units: DataFrame, usernames: DataFrame) -> DataFrame:
    """Return the key and erasure ``cause`` of each unit to erase."""

    def match_units(column: str, targets: DataFrame) -> DataFrame:
        exploded = filter_not_null(
            units.withColumn("value", F.explode(column)), "value"
        )
        return lookup(exploded, targets, ["value"], "left_semi")

    name_matches = materialize(match_units("names", usernames))
    ids = (
        name_matches.select(F.get("ids", 0).alias("value"))
        .filter(F.col("value") != "")
        .distinct()
    )
    all_matches = name_matches.select(*_UNIT_KEYS, F.lit(True).alias("is_named")).union(
        match_units("ids", materialize(ids)).select(*_UNIT_KEYS, F.lit(False))
    )
    cause = F.when(F.bool_or("is_named"), "erased_by_name").otherwise("erased_by_id")
    return all_matches.groupBy(*_UNIT_KEYS).agg(cause.alias("cause"))


def _row_key(stage: str) -> Column:
    return F.concat_ws(":", *STAGE_ROW_KEYS[stage]).alias("holder")


def _with_erasure_positions(
    stage: str, df: DataFrame, positions: DataFrame
) -> DataFrame:
    stage_positions = positions.filter(F.col("stage") == stage).drop("stage")
    return lookup(df.select("*", _row_key(stage)), stage_positions, ["holder"], "left")


def _apply_erasure(stage: str, marked: DataFrame) -> DataFrame:
    """Remove the marked units, rewriting only the pages and files that have ``places`` to erase."""
    body, positions = F.col("body"), F.col("places")
    if stage == "archive_files":
        return marked.withColumn(
            "body", F.nvl2(positions, without_records(body, positions), body)
        )
    if stage != "feed_pages":
        return marked.filter(positions.isNull())

    def remove_items(key: Column, value: Column) -> Column:
        remaining_items = F.to_variant_object(
            remove_at_indices(parse_json_array(value), positions)
        )
        return F.when(key == "items", remaining_items).otherwise(value)

    pages = with_json_members(
        marked, "page", F.when(positions.isNotNull(), protect_json_literals(body))
    )
    rewritten = to_json_bytes(F.transform_values("page", remove_items)).cast("string")
    pages = with_pushdown_barrier(pages, rewritten=rewritten)
    return pages.withColumn(
        "body", F.nvl2(positions, restore_json_literals(F.col("rewritten")), body)
    )


def _update_manifest_sizes(manifest: DataFrame, marked_files: DataFrame) -> DataFrame:
    """Subtract the erased bytes from manifest sizes, so existing corruption remains detectable."""
    body = F.col("body")
    erased_bytes = F.octet_length(body) - F.octet_length(
        without_records(body, F.col("places"))
    )
    size_deltas = filter_not_null(marked_files, "places").select(
        "file_name", erased_bytes.alias("erased_bytes")
    )
    entries = lookup(manifest, materialize(size_deltas), ["file_name"], "left")
    return entries.withColumn(
        "size_bytes", F.col("size_bytes") - F.zeroifnull("erased_bytes")
    )
