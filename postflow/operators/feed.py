"""Parsing and validation of fetched feed pages into accepted and rejected items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.json_values import (
    MARKER,
    parse_json_array,
    parse_json_string,
    parse_json_object,
    is_empty_value,
    to_json_bytes,
    protect_json_literals,
    restore_json_literals,
)
from postflow.functions.text import null_if_empty
from postflow.operators.parsing import with_pushdown_barrier, with_json_members
from postflow.schemas import POST_FIELDS, RAW_PAYLOAD

HTTP_OK = 200

# Sentinel item_index for a row that represents an entire page.
WHOLE_PAGE_INDEX = -1

# Fields that must be present in every item, though their values may be null.
REQUIRED_FIELDS = (
    "sendTime",
    "sendTimePersian",
    "senderName",
    "senderUsername",
    "type",
)

# This is the only space outside string literals in a message, so it locates the payload.
_PAYLOAD_PREFIX = f', "{RAW_PAYLOAD}":'

REJECTED_ITEM_SCHEMA = (
    "fetch_id bigint, item_index int, reason string, post_id string, missing_fields string, "
    "fetched_at timestamp, refused_text string"
)


def parse_pages(pages: DataFrame, body: Column | None = None) -> DataFrame:
    """Add parsed ``items`` to valid pages and a ``page_fault`` error code to invalid ones."""
    body = F.col("body") if body is None else body
    is_http_ok = F.col("status_code").eqNullSafe(HTTP_OK)
    parsed = with_json_members(pages, "page", F.when(is_http_ok, body))
    page_error = (
        F.when(~is_http_ok, "bad_status")
        .when(F.col("page").isNull(), "bad_body")
        .when(F.col("items").isNull(), "no_items")
    )
    return (
        with_pushdown_barrier(parsed, items=parse_json_array(F.col("page")["items"]))
        .withColumn("page_fault", page_error)
        .drop("page")
    )


def screen_items(pages: DataFrame) -> DataFrame:
    """Return one row per item or rejected page, so an invalid item never fails its whole page.

    Rejected rows populate the ``REJECTED_ITEM_SCHEMA`` columns. Accepted rows have a null
    ``reason``, and their ``msg_value`` is the message to publish.
    """
    is_page_rejected = F.col("page_fault").isNotNull()
    items = (
        parse_pages(pages, protect_json_literals(F.col("body")))
        .withColumn("body", F.when(is_page_rejected, F.col("body")))
        .select("*", F.posexplode_outer("items").alias("item_index", "item"))
        .filter(is_page_rejected | F.col("item_index").isNotNull())
    )
    members = F.col("members")
    reason = F.col("reason")
    items = with_pushdown_barrier(items, members=parse_json_object(F.col("item")))
    items = with_pushdown_barrier(
        items, reason=F.coalesce("page_fault", _item_rejection_reason(members))
    )
    items = with_pushdown_barrier(
        items,
        post_id=parse_json_string(members["id"]),
        text=F.nvl2(
            reason, F.coalesce("body", F.to_json("item")), _raw_message(members)
        ),
    )
    text = restore_json_literals(F.col("text"))
    return items.select(
        "fetch_id",
        F.coalesce("item_index", F.lit(WHOLE_PAGE_INDEX)).alias("item_index"),
        "reason",
        restore_json_literals(F.col("post_id")).alias("post_id"),
        F.when(reason == "missing_field", _missing_fields(members)).alias(
            "missing_fields"
        ),
        "fetched_at",
        F.when(reason.isNotNull(), text).alias("refused_text"),
        F.when(reason.isNull(), text.cast("binary")).alias("msg_value"),
    )


def accepted_messages(validated_items: DataFrame) -> DataFrame:
    """Convert accepted items to messages whose log order is fetch time, page and item index."""
    return validated_items.filter(F.col("reason").isNull()).select(
        F.col("post_id").cast("binary").alias("msg_key"),
        "msg_value",
        F.col("fetch_id").alias("log_partition"),
        F.col("item_index").cast("bigint").alias("log_offset"),
        F.col("fetched_at").alias("logged_at"),
    )


def published_payload() -> Column:
    """Extract the raw payload verbatim from a row of ``accepted_messages``."""
    after_prefix = F.split_part(
        F.col("msg_value").cast("string"), F.lit(_PAYLOAD_PREFIX), F.lit(2)
    )
    return F.left(after_prefix, F.length(after_prefix) - 1)


def _item_rejection_reason(members: Column) -> Column:
    return (
        F.when(members.isNull(), "not_object")
        .when(parse_json_string(members["id"]).isNull(), "bad_id")
        .when(
            null_if_empty(parse_json_string(members["content"])).isNull(), "no_content"
        )
        .when(_missing_fields(members) != "", "missing_field")
    )


def _missing_fields(members: Column) -> Column:
    missing_names = [
        F.when(~F.map_contains_key(members, name), name) for name in REQUIRED_FIELDS
    ]
    return F.concat_ws(",", *missing_names)


def _raw_message(members: Column) -> Column:
    """Serialize the seven post fields and the full item to JSON, omitting the large image data."""
    payload = F.map_filter(
        members, lambda name, value: (name != "image") | is_empty_value(value)
    )
    fields = [members[name].alias(name) for name in POST_FIELDS.values()]
    message_json = to_json_bytes(F.struct(*fields, payload.alias(MARKER))).cast(
        "string"
    )
    return F.replace(message_json, F.lit(f',"{MARKER}":'), F.lit(_PAYLOAD_PREFIX))
