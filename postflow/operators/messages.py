"""Parse, tag and serialize messages of the raw and tagged topics, in batch or streaming mode."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from postflow.functions.clock import (
    format_send_time,
    parse_persian_clock,
    parse_send_time,
)
from postflow.functions.json_values import (
    parse_json_string,
    parse_json_object,
    to_json_bytes,
    decode_utf8,
)
from postflow.functions.text import (
    extract_hashtags,
    join_tags,
    null_if_empty,
    split_tags,
)
from postflow.operators.parsing import (
    with_pushdown_barrier,
    with_json_fields,
    with_json_members,
)
from postflow.schemas import (
    LOG_ORDER,
    MESSAGE_COLUMNS,
    POST_FIELDS,
    RAW_PAYLOAD,
    TAGGED_FIELDS,
)


def parse_tagged(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse only the requested ``TAGGED_FIELDS`` into columns (all eight by default).

    ``readable`` indicates whether the value is a JSON object; if not, all fields are null.
    ``hashtags`` is an array, or null if the JSON field is not one. Requesting the ``send_time``
    string also adds its parsed timestamp, ``sent_at``.
    """
    columns = columns or tuple(TAGGED_FIELDS)
    fields_ddl = ", ".join(
        f"{TAGGED_FIELDS[name]}: {'variant' if name == 'hashtags' else 'string'}"
        for name in columns
    )
    post = F.col("post")
    values = {name: post[TAGGED_FIELDS[name]] for name in columns}
    if "hashtags" in values:
        values["hashtags"] = values["hashtags"].try_cast("array<string>")
    if "send_time" in values:
        values["sent_at"] = parse_send_time(values["send_time"])
    parsed = with_json_fields(messages, "post", _value_text(), fields_ddl)
    return with_pushdown_barrier(parsed, readable=post.isNotNull(), **values).drop(
        "post"
    )


def parse_payloads(
    messages: DataFrame, *columns: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse raw messages, keeping those with an object payload and JSON strings in ``columns``.

    ``payload`` maps the payload's field names to their values. The ``optional`` fields are cast
    to strings regardless of their JSON type.
    """
    post = F.col("post")
    parsed = with_pushdown_barrier(
        with_json_members(messages, "post", _value_text()),
        payload=parse_json_object(post[RAW_PAYLOAD]),
        **{name: parse_json_string(post[POST_FIELDS[name]]) for name in columns},
        **{name: post[POST_FIELDS[name]].cast("string") for name in optional},
    )
    return parsed.dropna(subset=["payload", *columns]).drop("post")


def tag_messages(messages: DataFrame) -> DataFrame:
    """Convert raw messages to tagged ones: key by ID, drop the payload and add ``hashtags``.

    All other fields are passed through. A message that cannot be tagged is left unchanged and
    gets a rejection ``reason``.
    """
    members = F.col("members")
    parsed = with_json_members(messages, "members", _value_text())
    reason = (
        F.when(members.isNull(), "corrupt")
        .when(~F.map_contains_key(members, RAW_PAYLOAD), "no_payload")
        .when(parse_json_string(members["id"]).isNull(), "bad_id")
        .when(parse_json_string(members["content"]).isNull(), "no_content")
    )
    retained = F.map_filter(
        members, lambda name, _: ~name.isin(RAW_PAYLOAD, "hashtags")
    )
    tags = F.to_variant_object(extract_hashtags(members["content"].cast("string")))
    tagged_cols = {
        "msg_key": members["id"].cast("string").cast("binary"),
        "msg_value": to_json_bytes(
            F.map_concat(retained, F.create_map(F.lit("hashtags"), tags))
        ),
    }
    output_cols = {
        name: F.nvl2("reason", name, column) for name, column in tagged_cols.items()
    }
    validated = with_pushdown_barrier(parsed, reason=reason)
    return validated.withColumns(output_cols).select(*MESSAGE_COLUMNS, "reason")


def rejection_reason() -> Column:
    """Return the reason a parsed tagged message cannot be stored as a post, or null if it can."""
    return (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(~F.col("readable"), "corrupt")
        .when(null_if_empty("post_id").isNull(), "no_id")
        .when(F.col("sent_at").isNull(), "bad_time")
    )


def message_validation_error() -> Column:
    """Return a parsed tagged message's first error, including tag and key errors; null if valid."""
    key_matches_id = F.col("msg_key").eqNullSafe(F.col("post_id").cast("binary"))
    return (
        rejection_reason()
        .when(_has_invalid_tags(), "bad_tags")
        .when(~key_matches_id, "key_mismatch")
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason`` and drop that column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return df.filter(F.col("reason").isNotNull())


def write_rejected(
    df: DataFrame, write: Callable[[DataFrame], None]
) -> tuple[int, int]:
    """Pass the rejected rows to ``write`` and return the total and rejected row counts.

    Both counts are observed during the write, so ``write`` must trigger an action on its input.
    """
    counts = Observation()
    write(
        rejected(
            df.observe(
                counts, F.count("*").alias("all"), F.count("reason").alias("bad")
            )
        )
    )
    return counts.get["all"], counts.get["bad"]


def with_rejection_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` to parsed messages. Only rejected ones keep their raw bytes, for replay."""
    is_rejected = F.col("reason").isNotNull()
    return parsed.withColumn("reason", reason).withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "msg_value")}
    )


def as_stored_posts(parsed: DataFrame) -> DataFrame:
    """Convert parsed tagged messages to the posts table schema, followed by ``LOG_ORDER``."""
    posts = parsed.withColumns(
        {"send_time": F.col("sent_at"), "hashtags": join_tags("hashtags")}
    )
    return posts.select(*TAGGED_FIELDS, *LOG_ORDER)


def as_tagged_messages(posts: DataFrame) -> DataFrame:
    """Convert stored posts to tagged messages logged now, with one log partition per task."""
    log_cols = {
        "log_partition": F.spark_partition_id().cast("bigint"),
        "log_offset": F.monotonically_increasing_id(),
        "logged_at": F.current_timestamp(),
    }
    return _encode_messages(
        posts.withColumns({"hashtags": split_tags("hashtags"), **log_cols})
    )


def mend_messages(messages: DataFrame) -> DataFrame:
    """Return repaired versions of the invalid tagged messages, dropping unrecoverable ones.

    The key is set from the ID, invalid tags are re-extracted from the content, and an invalid
    send time falls back to ``send_time_persian``, which has minute precision.
    """
    invalid = parse_tagged(messages).filter(message_validation_error().isNotNull())
    tags = F.when(_has_invalid_tags(), extract_hashtags("content")).otherwise(
        F.col("hashtags")
    )
    repaired_cols = {
        "post_id": null_if_empty("post_id"),
        "send_time": F.coalesce("sent_at", parse_persian_clock("send_time_persian")),
        "hashtags": tags,
    }
    return _encode_messages(
        invalid.withColumns(repaired_cols).dropna(subset=list(repaired_cols))
    )


def _encode_messages(posts: DataFrame) -> DataFrame:
    """Serialize posts with a timestamp, a tag array and ``LOG_ORDER`` as tagged messages."""
    df = posts.withColumn("send_time", format_send_time("send_time"))
    value = F.struct(
        *[F.col(column).alias(name) for column, name in TAGGED_FIELDS.items()]
    )
    key = F.col("post_id").cast("binary")
    return df.select(
        key.alias("msg_key"), to_json_bytes(value).alias("msg_value"), *LOG_ORDER
    )


def _has_invalid_tags() -> Column:
    contains_null = F.size(F.array_compact("hashtags")) < F.size("hashtags")
    return F.col("hashtags").isNull() | contains_null


def _value_text() -> Column:
    return decode_utf8(F.col("msg_value"))
