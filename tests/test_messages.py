"""Tests for page and message validation and publishing. The malformed JSON is synthetic."""

import json

from postflow.operators.feed import accepted_messages, published_payload, screen_items
from postflow.operators.messages import (
    mend_messages,
    message_validation_error,
    parse_tagged,
    tag_messages,
)
from postflow.schemas import POST_FIELDS, TAGGED_FIELDS
from tests.builders import (
    ABSENT,
    START,
    create_table_df,
    item,
    message,
    page,
    raw,
    tagged,
)
from tests.odd_rows import MALFORMED_PAYLOADS
from tests.results import collect_rows, read_table_rows, values
from tests.running import parametrize_snapshots


def messages(spark, *rows):
    return create_table_df(spark, "tagged_messages", rows)


def as_text(value):
    is_str_or_none = value is None or isinstance(value, str)
    return (
        value
        if is_str_or_none
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def get_valid_items(page):
    try:
        items = json.loads(page.body)["items"]
    except (TypeError, KeyError, ValueError):
        return {}
    if page.status_code != 200 or not isinstance(items, list):
        return {}
    return {
        (page.fetch_id, item_index): post
        for item_index, post in enumerate(items)
        if isinstance(post, dict)
        and post.keys() >= set(POST_FIELDS.values())
        and isinstance(post["id"], str)
        and isinstance(post["content"], str)
        and post["content"]
    }


@parametrize_snapshots("ingest_feed_pages", "odd", "sample")
def test_ingestion_publishes_valid_items_with_all_fields_except_image(rows, data_dir):
    expected = {}
    for page in read_table_rows(data_dir, "feed_pages"):
        expected |= get_valid_items(page)
    assert sorted((row.fetch_id, row.item_index) for row in rows) == sorted(expected)
    for row in rows:
        post = expected[row.fetch_id, row.item_index]
        payload = {
            name: value for name, value in post.items() if name != "image" or not value
        }
        assert json.loads(row.raw_data) == payload
        assert row.raw_fields == ",".join(sorted(payload))
        assert all(
            row[column] == as_text(post[name]) for column, name in POST_FIELDS.items()
        )


@parametrize_snapshots("republish_stored_posts", "odd", "sample")
def test_republished_messages_contain_all_post_fields(rows, data_dir):
    posts_by_id = {
        post.post_id: post for post in read_table_rows(data_dir, "stored_posts")
    }
    assert sorted(row.msg_key for row in rows) == sorted(posts_by_id)
    for row in rows:
        post = posts_by_id[row.msg_key]
        fields = post.asDict() | {
            "send_time": post.send_time
            and post.send_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
            "hashtags": [tag for tag in (post.hashtags or "").split(",") if tag],
        }
        expected_payload = {
            name: fields[column] for column, name in TAGGED_FIELDS.items()
        }
        assert json.loads(row.msg_value) == expected_payload
        assert [*row[2:-1], list(row.hashtags)] == list(expected_payload.values())


def test_message_must_be_single_complete_utf8_json_object(spark):
    suffixes = (b",{}", b"]", b",null]} junk", b",0] <html>", b',null],"values":[{}')
    malformed_df = messages(
        spark,
        *map(
            message,
            [*MALFORMED_PAYLOADS, *(b'{"id":"1"}' + suffix for suffix in suffixes)],
        ),
    )
    assert set(values(parse_tagged(malformed_df), "readable", "post_id")) == {
        (False, None)
    }
    assert set(values(tag_messages(malformed_df), "reason")) == {"corrupt"}


def test_page_with_trailing_data_is_rejected(spark):
    body = json.dumps({"items": [item()]}) + ",0] <html>"
    assert values(
        screen_items(create_table_df(spark, "feed_pages", [page(body)])), "reason"
    ) == ["bad_body"]


def test_payload_preserves_large_numbers_and_unpaired_surrogates(spark):
    literals = ["1e400", "9" * 45, "[0.1,-2.5E-400,3]", '"1e400, \\"1e5"']
    literals += map(json.dumps, [chr(0xD83D), f"\N{ROCKET}{chr(0xDE00)}", "\\ud83d"])
    pages = [
        page(json.dumps({"items": [item(x="?")]}).replace('"?"', text))
        for text in literals
    ]
    published_df = accepted_messages(
        screen_items(create_table_df(spark, "feed_pages", pages))
    )
    payloads = values(
        published_df.withColumn("payload", published_payload()),
        "log_partition",
        "payload",
    )
    assert [json.loads(payload, parse_float=str)["x"] for _, payload in payloads] == [
        json.loads(text, parse_float=str) for text in literals
    ]


def test_duplicate_json_keys_use_last_value(spark):
    value = (
        b'{"id":"1","id":"2","content":"#a","content":"#b","raw-data":{"x":1,"x":2}}'
    )
    duplicate_keys_df = messages(spark, message(value))
    assert values(parse_tagged(duplicate_keys_df), "post_id", "content") == [
        ("2", "#b")
    ]
    assert values(
        parse_tagged(tag_messages(duplicate_keys_df)), "post_id", "hashtags"
    ) == [("2", ("b",))]


def test_non_string_values_in_string_fields_are_read_as_compact_json(spark):
    mistyped_df = messages(
        spark, tagged(10**30, content={"a": [1, True]}, tags="no array")
    )
    parsed = values(parse_tagged(mistyped_df), "post_id", "content", "hashtags")
    assert parsed == [(str(10**30), '{"a":[1,true]}', None)]


def test_tagging_preserves_all_fields_except_raw_payload(spark):
    extra_fields = {
        "content": "#a#b #a",
        "likes": 3,
        "files": [{"size": 1.5}],
        "senderName": None,
    }
    [published] = collect_rows(
        tag_messages(messages(spark, raw("7", **extra_fields, type=ABSENT)))
    )
    assert published.msg_key == b"7"
    expected = item("7", **extra_fields, type=ABSENT, hashtags=["a", "b", "a"])
    assert json.loads(published.msg_value) == expected


def test_tagging_preserves_original_bytes_of_rejected_messages(spark):
    messages_by_reason = {
        "no_payload": raw(payload=ABSENT),
        "bad_id": raw(7),
        "no_content": raw(content=None),
    }
    actual = values(
        tag_messages(messages(spark, *messages_by_reason.values())),
        "reason",
        "msg_value",
    )
    assert dict(actual) == {
        reason: row["msg_value"] for reason, row in messages_by_reason.items()
    }


def test_repaired_messages_pass_validation(spark):
    messages_df = messages(
        spark,
        tagged("sound"),
        tagged("bad tags", tags=[None], content="#a"),
        tagged("bad time", tags=["b"], sendTime="yesterday"),
        tagged("bad key", tags=["c"]) | {"msg_key": None},
        tagged("hopeless", sendTime=None, sendTimePersian=None),
    )
    repaired_df = parse_tagged(mend_messages(messages_df)).withColumn(
        "fault", message_validation_error()
    )
    assert values(repaired_df, "post_id", "sent_at", "hashtags", "fault") == [
        ("bad key", START, ("c",), None),
        ("bad tags", START, ("a",), None),
        ("bad time", START, ("b",), None),
    ]
