"""Test data builders. All posts, names and IDs are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postflow.schemas import TAGGED_FIELDS
from postflow.sources.snapshots import TABLE_SCHEMAS

START = datetime(2022, 3, 1, 6, 0, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Sentinel value that omits a field from the JSON object.
ABSENT = object()

ARCHIVE_HEADER = "\t".join(TAGGED_FIELDS.values()) + "\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1_000_000)


def at(seconds):
    return START + timedelta(seconds=seconds)


def item(post_id="1", sent=0, **members):
    """Build a post in the feed's format, with a send time ``sent`` seconds after ``START``."""
    defaults = {
        "id": post_id,
        "content": "plain words",
        "sendTime": at(sent).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "sendTimePersian": "1400/12/10 09:30",
        "senderName": "Some Name",
        "senderUsername": "u1",
        "type": "twit",
    }
    return {
        name: value
        for name, value in (defaults | members).items()
        if value is not ABSENT
    }


def page(items, fetched=0, status=200):
    """Build a fetched page. If ``items`` is not a list, it is used as the raw response body."""
    body = json.dumps({"items": items}) if isinstance(items, list) else items
    return {
        "fetch_id": next(_id_counter),
        "fetched_at": at(fetched),
        "status_code": status,
        "body": body,
    }


def message(value, logged=0, **columns):
    """Build a message with a monotonically increasing offset."""
    key = None
    if isinstance(value, dict):
        key = str(value.get("id")).encode()
        value = json.dumps(value).encode()
    position = {
        "log_partition": 0,
        "log_offset": next(_id_counter),
        "logged_at": at(logged),
    }
    return {"msg_key": key, "msg_value": value, **position, **columns}


def raw(post_id="1", sent=0, payload=None, **members):
    payload = {"id": post_id} if payload is None else payload
    return message(item(post_id, sent, **{"raw-data": payload}, **members), sent)


def tagged(post_id="1", sent=0, tags=(), logged=None, **members):
    return message(item(post_id, sent, hashtags=tags, **members), logged or sent)


def stored(sender="u1", sent=0, hashtags=None, **columns):
    return {
        "post_id": str(next(_id_counter)),
        "content": "plain words",
        "send_time": None if sent is None else at(sent),
        "send_time_persian": "1400/12/10 09:30",
        "sender_name": "Some Name",
        "sender_username": sender,
        "post_type": "twit",
        "hashtags": hashtags,
        **columns,
    }


def commit(
    next_offset, committed=0, consumer="tagger", topic="raw_messages", partition=0
):
    return {
        "consumer_name": consumer,
        "topic_name": topic,
        "log_partition": partition,
        "next_offset": next_offset,
        "committed_at": at(committed),
    }


def archive_record(
    post_id, content="plain words", send_time="2022-03-01T06:00:00Z", tags='""'
):
    """Build a TSV archive record. Fields must already be quoted where necessary."""
    return f"{post_id}\t{content}\t{send_time}\t1400/12/10 09:30\tSome Name\tu1\ttwit\t{tags}\n"


def archive_file(name, *records, written=0, header=ARCHIVE_HEADER):
    return {
        "file_name": name,
        "written_at": at(written),
        "body": header + "".join(records),
    }


def arrow_table(name, rows):
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_table_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def create_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def write_snapshot(path, **tables):
    """Write a Parquet snapshot, leaving any unspecified tables empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)
