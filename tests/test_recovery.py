"""Test restore, salvage and erasure using synthetic corrupt rows and files."""

import json
from collections import Counter
from unittest.mock import patch

import pytest

from postflow.plans.erasure import STAGE_TABLES, UNREADABLE_TABLE, erase_senders
from postflow.plans.recovery import ArchiveSnapshot
from postflow.session import work_folder
from tests.builders import (
    ARCHIVE_HEADER,
    archive_file,
    archive_record,
    create_table_df,
    item,
    message,
    page,
    raw,
    create_df,
    stored,
    tagged,
)
from tests.results import read_table_rows, values
from tests.running import spark_run


def make_manifest_entry(file):
    return file | {"batch_id": 1, "size_bytes": len(file["body"].encode())}


@spark_run
def salvaged_after_a_stop(spark):
    valid_file = archive_file("sound.csv", archive_record("1"))
    orphan_file = archive_file("left.tmp", *map(archive_record, "1223"))
    orphan_file["body"] = orphan_file["body"].removesuffix("\n")
    archive = ArchiveSnapshot(spark, work_folder(spark, "test"))
    archive.files.append(
        create_table_df(spark, "archive_files", [valid_file, orphan_file])
    )
    entries = [
        make_manifest_entry(valid_file),
        make_manifest_entry(archive_file("lost.csv")),
    ]
    archive.manifest.append(create_table_df(spark, "archive_manifest", entries))
    with patch.object(archive.manifest, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive.salvage()
    ids_per_run = [values(archive.salvage(), "post_id") for _ in "12"]
    tables = (
        archive.files,
        archive.manifest,
        archive.dropped_entries,
        archive.retired_files,
    )
    return ids_per_run, *(values(table.read(), "file_name") for table in tables)


def test_salvage_retry_loses_no_data_and_reconciles_manifest(salvaged_after_a_stop):
    ids_per_run, files, manifest_files, dropped, retired = salvaged_after_a_stop
    assert ids_per_run == [["2"], []]
    assert files == manifest_files and len(files) == 2
    assert dropped == ["lost.csv"] and "left.tmp" in retired


UNTOUCHED_PAGE = json.dumps({"items": [item("2")]}, indent=2)


@spark_run
def erased_snapshot(spark):
    file = archive_file("a.csv", *map(archive_record, "212"), '1\t"cut')
    mixed_body = json.dumps({"items": [item("1"), 7, item("2", n="?")], "next": 5})
    mixed_body = mixed_body.replace('"?"', "1e400")
    rows_by_table = {
        "feed_pages": [
            page(mixed_body, status=500),
            page(UNTOUCHED_PAGE),
            page("<html>"),
        ],
        "raw_messages": [raw("1", payload={"senderUsername": "gone"}), raw("2")],
        "tagged_messages": [
            message(b"junk", msg_key=b"1"),
            message(None),
            tagged(1),
            tagged("2"),
        ],
        "archive_files": [file],
        "archive_manifest": [make_manifest_entry(file)],
        "stored_posts": [
            stored("gone"),
            stored("too"),
            stored("Gone"),
            stored(post_id="1"),
        ],
    }
    tables = {
        name: create_table_df(spark, name, rows_by_table[name])
        for name in rows_by_table
    }
    path = work_folder(spark, "test")
    counts = erase_senders(
        tables, create_df(spark, [("gone",), ("too",)], "name"), path
    )
    output_tables = {
        name: read_table_rows(path, name) for name in (*STAGE_TABLES, UNREADABLE_TABLE)
    }
    return values(counts, *counts.columns), output_tables


def test_records_are_erased_by_username_then_post_id_in_every_stage(erased_snapshot):
    assert erased_snapshot[0] == [
        ("archive_files", 3, 0, 1, 2),
        ("feed_pages", 4, 0, 1, 3),
        ("raw_messages", 2, 1, 0, 1),
        ("stored_posts", 4, 2, 1, 1),
        ("tagged_messages", 4, 0, 2, 2),
    ]


def test_erasure_preserves_other_data_and_reports_malformed_records(erased_snapshot):
    output_tables = erased_snapshot[1]
    rewritten, *unchanged = (row.body for row in sorted(output_tables["feed_pages"]))
    assert json.loads(rewritten, parse_float=str) == {
        "items": [7, item("2", n="1e400")],
        "next": 5,
    }
    assert unchanged == [UNTOUCHED_PAGE, "<html>"]
    [file], [manifest_entry] = (
        output_tables["archive_files"],
        output_tables["archive_manifest"],
    )
    assert file.body == ARCHIVE_HEADER + 2 * archive_record("2") + '1\t"cut'
    assert manifest_entry.size_bytes == len(file.body)
    unreadable_counts = Counter(row.stage for row in output_tables[UNREADABLE_TABLE])
    assert unreadable_counts == {
        "feed_pages": 2,
        "tagged_messages": 1,
        "archive_files": 1,
    }
