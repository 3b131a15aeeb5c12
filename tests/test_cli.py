"""End-to-end CLI tests, from page ingestion to the posts table and downstream jobs."""

import json
import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from postflow.catalog import discover_snapshot_jobs
from postflow.cli import main
from postflow.schemas import STORED_POST_SCHEMA
from postflow.sources.topics import FolderTopic
from tests.builders import commit, create_table_df, item
from tests.results import assert_same_rows, collect_rows, run_duckdb_query, values

CHAIN_COMMAND = (
    "chain --pages {0}/pages --raw-topic {0}/raw --tagged-topic {0}/tagged --archive {0}/archive "
    "--folder {0}/chain"
)

pytestmark = pytest.mark.usefixtures("spark")


def postflow(command, root):
    """Run a CLI command, substituting the ``root`` directory for ``{0}``."""
    main(shlex.split(command.format(root)))


def write_page(root, page_number, *items):
    page_path = root / "pages" / f"{page_number}.json"
    page_path.parent.mkdir(exist_ok=True)
    page_path.write_text(json.dumps({"items": items}, indent=2))
    os.utime(page_path, (page_number, page_number))


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Run the four pipeline stages in sequence and return the root of their output."""
    root = tmp_path_factory.mktemp("site")
    invalid_time_item = item("4", sendTime="never")
    write_page(
        root,
        1,
        *(item(f"{post_id}", content="buy\n#a") for post_id in range(3)),
        invalid_time_item,
    )
    for stage in (
        "ingest --pages {0}/pages --raw-topic {0}/raw --folder {0}/ingestion",
        "tag --raw-topic {0}/raw --tagged-topic {0}/tagged --folder {0}/tagging",
        "write-archive --tagged-topic {0}/tagged --archive {0}/archive --folder {0}/archiving",
        "load --archive {0}/archive --posts {0}/posts --folder {0}/loading",
    ):
        postflow(stage, root)
    return root


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("inspect --archive {0}/archive", "records", [4] * 8),
        ("sql 'SELECT count(*) AS n FROM tagged_posts' {tagged}", "n", [4]),
        ("sql 'SELECT count(*) AS n FROM stored_posts' --posts {0}/posts", "n", [4]),
        (
            "follow-sql 'SELECT count(*) AS n FROM tagged_posts' {tagged} {own}",
            "n",
            [4],
        ),
        (
            "board-history {tagged} --slide '10 minutes' --board-lines 4",
            "use_count",
            [3] * 4,
        ),
        (
            "restore --archive {0}/archive --posts-folder {0}/posts {own}",
            "post_id",
            ["4"],
        ),
        (
            "widen --raw-topic {0}/raw --posts-folder {0}/posts",
            "like_count",
            [None] * 4,
        ),
        ("follow sender-totals {tagged} {own}", "hashtag_uses", [3]),
        ("consumers {tagged} --archive {1}/archive {own}", "total", [4, 4, 4, 6]),
        ("latency --raw-topic {0}/raw {tagged} {own}", "latency_micros", [0] * 4),
        ("new-hashtags {tagged} --posts-folder {1}/none {own}", "hashtag", ["a"]),
        (
            "merge {tagged} --posts-folder {1}/posts {own}",
            "merge_action",
            ["inserted"] * 3,
        ),
        ("refresh-counts {tagged} --posts-folder {0}/posts {own}", "posts", [3]),
        ("repair-tags --posts-folder {0}/posts", "post_id", []),
        ("repair-times --posts-folder {0}/posts", "post_id", ["4"]),
        ("read --path {0}/posts --keys post_id", "post_id", ["0", "1", "2", "4"]),
    ],
)
def test_command_writes_expected_output(
    spark, site, tmp_path, command, column, expected
):
    common_options = {
        "tagged": f"--tagged-topic {site}/tagged",
        "own": f"--folder {tmp_path}/job",
    }
    postflow(
        command.format(site, tmp_path, **common_options) + " --output {0}/output",
        tmp_path,
    )
    assert values(spark.read.parquet(f"{tmp_path}/output"), column) == expected


def test_sql_command_rejects_non_query_statement(site):
    with pytest.raises(ValueError, match="not a valid query"):
        postflow("sql 'DROP VIEW stored_posts' --posts {0}/posts", site)


def test_tagger_resumes_from_given_offsets(spark, site, tmp_path):
    [partition] = set(values(FolderTopic(spark, f"{site}/raw").read(), "log_partition"))
    offsets_df = create_table_df(
        spark, "consumer_offsets", [commit(2, partition=partition)]
    )
    offsets_df.write.parquet(f"{tmp_path}/offsets")
    job_options = "--tagged-topic {0}/tagged --offsets {0}/offsets --folder {0}/job"
    postflow(f"tag --raw-topic {site}/raw {job_options}", tmp_path)
    assert values(FolderTopic(spark, f"{tmp_path}/tagged").read(), "msg_key") == [
        b"2",
        b"4",
    ]


def test_index_rebuild_supersedes_previous_commit(site, capsys):
    for _ in range(2):
        postflow("index --posts-folder {0}/posts --path {0}/index", site)
    postflow("find a --path {0}/index", site)
    assert capsys.readouterr().out.count("|a ") == 3
    postflow("superseded --path {0}/index", site)
    [superseded_path] = capsys.readouterr().out.splitlines()
    assert superseded_path.startswith(f"{site}/index/commit=0000000000-")


def test_run_command_executes_job_on_snapshot(spark, odd_snapshot, tmp_path):
    postflow(f"run hashtag_window_top20 {odd_snapshot} --output {{0}}/top", tmp_path)
    output_rows = collect_rows(spark.read.parquet(f"{tmp_path}/top"))
    assert_same_rows(
        output_rows, run_duckdb_query("hashtag_window_top20", odd_snapshot)
    )


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_snapshot_jobs())


def test_run_command_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("options", "windows"),
    [
        ("", [("09:30", "10:30"), ("09:00", "10:00")]),
        (
            "--window '2 hours' --slide '1 hour' --min-uses 1 --board-lines 1",
            [("09:00", "11:00")],
        ),
    ],
)
def test_watch_command_prints_leaderboard_in_subprocess(
    site, tmp_path, options, windows
):
    command = f"watch hashtags --tagged-topic {site}/tagged --folder {tmp_path}/board {options}"
    argv = [sys.executable, "-m", "postflow", *shlex.split(command)]
    result = subprocess.run(
        argv, cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300
    )
    assert [line for line in result.stdout.splitlines() if "|a " in line] == [
        f"|2022-03-01 {start}:00|2022-03-01 {end}:00|a      |3        |"
        for start, end in windows
    ]
