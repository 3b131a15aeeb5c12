"""Test user-supplied SQL statements over the stream."""

from functools import partial

import pytest

from postflow.session import work_folder
from postflow.sources.topics import FolderTopic
from postflow.streaming.user_sql import start_statement
from tests.builders import tagged
from tests.results import values
from tests.running import feed, spark_run

FILTER_SQL = "SELECT post_id FROM tagged_posts WHERE persian_year = '1400';"
UNIQUE_POSTS_SQL = (
    "SELECT post_id FROM tagged_posts GROUP BY post_id HAVING count(*) = 1"
)


@spark_run
def statements_in_one_folder(spark):
    folder = work_folder(spark, "test")
    return [
        values(
            feed(spark, folder, partial(start_statement, statement=sql), batch).read(),
            "post_id",
        )
        for sql, batch in (
            (UNIQUE_POSTS_SQL, [tagged("1")]),
            (FILTER_SQL, [tagged("1")]),
            (FILTER_SQL, [tagged("2")]),
            (UNIQUE_POSTS_SQL, [tagged("2")]),
        )
    ]


def test_each_statement_resumes_from_its_own_checkpoint(statements_in_one_folder):
    assert statements_in_one_folder == [["1"], ["1", "1"], ["1", "1", "2"], []]


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        (
            "SELECT rank() OVER (ORDER BY post_id) AS r FROM tagged_posts",
            "Window function",
        ),
        ("SELECT 1", "does not read the stream"),
        ("DROP VIEW tagged_posts", "not a valid query"),
    ],
)
def test_unsupported_streaming_statement_raises_descriptive_error(
    spark, folder, statement, reason
):
    with pytest.raises(ValueError, match=reason):
        start_statement(
            FolderTopic(spark, f"{folder}-topic").stream(), folder, statement
        )
