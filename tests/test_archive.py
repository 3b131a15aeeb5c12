"""Tests for archive writes, reads, loads and compaction. The corrupt files are synthetic."""

import os
from datetime import date
from itertools import product
from pathlib import Path
from postflow.schemas import TAGGED_FIELDS
from postflow.sources.lossless_tsv import read_lossless, write_lossless
from tests.builders import create_df
from tests.results import assert_same_rows, collect_rows, values

# All strings of up to four characters drawn from those with special meaning in TSV files.
TRICKY_TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in product('"\\\t\n\r N', repeat=length)
]


def create_posts_df(spark, *id_content_pairs):
    default_values = (
        "2022-03-01T06:00:00Z",
        "1400/12/10 09:30",
        "Some Name",
        "u1",
        "twit",
        "a,b",
    )
    return create_df(
        spark, [(*post, *default_values) for post in id_content_pairs], *TAGGED_FIELDS
    )


def test_lossless_tsv_round_trips_with_one_line_per_row(spark, folder):
    texts = [*TRICKY_TEXTS, None, "null", "\0", "\\134", "\\t", "\\042", "#", "﻿ "]
    source_df = create_df(
        spark, [(text, index, text) for index, text in enumerate(texts)], *"abc"
    )
    write_lossless(source_df, folder)
    round_trip_df = read_lossless(spark, folder, "a string, b bigint, c string")
    assert_same_rows(collect_rows(round_trip_df), collect_rows(source_df))
    assert spark.read.text(folder).filter("value != 'a\tb\tc'").count() == len(texts)
