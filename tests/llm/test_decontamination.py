import random
import re

import pytest

from postflow.llm.decontamination import SeedFamily, find_contamination
from tests.llm.corpora import documents, edited, prose, with_edge_case_rows
from tests.running import spark_run

BENCHMARK_ITEMS = [
    *(prose(1_000 + words, words) for words in (40, 25, 14, 10, 7, 4)),
    None,
    "",
]


def leak(seed):
    rng = random.Random(seed)
    words = edited(rng.choice(BENCHMARK_ITEMS[:6]), seed, rng.randint(0, 4)).split()
    passage = " ".join(words[rng.choice([0, 0, 3]) :])
    padding = prose(seed, rng.choice([0, 20])), prose(-seed, rng.choice([0, 20]))
    return f"{padding[0]} {passage.upper() if seed % 2 else passage} {padding[1]}"


ROWS = with_edge_case_rows(
    [BENCHMARK_ITEMS[0], *map(leak, range(1, 120)), *map(prose, range(200, 210))]
)


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def longest_overlap(doc_tokens, item_tokens):
    """Return the length of the longest qualifying overlap by brute-force search, or ``None``."""
    min_length = min(len(item_tokens), 13)
    tolerance = SeedFamily().tolerance(min_length)
    longest = 0
    if tolerance < 0 or set(doc_tokens).isdisjoint(item_tokens):
        return None
    for doc_start in range(len(doc_tokens)):
        for item_start in range(len(item_tokens)):
            matches = [
                a == b for a, b in zip(doc_tokens[doc_start:], item_tokens[item_start:])
            ]
            mismatches = [i for i, is_match in enumerate(matches) if not is_match]
            longest = max(
                longest,
                mismatches[tolerance] if len(mismatches) > tolerance else len(matches),
            )
    return longest if longest >= min_length else None


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@spark_run
def overlaps(spark):
    items = [*enumerate(BENCHMARK_ITEMS), (0, BENCHMARK_ITEMS[0])]
    return find_contamination(documents(spark, ROWS), benchmark(spark, items)).collect()


@spark_run
def overlaps_without_items(spark):
    return find_contamination(
        documents(spark, ROWS[:5]), benchmark(spark, [])
    ).collect()


def test_seed_search_matches_brute_force(overlaps):
    expected = {
        (doc_id, item_id, length)
        for doc_id, text in ROWS
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (length := longest_overlap(tokens(text), tokens(item)))
    }
    assert len(expected) > 40
    assert sorted(row[:3] for row in overlaps) == sorted(expected)


def test_reported_spans_have_at_most_two_mismatches(overlaps):
    for row in overlaps:
        doc_span = tokens(ROWS[row.doc_id][1])[row.doc_start :][: row.overlap_tokens]
        item_span = tokens(BENCHMARK_ITEMS[row.item_id])[row.item_start :][
            : row.overlap_tokens
        ]
        assert (
            sum(a == b for a, b in zip(doc_span, item_span)) >= row.overlap_tokens - 2
        )


def test_results_match_without_broadcast(spark, overlaps, as_if_large):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    assert sorted(result_df.collect()) == sorted(overlaps)


def test_empty_benchmark_produces_no_overlaps(overlaps_without_items):
    assert overlaps_without_items == []


@spark_run
def overlaps_of_odd_ids(spark):
    rows = [
        (None, BENCHMARK_ITEMS[0]),
        (1, f"{prose(1, 30_000)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[0]}"),
        (1, "other text"),
    ]
    null_id_benchmark = benchmark(spark, [(None, BENCHMARK_ITEMS[0])])
    return find_contamination(documents(spark, rows), null_id_benchmark).collect()


def test_reports_first_of_two_overlaps_at_end_of_long_document(overlaps_of_odd_ids):
    assert overlaps_of_odd_ids == [(1, None, 40, 30_000, 0, 40)]


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SeedFamily(masks=("111111",))
