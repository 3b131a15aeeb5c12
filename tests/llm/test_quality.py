import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm.quality import evaluate_quality
from postflow.llm.robust_covariance import fit_mcd
from tests.llm.corpora import (
    documents,
    make_random_text,
    prose,
    load_sample_texts,
    with_edge_case_rows,
)
from tests.running import spark_run

ROWS = with_edge_case_rows(
    [
        *load_sample_texts(),
        *(make_random_text(seed, ["a ", "b, ", *"#\n\ré"], 70) for seed in range(60)),
    ]
)
LOW_QUALITY_TEXTS = [
    prose(1).replace(" ", " | "),
    prose(2).replace(" ", "$$$ "),
    prose(3).upper(),
]


def table_text(seed):
    return prose(seed).replace(" ", " | ")


def reference_statistics(text):
    def split_words(segment):
        return re.findall(r"[^ \t-\r]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@spark_run
def verdicts(spark):
    return evaluate_quality(documents(spark, ROWS)).collect()


@spark_run
def verdicts_by_source(spark):
    texts_by_source = {
        "news": [*map(prose, range(60)), *LOW_QUALITY_TEXTS * 8],
        "tables": [*map(table_text, range(60)), prose(0)],
        "tiny": [prose(5), *LOW_QUALITY_TEXTS[:2]],
    }
    rows = enumerate(text for texts in texts_by_source.values() for text in texts)
    sources = [source for source, texts in texts_by_source.items() for _ in texts]
    results = sorted(evaluate_quality(documents(spark, rows, source=sources)).collect())
    return {
        source: [row.kept for row in results if row.source == source]
        for source in texts_by_source
    }


@spark_run
def contaminated_estimate(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 3_000)
    points = np.concatenate([inliers, rng.normal([6, -3], 0.3, (1_000, 2))])
    table = pa.table({"group": [1] * len(points), "point": points.tolist()})
    return fit_mcd(spark.createDataFrame(table), [0.01, 0.01]).first()


def test_statistics_match_reference_implementation(verdicts):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert Counter(
        tuple(row[column] for column in columns) for row in verdicts
    ) == Counter((doc_id, *reference_statistics(text or "")) for doc_id, text in ROWS)


def test_every_row_is_evaluated_and_failed_rows_are_rejected(verdicts):
    assert {(row.base_failed, row.kept) for row in verdicts} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_rejects_low_quality_texts_at_over_25_percent_contamination(verdicts_by_source):
    assert verdicts_by_source["news"] == [True] * 60 + [False] * 24


def test_outliers_are_detected_per_source(verdicts_by_source):
    assert verdicts_by_source["tables"] == [True] * 60 + [False]


def test_small_source_falls_back_to_language_statistics(verdicts_by_source):
    assert verdicts_by_source["tiny"][::2] == [True, False]


def test_mcd_estimate_is_robust_to_outlier_cluster(contaminated_estimate):
    covariance = np.linalg.inv(np.reshape(contaminated_estimate.precision, (2, 2)))
    assert contaminated_estimate.center == pytest.approx([1, 2], abs=0.1)
    assert covariance[0, 1] / np.sqrt(covariance.diagonal().prod()) == pytest.approx(
        0.8, abs=0.05
    )


@spark_run
def verdicts_on_nothing(spark):
    return evaluate_quality(documents(spark, [])).collect()


def test_empty_corpus_returns_no_quality_results(verdicts_on_nothing):
    assert verdicts_on_nothing == []
