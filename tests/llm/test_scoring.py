import math
import os
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postflow.llm.ppm import ORDERS, compute_ngram_log_probs, extract_byte_ngrams
from postflow.llm.scoring import report_language_model_scores, score_documents
from tests.llm.corpora import documents, prose, load_sample_texts, with_edge_case_rows
from tests.running import spark_run

ORDER = 5
ROWS = with_edge_case_rows(
    [*load_sample_texts()[:40], *(f"{prose(n, 20)} ж{n}" for n in range(60))]
)


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def words(text):
    return (text or "").encode().lower().split()


def get_context_symbol_pairs(text):
    symbols = ["begin"] * ORDER + list(b" ".join(words(text))) + ["end"]
    return [
        (tuple(symbols[i - ORDER : i]), symbols[i]) for i in range(ORDER, len(symbols))
    ]


def reference_ppm(trie, context, symbol):
    probability, excluded = 1.0, set()
    for backoff in range(ORDER + 1):
        counts = {
            sym: n for sym, n in trie[context[backoff:]].items() if sym not in excluded
        }
        if symbol in counts:
            return probability * (counts[symbol] - 0.5) / sum(counts.values())
        if counts:
            probability *= 0.5 * len(counts) / sum(counts.values())
        excluded |= counts.keys()
    return probability / (256 - len(excluded))


@spark_run
def scores(spark):
    return score_documents(
        documents(spark, ROWS), order=ORDER, block_bytes=9_000
    ).collect()


@spark_run
def untrained_scores(spark):
    return score_documents(
        documents(spark, [(1, "ab"), (2, None)]), F.lit(True)
    ).collect()


@spark_run
def scores_of_nothing(spark):
    return score_documents(documents(spark, [])).collect()


@spark_run
def held_out_totals(spark):
    scores_df = report_language_model_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    return scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()


def test_every_row_is_scored(scores):
    assert Counter((row.doc_id, row.held_out) for row in scores) == Counter(
        (doc_id, is_held_out(doc_id)) for doc_id, _ in ROWS
    )


def test_scores_match_reference_ppm(scores):
    trie = defaultdict(Counter)
    for doc_id, text in ROWS:
        for context, symbol in (
            [] if is_held_out(doc_id) else get_context_symbol_pairs(text)
        ):
            for backoff in range(ORDER + 1):
                trie[context[backoff:]][symbol] += 1
                if trie[context[backoff:]][symbol] > 1:
                    break
    for row in scores:
        pair_counts = Counter(get_context_symbol_pairs(dict(ROWS)[row.doc_id]))
        expected = sum(
            n * math.log10(reference_ppm(trie, *pair))
            for pair, n in pair_counts.items()
        )
        assert row.score == pytest.approx(expected)


@pytest.mark.parametrize("order", [ORDERS[0], ORDERS[-1]])
def test_symbol_probabilities_sum_to_one_per_context(spark, order):
    text = prose(1)
    counts = Counter(extract_byte_ngrams(pa.array([text]), order)[0].tolist())
    seen = text[:order]
    partly_seen = "?" * (order - 1) + "a"
    unseen = "?" * order
    contexts = [
        int.from_bytes(prefix.encode(), "little")
        for prefix in (seen, partly_seen, unseen)
    ]
    ngram_groups = [
        [symbol << 8 * order | context for symbol in range(256)] for context in contexts
    ]
    keys = sorted(set(counts).union(*ngram_groups))
    counts_df = spark.createDataFrame(
        pa.table({"key": keys, "count": [counts[key] for key in keys]})
    )
    log_probs = dict(compute_ngram_log_probs(counts_df, order).collect())
    assert [
        sum(10 ** log_probs[key] for key in ngrams) for ngrams in ngram_groups
    ] == pytest.approx([1, 1, 1])


def test_ppm_outperforms_unigram_baseline_on_held_out_texts(held_out_totals):
    score, base_score = held_out_totals
    assert score / base_score < 0.97


def test_baseline_matches_reference_unigram_model(scores):
    counts = Counter(
        token
        for doc_id, text in ROWS
        if not is_held_out(doc_id)
        for token in [*words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in scores:
        frequencies = [
            counts[token] for token in [*words(dict(ROWS)[row.doc_id]), None]
        ]
        assert row[2:5] == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.1) / smoothed_total) for n in frequencies)
        )


def test_untrained_model_assigns_uniform_byte_probabilities(untrained_scores):
    bits = [row.score / -math.log10(2) for row in sorted(untrained_scores)]
    assert bits == pytest.approx([24, 8])


def test_empty_corpus_returns_no_scores(scores_of_nothing):
    assert scores_of_nothing == []
