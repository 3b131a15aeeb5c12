import random
import re
from itertools import accumulate, combinations

import numpy as np
import pytest

from postflow.llm.near_duplicates import find_near_duplicates
from postflow.llm.shingles import compute_similarity_sketches
from tests.llm.corpora import (
    documents,
    edited,
    prose,
    load_sample_texts,
    with_edge_case_rows,
)
from tests.running import spark_run


def make_near_duplicate_texts():
    """Build texts that exercise the similarity threshold.

    Includes edited copies near the threshold, a chain of successive edits, texts that share a
    passage, and pairs at and just below the threshold.
    """
    base_text = prose(1, 150)
    words = prose(2, 104).split()
    texts = [
        *(edited(base_text, seed, 1 + seed % 3) for seed in range(90)),
        *accumulate(
            range(40), lambda text, seed: edited(text, seed, 2), initial=prose(3, 150)
        ),
        *(f"{prose(4, 100)} {prose(seed, 25)}" for seed in range(10, 40)),
        *[prose(5)] * 20,
        prose(5).upper().replace(" ", "\t "),
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        "ONE",
        "one two",
    ]
    random.Random(0).shuffle(texts)
    return texts


ROWS = with_edge_case_rows([*make_near_duplicate_texts(), *load_sample_texts()])


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


@spark_run
def groups_from_tiny_blocks(spark):
    return find_near_duplicates(documents(spark, ROWS), 85, block_documents=3).collect()


def test_groups_match_brute_force_comparison(groups_from_tiny_blocks):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in ROWS if doc_id is not None
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 85 * len(
            shingle_sets[left_id] | shingle_sets[right_id]
        ):
            new_label, old_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in labels.items()
            }
    assert sorted(groups_from_tiny_blocks) == [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        0, 2**63, (100, 4 * size // 3), np.uint64
    )
    left, right = (
        compute_similarity_sketches(list(hashes), 120)
        for hashes in (elements[:, :size], elements)
    )
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.75, abs=0.02)
    assert match_rates.std() < 1.2 * np.sqrt(0.75 * 0.25 / 120)


def test_single_element_fills_every_sketch_bin():
    left, right = compute_similarity_sketches(
        [np.array([n], np.uint64) for n in (1, 2)], 120
    )
    assert not (left == right).any()


@spark_run
def groups_of_nothing(spark):
    return find_near_duplicates(documents(spark, [])).collect()


def test_empty_corpus_returns_no_groups(groups_of_nothing):
    assert groups_of_nothing == []
