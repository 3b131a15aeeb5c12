import operator
import random
from collections import Counter
from itertools import accumulate

import pytest
from tokenizers import normalizers

from postflow.llm.token_counts import count_tokens, prefix_scan
from postflow.llm.token_machine import TokenMachine
from postflow.llm.transition_table import PACKED_START_STATE, TransitionTable
from tests.llm.corpora import (
    documents,
    make_random_text,
    load_sample_texts,
    load_tokenizer,
    with_edge_case_rows,
)
from tests.running import spark_run

PARTS = [*"' sTrelvdm1!.aa\n\u0301\u0323İΣ\u1100\u1161😀²\x1c", "ing"]
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "\u0338"]
ROWS = with_edge_case_rows(
    [
        *load_sample_texts()[:30],
        *(make_random_text(seed, PARTS + SPECIAL_TOKENS, 50) for seed in range(300)),
        "a" * 3_000,
        "!" * 3_000,
        "中文" * 500,
    ]
)


@pytest.fixture(scope="module")
def library():
    return load_tokenizer("word_bpe_49k.json")


@spark_run
def counts_from_tiny_chunks(spark):
    return count_tokens(documents(spark, ROWS), chunk_chars=3, spread=True).collect()


@spark_run
def counts_from_usual_chunks(spark):
    return count_tokens(documents(spark, ROWS)).collect()


@spark_run
def counts_of_nothing(spark):
    return count_tokens(documents(spark, [])).collect()


def test_counts_match_tokenizer_regardless_of_chunk_boundaries(
    library, counts_from_tiny_chunks, counts_from_usual_chunks
):
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library.encode(text or "").ids))
        for doc_id, text in set(ROWS)
    )
    assert Counter(row[:3] for row in counts_from_tiny_chunks) == expected
    assert Counter(row[:3] for row in counts_from_usual_chunks) == expected


def test_counts_are_correct_when_transition_table_repeatedly_overflows(library):
    rng = random.Random(1)
    subwords = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isalpha()
    )
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        normalizers.NFC().normalize_str("".join(rng.choices(parts, k=6)) + " ")
        for parts in (subwords, characters, PARTS) * 1_000
    ]
    table = TransitionTable(TokenMachine(library.to_str()), slot_bits=10)
    assert table.run_all(texts) == [
        (PACKED_START_STATE, len(library.encode(text).ids)) for text in texts
    ]


@pytest.mark.parametrize("count", range(12))
def test_prefix_scan_matches_accumulate(count):
    items = list("abcdefghijkl"[:count])
    assert prefix_scan(items, operator.add) == list(accumulate(items))


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="expected"):
        TokenMachine(load_tokenizer("byte_bpe_50k.json").to_str())


def test_empty_corpus_returns_no_counts(counts_of_nothing):
    assert counts_of_nothing == []
