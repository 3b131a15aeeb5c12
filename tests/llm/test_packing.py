import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm.byte_bpe import BatchEncoder
from postflow.llm.packing import (
    assemble_sequences,
    pack_chunks,
    plan_bins,
    tokenize_into_chunks,
)
from tests.llm.corpora import (
    documents,
    make_random_text,
    load_sample_texts,
    load_tokenizer,
    with_edge_case_rows,
)
from tests.running import spark_run

CAPACITY = 512
PARTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    *"aéの1",
    "'s",
    "<|endoftext|>",
]
ROWS = with_edge_case_rows(
    [*load_sample_texts(), *(" a" * (CAPACITY + delta) for delta in (-2, -1, 0))]
)


@spark_run
def packed(spark):
    chunks_df = pack_chunks(
        tokenize_into_chunks(documents(spark, ROWS), CAPACITY), CAPACITY
    )
    return chunks_df.collect(), assemble_sequences(chunks_df).collect()


def test_batch_encoder_matches_reference_tokenizer():
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    encoder = BatchEncoder(tokenizer.to_str())
    random_texts = [make_random_text(seed, PARTS, seed % 30) for seed in range(2_000)]
    for texts in (random_texts, [""], load_sample_texts()) * 2:
        ids, offsets = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_splits_only_long_documents_with_remainder_in_first_chunk(packed):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    expected = Counter()
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    assert Counter(row[:5] for row in packed[0]) == expected


def test_sequences_are_contiguous_with_each_chunk_at_its_offset(packed):
    chunks, sequences = packed
    ids = {row.sequence_id: row.ids for row in sequences}
    assert max(map(len, ids.values())) == 4 * CAPACITY
    assert len({(row.sequence_id, row.offset) for row in chunks}) == len(chunks)
    assert all(
        ids[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in chunks
    )


def test_sequence_count_is_near_lower_bound(packed):
    chunks, sequences = packed
    assert len(sequences) <= 1.03 * sum(row.length for row in chunks) / CAPACITY


def test_minimum_slack_outperforms_first_fit_decreasing():
    bins = [
        (sorted(lengths), bin_count)
        for lengths, bin_count in plan_bins({3: 2, 2: 4}, 7)
    ]
    assert bins == [([2, 2, 3], 2)]


def test_bin_plan_stays_compact_for_billions_of_chunks():
    rng = random.Random(1)
    counts_by_length = {length: rng.randrange(1, 10**9) for length in range(1, 257)}
    bins = list(plan_bins(counts_by_length, 256))
    packed_counts = Counter()
    for lengths, bin_count in bins:
        assert sum(lengths) <= 256
        for length in lengths:
            packed_counts[length] += bin_count
    assert packed_counts == counts_by_length
    assert len(bins) < 3 * 256


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        list(plan_bins({9: 1}, 8))


@spark_run
def pieces_of_nothing(spark):
    return pack_chunks(tokenize_into_chunks(documents(spark, []))).collect()


def test_empty_corpus_returns_no_chunks(pieces_of_nothing):
    assert pieces_of_nothing == []
