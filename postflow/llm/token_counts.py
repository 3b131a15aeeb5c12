"""Exact token counts from a tokenizer that is compiled into a finite-state transducer.

Texts are split into chunks regardless of word boundaries. Each chunk is independently converted to
a *state map*: its effect on the transducer for any start state. State maps compose associatively,
so a prefix scan gives the token count at every chunk boundary and at the end of the text.
"""

import json
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from postflow.llm.arrays import unpack_struct
from postflow.llm.batches import Batches, map_batches, slice_text_batches
from postflow.llm.byte_bpe import broadcast_tokenizer
from postflow.llm.corpus import read_corpus_table, coalesce_partitions, select_texts
from postflow.llm.token_machine import TokenMachine, validate_tokenizer_config
from postflow.llm.transition_table import TransitionTable

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CHUNK_CHARS = 2048


class StateMap(NamedTuple):
    """The effect of a text segment on the transducer.

    All states converge to one at the end of a word. The ``head`` up to that point must be run from
    the actual start state; the rest always emits ``count`` tokens and ends in the state ``exit``. A
    segment within a single word has only a head and no exit state.
    """

    head: str
    count: int
    exit: bytes | None


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    spread: bool = False,
) -> DataFrame:
    """Return the text size ``n_bytes`` and the exact token count ``n_tokens`` for each ``doc_id``.

    No special tokens are added, and one that appears in the text counts as a single token.
    ``running_tokens`` is the cumulative count of finalized tokens after each chunk. Only the small
    state maps are shuffled; ``spread`` also repartitions the chunks across the cluster, which helps
    when single texts fill whole input splits.

    Null and empty texts have no tokens. Rows are deduplicated on id and text, with null ids treated
    as equal. Long texts are never truncated, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )
    config = json.loads(tokenizer.value)
    validate_tokenizer_config(config)

    text = F.col("text")
    document_key = F.struct(
        "doc_id", F.octet_length(text).alias("size"), F.xxhash64(text).alias("hash")
    )
    chunk_array = _split_into_chunks(
        text, [token["content"] for token in config["added_tokens"]], chunk_chars
    )
    chunks = (
        select_texts(documents)
        .select(
            unpack_struct(
                F.struct(document_key.alias("owner"), chunk_array.alias("pieces"))
            )
        )
        .select("owner", F.posexplode("pieces").alias("chunk", "text"))
    )
    state_maps = map_batches(
        chunks.repartition("owner", "chunk") if spread else chunks,
        partial(_compute_state_maps, tokenizer=tokenizer),
        "owner struct<doc_id long, size int, hash long>, "
        "chunk int, head string, count long, exit binary",
    )
    sorted_maps = F.sort_array(F.collect_set(F.struct("chunk", *StateMap._fields)))
    running_counts = map_batches(
        coalesce_partitions(
            state_maps.groupBy("owner").agg(sorted_maps.alias("maps"))
        ).select("owner.*", "maps"),
        partial(_scan_state_maps, tokenizer=tokenizer),
        "doc_id long, size int, running_tokens array<long>",
    )
    return running_counts.select(
        "doc_id",
        F.col("size").cast("long").alias("n_bytes"),
        F.element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


def report_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(read_corpus_table(spark, data_dir)).drop("running_tokens")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def prefix_scan[T](items: Sequence[T], compose: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan using a tree of log n levels (Brent and Kung, 1982)."""
    if len(items) < 2:
        return list(items)
    result = list(items)
    result[1::2] = prefix_scan(list(map(compose, items[::2], items[1::2])), compose)
    result[2::2] = map(compose, result[1::2], items[2::2])
    return result


def compose_maps(table: TransitionTable, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive text segments."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    state, n_emitted = table.run(first.exit, second.head)
    return StateMap(
        first.head, first.count + n_emitted + second.count, second.exit or state
    )


def _split_into_chunks(
    text: Column, special_tokens: Sequence[str], chunk_chars: int
) -> Column:
    """Pad ``text`` with spaces and chunk it, never splitting characters that NFC could combine.

    Each special token is replaced with a digit, since both are tokenized separately as one token.
    """
    for special_token in special_tokens:
        text = F.replace(text, F.lit(special_token), F.lit(" 0 "))
    chunk_pattern = rf"(?s).{{1,{chunk_chars}}}+[\p{{M}}\p{{Cn}}\u1160-\u11ff]*+"
    return F.regexp_extract_all(
        F.concat(F.lit(" "), text, F.lit(" ")), F.lit(chunk_pattern), 0
    )


@lru_cache(maxsize=1)
def _get_transition_table(definition: str) -> TransitionTable:
    return TransitionTable(TokenMachine(definition))


def _compute_state_maps(batches: Batches, tokenizer: Broadcast) -> Batches:
    normalize = normalizers.NFC().normalize_str
    for batch in slice_text_batches(batches):
        table = _get_transition_table(tokenizer.value)
        heads, tails = [], []
        for text in batch["text"].to_pylist():
            text = text if unicodedata.is_normalized("NFC", text) else normalize(text)
            end = table.machine.first_word_end(text)
            heads.append(text if end is None else text[:end] + " ")
            tails.append("" if end is None else text[end:])
        exit_states, counts = zip(*table.run_all(tails))
        exit_states = [
            state if tail else None for state, tail in zip(exit_states, tails)
        ]
        columns = [
            pa.array(heads),
            pa.array(counts),
            pa.array(exit_states, pa.binary()),
        ]
        names = ["owner", "chunk", *StateMap._fields]
        yield pa.record_batch([batch["owner"], batch["chunk"], *columns], names=names)


def _scan_state_maps(batches: Batches, tokenizer: Broadcast) -> Batches:
    """Compute each document's running token counts with a prefix scan over its state maps.

    Every text begins with a space, so the head of each composed map emits no tokens.
    """
    for batch in batches:
        compose = partial(compose_maps, _get_transition_table(tokenizer.value))
        fields = (
            batch["maps"].values.field(name).to_pylist() for name in StateMap._fields
        )
        state_maps, offsets = (
            list(map(StateMap, *fields)),
            batch["maps"].offsets.to_pylist(),
        )
        running_counts = [
            [
                prefix_map.count
                for prefix_map in prefix_scan(state_maps[start:end], compose)
            ]
            for start, end in zip(offsets, offsets[1:])
        ]
        counts = pa.array(running_counts, pa.list_(pa.int64()))
        yield batch.select(["doc_id", "size"]).append_column("running_tokens", counts)
