"""Chat formatting: split conversations into training windows within a token budget."""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm import chat_template as template
from postflow.llm.batches import Batches, map_batches
from postflow.llm.byte_bpe import DEFAULT_TOKENIZER, encoder_for, broadcast_tokenizer
from postflow.llm.corpus import coalesce_partitions, coalesce_and_materialize
from postflow.operators.joins import lookup
from postflow.operators.sequences import with_row_number

_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, new_turns int, context_turns int, all_turns long, "
    "n_tokens long, over_budget boolean, text string, "
    "loss_spans array<struct<start long, end long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class WindowConfig:
    """Limits for a window: ``budget`` tokens and up to ``history_turns`` repeated earlier turns.

    Conversations are processed in segments of ``segment_turns`` turns; each starts a new window.
    """

    budget: int = 2048
    history_turns: int = 2
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("the history must be shorter than a segment")


def format_conversations(
    conversations: DataFrame,
    rules: WindowConfig = WindowConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    Each of a conversation's ``all_turns`` turns is new in exactly one window. A window holds
    ``new_turns`` turns starting at index ``first_turn``, preceded by ``context_turns`` repeated
    turns: the leading system turn and as much history as fits. ``loss_spans`` gives the code point
    ranges in ``text`` of new assistant messages, never repeated ones. An oversized turn is not
    truncated; its window is flagged ``over_budget``.

    A null text or role is treated as empty. Null turns sort last; ties are broken by role, then the
    first 32 characters of the text, then its hash. Duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    sort_key = F.struct(
        F.isnull("turn").alias("is_last"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("opening"),
        F.xxhash64(text).alias("hash"),
    )
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        sort_key.alias("order"),
        role.alias("role"),
        text.alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("is_new", "order", "role", "text"))
    )
    by_segment = _assign_segments(turns, rules).groupBy("conv_id", "count", "segment")
    segments = by_segment.agg(sorted_turns.alias("turns"))
    tokenizer = broadcast_tokenizer(
        conversations.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )
    turns_without_sort_key = F.transform("turns", lambda turn: turn.dropFields("order"))
    render = partial(_generate_windows, rules=rules, tokenizer=tokenizer)
    return _map_rows(
        segments.withColumn("turns", turns_without_sort_key), render, _WINDOW_SCHEMA
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each formatted conversation for validation against its source.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the loss mask.

    Conversations whose windows all fall in one batch are hashed before the shuffle. The remaining
    windows are shuffled and hashed in order, since partial digests cannot be merged.
    """
    schema = f"conv_id long, window struct<{_WINDOW_SCHEMA}>, digest struct<{_DIGEST_SCHEMA}>"
    partial_df = _map_rows(windows, _digest_complete_conversations, schema)
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_rows(
        coalesce_partitions(sorted_df), _digest_remaining_conversations, _DIGEST_SCHEMA
    )


def plan_windows(
    token_counts: Sequence[int], first_new: int, n_pinned: int, rules: WindowConfig
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, given per-turn token counts.

    Turns before ``first_new`` are context only, and the first ``n_pinned`` turns appear in every
    window. History is included only as far as it leaves room for one new turn.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new
    while start < len(token_counts):
        pinned_end = min(n_pinned, start)
        remaining_budget = rules.budget - prefix_sums[pinned_end]
        earliest_start = bisect_left(
            prefix_sums, prefix_sums[start + 1] - remaining_budget
        )
        history_start = min(
            max(earliest_start, start - rules.history_turns, pinned_end), start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + remaining_budget)
            - 1,
            start + 1,
        )
        yield [*range(pinned_end), *range(history_start, start)], range(start, end)
        start = end


def _assign_segments(turns: DataFrame, rules: WindowConfig) -> DataFrame:
    """Assign each turn to a ``segment`` and replicate it to the segments that need it as context.

    ``is_new`` is true only in the turn's own segment. Only multi-segment conversations need row
    numbers, which are computed in chunks.
    """
    size = rules.segment_turns
    long_ids = coalesce_and_materialize(
        turns.groupBy("conv_id").count().where(F.col("count") > size)
    )
    short_conv_turns = lookup(turns, long_ids, ["conv_id"], "left_anti")
    single_segment_turns = short_conv_turns.withColumns(
        {"segment": F.lit(0), "is_new": F.lit(True)}
    )
    long_conv_turns = lookup(turns, long_ids, ["conv_id"], "inner")
    numbered = coalesce_and_materialize(
        with_row_number(long_conv_turns, ["conv_id", "order"], "place")
    )
    conv_offsets = coalesce_and_materialize(
        numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    )

    turn_idx = F.col("place") - F.col("first")
    own_segment = F.floor(turn_idx / size)
    last_segment = F.floor((F.col("count") - 1) / size)
    is_pinned = (turn_idx == 0) & (F.col("role") == "system")
    end_segment = F.when(is_pinned, last_segment).otherwise(
        F.floor((turn_idx + rules.history_turns) / size)
    )
    return (
        lookup(numbered, conv_offsets, ["conv_id"])
        .withColumn(
            "segment",
            F.explode(F.sequence(own_segment, F.least(end_segment, last_segment))),
        )
        .select(
            *turns.columns,
            "count",
            "segment",
            (F.col("segment") == own_segment).alias("is_new"),
        )
        .unionByName(single_segment_turns, allowMissingColumns=True)
    )


def _map_rows(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to an iterator of row dicts, converting from and to Arrow in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        input_rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
            for row in batch.slice(offset, _BATCH_SIZE).to_pylist()
        )
        for output_rows in batched(func(input_rows), _BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return map_batches(rows, process_batches, schema)


def _generate_windows(
    segments: Iterable[dict], rules: WindowConfig, tokenizer: Broadcast
) -> Iterator[dict]:
    for batch in batched(segments, _BATCH_SIZE):
        parts = [
            part
            for segment in batch
            for turn in segment["turns"]
            for part in (
                template.escape_role(turn["role"]),
                template.escape(turn["text"]),
            )
        ]
        _, offsets = encoder_for(tokenizer.value).encode(
            pa.array(parts, pa.large_string())
        )
        token_counts = iter((np.diff(offsets[::2]) + template.MARKUP_TOKENS).tolist())
        for segment in batch:
            yield from _render_segment(
                segment, list(islice(token_counts, len(segment["turns"]))), rules
            )


def _render_segment(
    segment: dict, token_counts: list[int], rules: WindowConfig
) -> Iterator[dict]:
    turns = segment["turns"]
    first_new = sum(not turn["is_new"] for turn in turns)
    has_first_turn = segment["segment"] == 0 or first_new > rules.history_turns
    n_pinned = int(has_first_turn and turns[0]["role"] == "system")
    for context_indices, new_indices in plan_windows(
        token_counts, first_new, n_pinned, rules
    ):
        text, loss_spans = "", []
        for turn_idx in (*context_indices, *new_indices):
            role = turns[turn_idx]["role"]
            body = template.escape(turns[turn_idx]["text"])
            text += template.format_turn_header(role)
            if role == "assistant" and turn_idx in new_indices:
                loss_spans.append({"start": len(text), "end": len(text) + len(body)})
            text += body + template.TURN_END
        n_tokens = sum(
            token_counts[turn_idx] for turn_idx in (*context_indices, *new_indices)
        )
        yield {
            "conv_id": segment["conv_id"],
            "first_turn": segment["segment"] * rules.segment_turns
            + new_indices.start
            - first_new,
            "new_turns": len(new_indices),
            "context_turns": len(context_indices),
            "all_turns": segment["count"] or len(turns),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > rules.budget,
            "text": text,
            "loss_spans": loss_spans,
        }


def _digest_complete_conversations(windows: Iterable[dict]) -> Iterator[dict]:
    for batch in batched(windows, _BATCH_SIZE):
        sorted_windows = sorted(batch, key=itemgetter("conv_id", "first_turn"))
        for conv_id, group in groupby(sorted_windows, itemgetter("conv_id")):
            conv_windows = list(group)
            if (
                sum(window["new_turns"] for window in conv_windows)
                == conv_windows[0]["all_turns"]
            ):
                yield {
                    "conv_id": conv_id,
                    "digest": _digest_conversation(conv_id, conv_windows),
                }
            else:
                yield from (
                    {"conv_id": conv_id, "window": window} for window in conv_windows
                )


def _digest_remaining_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
        yield digest or _digest_conversation(conv_id, (row["window"] for row in group))


def _digest_conversation(conv_id: int, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in template.parse_turns(window["text"])[
            window["context_turns"] :
        ]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}
