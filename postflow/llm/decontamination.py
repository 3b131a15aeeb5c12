"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens that a mask selects from a window. It ignores the other positions,
so it tolerates substitutions there. Document seeds are joined with benchmark seeds, and each hit is
then verified by comparing the surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrays import indices, let, unpack_struct
from postflow.llm.corpus import (
    read_corpus_table,
    coalesce_partitions,
    coalesce_and_materialize,
    select_texts,
    exclude_documents,
)
from postflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from postflow.operators.joins import fits_broadcast, lookup, prefilter_by_keys

TOKEN = r"[\p{L}\p{M}\p{N}]+"

# A Bloom filter over this many benchmark seeds uses 250 MB per executor.
MAX_FILTERED_SEEDS = 100_000_000


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks (1 marks a hashed position) and the overlaps they are guaranteed to detect.

    For every placement of ``substitutions`` mismatches in a ``window`` of tokens, at least one of
    the ``masks`` must fit in the window with no mismatch at a hashed position.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(f"{self} would miss some overlaps")

    @property
    def offsets(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def tolerance(self, length: int) -> int:
        """Return how many substitutions in ``length`` tokens always leave a seed intact.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        seeds = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(length - offsets[-1])
        ]
        for count in range(self.substitutions + 1):
            for mismatches in combinations(range(length), count):
                if not any(seed.isdisjoint(mismatches) for seed in seeds):
                    return count - 1
        return self.substitutions


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, seed_family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` whose texts overlap.

    Tokens are lowercased runs of letters and digits. By default, texts overlap if they match on a
    13-token window with at most 2 substitutions. A shorter item must match in full, with as many
    substitutions as the masks tolerate at its length; items under 7 tokens are indistinguishable
    from chance matches and never reported. The longest matching span (the first on ties) is
    ``overlap_tokens`` long and starts at token offsets ``doc_start`` and ``item_start``.
    ``item_tokens`` is the item's total length.

    Null and empty texts never match, and rows with a null ``doc_id`` are skipped. Items without an
    ID are reported with a null ``item_id``. Duplicate rows count once, texts are never truncated,
    and other columns are ignored.
    """
    items = coalesce_and_materialize(
        benchmark.select("item_id", _tokenize(F.col("text").cast("string")))
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "tokens"))
    )
    index = _hash_seeds(items, "item", seed_family).withColumnRenamed("at", "item_at")
    texts = select_texts(documents)
    probes = _hash_seeds(
        texts.select("doc_id", _tokenize(F.col("text"))), "doc_id", seed_family
    )
    hits = coalesce_and_materialize(
        _match_seeds(probes, index)
        .groupBy("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit"))
    )
    candidates = prefilter_by_keys(texts, hits.select("doc_id")).distinct()
    aligned = lookup(hits, items.withColumnRenamed("tokens", "wanted"), ["item"]).join(
        candidates.select("doc_id", _tokenize(F.col("text"))).hint("merge"), "doc_id"
    )
    return coalesce_partitions(_find_longest_overlaps(aligned, seed_family))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` whose ``doc_id`` is null or has a ``benchmark`` overlap."""
    return exclude_documents(documents, find_contamination(documents, benchmark))


def report_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents that would leak test items into training, and the items they match."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _tokenize(text: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
    return unpack_struct(F.struct(tokens.alias("tokens")))


def _hash_seeds(tokenized: DataFrame, key: str, seed_family: SeedFamily) -> DataFrame:
    """Compute a seed for each token position and mask.

    Hashing after the explode keeps it in generated code, which avoids copying the tokens.
    """
    pos = F.col("at")
    seeds = [
        F.when(
            pos + offsets[-1] < F.size("tokens"),
            F.xxhash64(
                F.lit(mask_idx), *(F.get("tokens", pos + offset) for offset in offsets)
            ),
        )
        for mask_idx, offsets in enumerate(seed_family.offsets)
    ]
    positions = tokenized.select(
        key, "tokens", F.posexplode("tokens").alias("at", "token")
    )
    return positions.select(key, "at", F.explode(F.array(*seeds)).alias("seed"))


def _match_seeds(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join ``probes`` to ``index`` on ``seed``, broadcasting the index if it fits.

    For a larger index of up to ``MAX_FILTERED_SEEDS`` rows, a Bloom filter prunes the probes before
    the shuffle.
    """
    if fits_broadcast(index):
        return probes.join(F.broadcast(index), "seed")
    if index.count() <= MAX_FILTERED_SEEDS:
        bloom_filter = F.broadcast(
            coalesce_and_materialize(build_bloom_filter(index, "seed"))
        )
        probes = probe_bloom_filter(probes, "seed", bloom_filter, "may_hit").filter(
            "may_hit"
        )
    return probes.join(index.hint("merge"), "seed")


def _find_longest_overlaps(aligned: DataFrame, seed_family: SeedFamily) -> DataFrame:
    """Verify the seed hits and return the longest overlap per document and item.

    Item tokens (``wanted``) around the hits are compared with document ``tokens`` offset by
    ``shift``.
    """
    shift = F.col("shift")
    item_tokens = F.size("wanted")
    start = F.greatest(F.col("first_hit") - seed_family.window, -shift, F.lit(0))
    end = F.least(
        F.col("last_hit") + 2 * seed_family.window,
        item_tokens,
        F.size("tokens") - shift,
    )
    length = F.greatest(end - start, F.lit(0))
    hit_region = F.struct(
        start.alias("start"),
        item_tokens.alias("item_tokens"),
        F.slice("wanted", start + 1, length).alias("in_item"),
        F.slice("tokens", start + shift + 1, length).alias("in_document"),
    )
    min_length = F.least("item_tokens", F.lit(seed_family.window))
    max_mismatches = F.lit(
        [seed_family.tolerance(n) for n in range(seed_family.window + 1)]
    )[min_length]
    longest_match = _find_longest_fuzzy_match(
        F.col("in_item"), F.col("in_document"), max_mismatches
    )
    item_start = F.col("start") - F.col("before")
    overlap = F.struct(
        F.col("length").alias("overlap_tokens"),
        (item_start + shift).alias("doc_start"),
        item_start.alias("item_start"),
        "item_tokens",
    )
    return (
        aligned.select("doc_id", "item_id", "shift", unpack_struct(hit_region))
        .select("*", unpack_struct(longest_match))
        .filter(F.col("length") >= min_length)
        .groupBy("doc_id", "item_id")
        .agg(F.min_by(overlap, F.struct(-F.col("length"), overlap)).alias("overlap"))
        .select("doc_id", "item_id", "overlap.*")
    )


def _find_longest_fuzzy_match(
    left: Column, right: Column, max_mismatches: Column
) -> Column:
    """Find the longest span where the arrays differ in at most ``max_mismatches`` positions.

    Returns a struct of ``length`` and ``before``. ``before`` is the negated start index, so taking
    the maximum struct breaks ties in favor of the earliest span.
    """

    def find_longest_span(boundaries: Column) -> Column:
        last_idx = F.size(boundaries) - 1
        spans = F.transform(
            indices(last_idx),
            lambda i: F.struct(
                (
                    boundaries[F.least(i + max_mismatches + 1, last_idx)]
                    - boundaries[i]
                    - 1
                ).alias("length"),
                (-boundaries[i] - 1).alias("before"),
            ),
        )
        return F.array_max(spans)

    mismatches = F.filter(indices(F.size(left)), lambda i: left[i] != right[i])
    return let(
        F.concat(F.array(F.lit(-1)), mismatches, F.array(F.size(left))),
        find_longest_span,
    )
