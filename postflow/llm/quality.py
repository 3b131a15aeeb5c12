"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Feature distributions vary by language and source, and low-quality text would bias ordinary means
and variances. Each group therefore gets a minimum covariance determinant (MCD) estimate, and
documents far from it are rejected as outliers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrays import let, total, unpack_struct
from postflow.llm.corpus import (
    read_corpus_table,
    coalesce_and_materialize,
    select_texts,
    exclude_documents,
)
from postflow.llm.robust_covariance import fit_mcd, squared_distance
from postflow.operators.joins import lookup
from postflow.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_DISTANCE = 6.0
MIN_PEER_GROUP_SIZE = 50

# Ratios are noisier in short texts; at this word count their variance is treated as doubled.
NOISY_WORDS = 50

# Feature expressions mapped to their minimum assumed spread. Log and square-root transforms make
# lengths and ratios approximately normal.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_dup_lines / n_lines)": 0.25,
}


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with counts over its full text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_repeat_words`` counts words covered by a repeated 5-gram. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    text = F.col("text")
    text_parts = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("unusual", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("windows"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}\s]")),
    }
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    metadata_cols = ("doc_id", "lang", "source")
    return (
        select_texts(documents, "lang", "source")
        .select(*metadata_cols, unpack_struct(text_parts))
        .select(
            "*",
            unpack_struct(
                F.struct(_build_word_ngrams(F.col("words")).alias("windows"))
            ),
        )
        .select(*metadata_cols, unpack_struct(counts_struct))
    )


def evaluate_quality(
    documents: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_peers: int = MIN_PEER_GROUP_SIZE,
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed``, ``distance`` and ``kept``.

    A text fails the fixed thresholds if it has fewer than 10 words or over 20% of them are in
    repeated n-grams. Otherwise it is kept if its Mahalanobis ``distance`` from its peer group is at
    most ``max_distance``. Peers are the passing texts with the same language and source. A group
    smaller than ``min_peers`` is too small to estimate a covariance, so it falls back to the
    language, then to all passing texts.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have no words and fail. A null language or source is grouped like any other value. Texts
    are never truncated, and other columns are ignored.
    """
    n_words = F.col("n_words")
    passed = ~F.col("base_failed")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    stats = compute_text_statistics(documents).withColumn(
        "base_failed", (n_words < MIN_WORDS) | is_repetitive
    )
    feature_vector = F.when(passed, F.array(*map(F.expr, QUALITY_FEATURES)))
    features = materialize(
        stats.withColumns({"point": feature_vector, "groups": _hash_peer_groups()})
    )

    group_features = features.filter(passed).select(
        "point", F.explode("groups").alias("group")
    )
    estimates = fit_mcd(group_features, list(QUALITY_FEATURES.values()))
    peer_estimates = _select_narrowest_estimates(
        features.select("groups").distinct(), estimates, min_peers
    )
    keyed_features = features.withColumn("origin", F.get("groups", 0))
    with_estimates = lookup(keyed_features, peer_estimates, ["origin"], "left")
    distance = F.sqrt(
        squared_distance(len(QUALITY_FEATURES)) * n_words / (n_words + NOISY_WORDS)
    )
    return with_estimates.select(
        *stats.columns, F.when(passed, distance).alias("distance")
    ).withColumn("kept", passed & (F.col("distance") <= max_distance))


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """Keep the rows with a non-null id for which ``evaluate_quality`` rejects no text."""
    return exclude_documents(
        documents, evaluate_quality(documents).filter(~F.col("kept"))
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics per document and flag short, repetitive or symbol-heavy texts."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def _build_word_ngrams(words: Column) -> Column:
    """Return word n-grams as strings; the cast's delimiter includes a space, which no word contains."""
    ngram_count = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    shifted = [
        F.slice(words, offset + 1, ngram_count) for offset in range(REPEAT_WINDOW)
    ]
    return F.arrays_zip(*shifted).cast("array<string>")


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["key"].isin(
                *(F.get(sorted_ngrams, index + offset)["key"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts,
                lambda start, index: F.least(start - F.get(starts, index - 1), width),
            )
        )

    indexed_ngrams = F.transform(
        windows, lambda key, index: F.struct(key.alias("key"), index.alias("start"))
    )
    repeated_word_count = let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), repeated_word_count
    ).otherwise(0)


def _hash_peer_groups() -> Column:
    """Return a document's hashed peer group keys, from most to least specific."""
    grouping_sets = (["lang", "source"], ["lang"], [])
    return F.array(
        *(
            F.xxhash64(F.to_json(F.struct(F.lit(len(cols)), *cols)))
            for cols in grouping_sets
        )
    )


def _select_narrowest_estimates(
    peer_groups: DataFrame, estimates: DataFrame, min_peers: int
) -> DataFrame:
    candidate_groups = peer_groups.select(
        "groups", F.posexplode("groups").alias("level", "group")
    )
    is_global = F.col("level") == F.size("groups") - 1
    return coalesce_and_materialize(
        lookup(candidate_groups, estimates, ["group"])
        .filter(is_global | (F.col("size") >= min_peers))
        .groupBy(F.get("groups", 0).alias("origin"))
        .agg(F.min_by(F.struct("center", "precision"), "level").alias("estimate"))
        .select("origin", "estimate.*")
    )
