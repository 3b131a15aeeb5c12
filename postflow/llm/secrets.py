"""Secret detection using regex rules and sliding-window Shannon entropy over candidate strings.

The scan is a single projection of built-in functions, so it never shuffles and cannot be skewed.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrays import let, unpack_struct
from postflow.llm.corpus import read_corpus_table, select_texts
from postflow.llm.spans import (
    sort_and_prune_spans,
    mask_spans,
    find_matches,
    prefilter_text,
    span,
    summarize_spans,
)

SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
WINDOW_CHARS = 20


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` used in secret keys and its entropy threshold, in bits per character."""

    alphabet: str
    min_entropy: float


# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.8),
    CharacterClass(string.ascii_lowercase + string.digits, 3.5),
    CharacterClass(string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(string.ascii_uppercase + "234567", 3.5),
    CharacterClass(string.hexdigits, 3.0),
)

# High-entropy false positives: paths and identifiers made of words and numbers, UUIDs,
# sequential characters, and documentation placeholders.
ALLOW_LIST = (
    r"^(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?[0-9]*+(?:[-_/+]++|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)abcdefgh|12345678",
    r"(?i)example|placeholder|changeme|x{8}",
)


def scan_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return the ``doc_id`` and the ``spans`` of detected secrets for each row of ``documents``.

    Matches of ``SECRET_PATTERNS`` are always reported. A span of kind ``entropy`` is added for each
    run of one character class that contains a high-entropy window and matches no pattern in
    ``allow_list``.

    Each input row yields one output row, including duplicates and rows with a null id. A null or
    empty text has no spans, long texts are never truncated, and other columns are ignored.
    """
    scan_result = F.struct(find_secret_spans(F.col("text"), allow_list).alias("spans"))
    return select_texts(documents).select("doc_id", unpack_struct(scan_result))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret with ``placeholder``, keeping all rows and columns of ``documents``.

    ``n_chars``, if present, is recomputed for redacted texts. A null text stays null.
    """
    text = F.col("text").cast("string")
    redacted = let(
        find_secret_spans(F.coalesce(text, F.lit("")), allow_list),
        lambda spans: F.when(F.size(spans) > 0, mask_spans(text, spans, placeholder)),
    )
    row = F.col("row").withField("text", F.coalesce("clean", "row.text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.coalesce(F.length("clean"), "row.n_chars"))
    scanned = documents.select(
        F.struct("*").alias("row"), unpack_struct(F.struct(redacted.alias("clean")))
    )
    return scanned.select(row.alias("row")).select("row.*")


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the spans of the secrets in a non-null ``text``, sorted by position."""

    def find_key_spans(filtered_text: Column) -> Column:
        entropy_spans = [
            _find_high_entropy_spans(filtered_text, char_class, allow_list)
            for char_class in CHARACTER_CLASSES
        ]
        return F.concat(
            _find_rule_spans(filtered_text, "access"),
            _find_rule_spans(filtered_text, "hex"),
            *entropy_spans,
        )

    assignment_spans = _find_rule_spans(prefilter_text(text, "[:=]"), "assign")
    key_spans = let(prefilter_text(text, rf"[!-~]{{{WINDOW_CHARS},}}"), find_key_spans)
    return sort_and_prune_spans(F.concat(assignment_spans, key_spans))


def max_window_entropy(
    value: Column, alphabet: str, window: int = WINDOW_CHARS
) -> Column:
    """Return the maximum entropy (bits per character) of any ``window`` of ``value`` over ``alphabet``.

    The entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of ``c * log2(c)`` over
    the character counts. Each step updates two counts and adjusts the sum by two precomputed deltas.
    """
    mass_by_count = [count * math.log2(max(count, 1)) for count in range(window + 2)]
    mass_deltas = F.lit(
        [mass_by_count[count + 1] - mass_by_count[count] for count in range(window + 1)]
    )

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        removed_mass = F.coalesce(
            F.get(mass_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
        )
        delta = F.when(incoming == outgoing, 0.0).otherwise(
            mass_deltas[counts[incoming]] - removed_mass
        )
        mass = state["mass"] + delta
        updated_counts = F.transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return make_state(
            updated_counts, mass, F.least(state["least"], F.when(step["is_full"], mass))
        )

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, index: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, index - window), F.lit(-1)).alias("leaves"),
                (index >= window - 1).alias("is_full"),
            ),
        )

    codes = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = make_state(
        F.array_repeat(F.lit(0), len(alphabet)),
        F.lit(0.0),
        F.lit(mass_by_count[window]),
    )
    return (
        math.log2(window)
        - F.aggregate(let(codes, build_steps), initial_state, slide_window)["least"]
        / window
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of passwords and keys in each document, without exposing their values."""
    return summarize_spans(
        scan_secrets(read_corpus_table(spark, data_dir)), list(SECRET_PATTERNS)
    )


def _find_rule_spans(text: Column, kind: str) -> Column:
    matches = find_matches(text, SECRET_PATTERNS[kind])
    rank = list(SECRET_PATTERNS).index(kind)
    if kind == "assign":
        # A too-short value must still consume its text, so the minimum length cannot go in the regex.
        matches = F.filter(
            matches,
            lambda match: F.length(
                F.regexp_extract(match.value, SECRET_PATTERNS[kind], 2)
            )
            >= MIN_ASSIGNED_CHARS,
        )
    return F.transform(matches, lambda match: span(match, kind, rank, is_base=True))


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        is_allowed = F.lit(False)
        for pattern in allow_list:
            is_allowed |= match["value"].rlike(pattern)
        entropy = max_window_entropy(match["value"], char_class.alphabet)
        return ~is_allowed & (entropy >= char_class.min_entropy)

    candidates = find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{WINDOW_CHARS},}}"
    )
    return F.transform(
        F.filter(candidates, is_secret),
        lambda match: span(match, "entropy", len(SECRET_PATTERNS), is_base=False),
    )
