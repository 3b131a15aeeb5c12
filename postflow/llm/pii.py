"""PII detection using fixed rules and a weakly supervised classifier.

High-recall regexes generate candidates. Labeling functions vote on each one using its format,
gazetteers and context. Their agreement rates estimate their accuracy, and the resulting labels
train the classifier. Texts are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrays import let, unpack_struct
from postflow.llm.corpus import read_corpus_table, select_texts
from postflow.llm.pii_kinds import KINDS, PiiKind
from postflow.llm.spans import (
    sort_and_prune_spans,
    find_matches,
    prefilter_text,
    span,
    summarize_spans,
)
from postflow.llm.weak_supervision import (
    EXAMPLES_PER_BALLOT,
    hash_features,
    fit_weak_model,
)
from postflow.session import materialize

MIN_PROBABILITY = 0.7

# Prior accuracy of each labeling function, re-estimated from the observed votes.
LABELER_PRIORS = {
    "is_valid": 0.9,
    "is_listed": 0.8,
    "is_announced": 0.85,
    "is_varied": 0.9,
    "is_personal": 0.9,
    "is_no_reference": 0.9,
    "stands_alone": 0.85,
}

# A single repeated digit or a consecutively repeated word.
REPETITIVE_PATTERN = r"^\D*+(\d)(?:\D*+\1)++\D*+$|\b(\p{L}++) \2\b"
# Terms that indicate institutions, places and shared mailboxes.
NON_PERSONAL_PATTERN = (
    r"\b(?:Airport|Bank|College|Company|Foundation|Hospital|Inc|Institute|License|Museum|Saint|San"
    r"|Santa|School|University)\b|^(?:info|no-?reply|support)\b"
)
# Prefixes of non-personal identifiers, such as order or version numbers.
REFERENCE_PREFIX_PATTERN = (
    r"(?i)\b(?:build|invoice|isbn|item|order|part|release|serial|sku|tracking|version)"
    r"\W*(?:id|no|number)?\W*$"
)


def find_personal_data(
    documents: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    examples_per_ballot: int = EXAMPLES_PER_BALLOT,
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` for each row of ``documents``.

    Valid email addresses, IP addresses, card numbers and international phone numbers are base
    spans and are always included. Other candidates need a classifier score of at least
    ``min_probability``; those that failed a base kind's validation are labeled ``mistyped``. The
    classifier trains on about ``examples_per_ballot`` candidates per kind and vote pattern.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have no spans, texts are never truncated, and other columns are ignored.
    """
    candidates = materialize(
        select_texts(documents).select(
            "doc_id", find_candidate_spans(F.col("text")).alias("candidates")
        )
    )
    model = fit_weak_model(
        candidates.select(F.inline("candidates")),
        list(LABELER_PRIORS.values()),
        examples_per_ballot,
    )
    base_kinds = [kind.name for kind in KINDS if kind.is_base]

    def is_pii(candidate: Column) -> Column:
        return candidate.is_base | (
            model.probability(candidate.features) >= min_probability
        )

    def to_span(candidate: Column) -> Column:
        is_mistyped = candidate.kind.isin(base_kinds) & ~candidate.is_base
        kind = F.when(is_mistyped, "mistyped").otherwise(candidate.kind)
        return span(candidate, kind, candidate.rank, candidate.is_base)

    spans = sort_and_prune_spans(F.transform(F.filter("candidates", is_pii), to_span))
    return candidates.select("doc_id", unpack_struct(F.struct(spans.alias("spans"))))


def find_candidate_spans(text: Column) -> Column:
    """Return all candidates in ``text`` with ``features`` and ``votes`` in ``LABELER_PRIORS`` order."""

    def extract_for_kinds(kinds: Sequence[PiiKind]) -> Column:
        return let(
            prefilter_text(text, kinds[0].marker),
            lambda filtered_text: F.concat(
                *(_extract_candidates(filtered_text, kind) for kind in kinds)
            ),
        )

    kinds_by_marker: dict[str, list[PiiKind]] = {}
    for kind in KINDS:
        kinds_by_marker.setdefault(kind.marker, []).append(kind)
    return F.transform(
        F.concat(*map(extract_for_kinds, kinds_by_marker.values())), _label_candidate
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII locations in the corpus without exposing the matched values."""
    pii_spans = find_personal_data(read_corpus_table(spark, data_dir))
    return summarize_spans(pii_spans, [kind.name for kind in KINDS if kind.is_base])


def _extract_candidates(text: Column, kind: PiiKind) -> Column:
    """Return the matches for one PII kind with its validation, gazetteer and context flags."""
    context_pattern = rf"(?iu)(?<!\p{{L}})(?:{kind.cues})(?!\p{{L}})"
    return F.transform(
        find_matches(text, kind.pattern),
        lambda match: F.struct(
            match.alias("match"),
            F.lit(kind.name).alias("kind"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind.is_base).alias("has_rule"),
            kind.is_valid(match.value).alias("is_valid"),
            match.value.rlike(kind.gazetteer).alias("is_listed"),
            match.before.rlike(context_pattern).alias("is_announced"),
        ),
    )


def _label_candidate(proposal: Column) -> Column:
    def build_candidate(votes: Column) -> Column:
        raw_features = F.concat(
            votes.cast("array<string>"), _extract_features(proposal.match)
        )
        return F.struct(
            proposal.match.start.alias("start"),
            proposal.match.end.alias("end"),
            proposal.kind.alias("kind"),
            proposal.rank.alias("rank"),
            (proposal.has_rule & proposal.is_valid).alias("is_base"),
            votes.alias("votes"),
            hash_features(proposal.kind, raw_features).alias("features"),
        )

    return let(_apply_labelers(proposal), build_candidate)


def _apply_labelers(proposal: Column) -> Column:
    """Return each labeling function's vote: 1 for PII, -1 for not PII, 0 to abstain."""
    value, before, after = (
        proposal.match[field] for field in ("value", "before", "after")
    )
    is_embedded = before.rlike(r"[0-9][./-]?\z|[\p{L}_]\z") | after.rlike(
        r"^[./-]?[0-9]|^[\p{L}_]"
    )
    votes = {
        "is_valid": proposal.is_valid,
        "is_listed": F.when(proposal.is_listed, True),
        "is_announced": F.when(proposal.is_announced, True),
        "is_varied": F.when(value.rlike(REPETITIVE_PATTERN), False),
        "is_personal": F.when(value.rlike(NON_PERSONAL_PATTERN), False),
        "is_no_reference": F.when(before.rlike(REFERENCE_PREFIX_PATTERN), False),
        "stands_alone": F.when(is_embedded, False),
    }
    return F.array(
        *(F.zeroifnull(2 * votes[name].cast("int") - 1) for name in LABELER_PRIORS)
    )


def _extract_features(match: Column) -> Column:
    """Extract the non-vote features: the value's shape, first and last tokens, and context words."""
    shape = F.regexp_replace(
        F.regexp_replace(match.value, r"\p{L}+", "a"), "[0-9]", "0"
    )
    words_before = F.reverse(
        F.regexp_extract_all(F.lower(match.before), F.lit(r"\p{L}+"), 0)
    )
    return F.array(
        shape,
        F.substring_index(match.value, " ", 1),
        F.substring_index(match.value, " ", -1),
        F.get(words_before, 0),
        F.get(words_before, 1),
        F.regexp_extract(F.lower(match.after), r"\p{L}+", 0),
    )
