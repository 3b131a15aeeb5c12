"""Tests for secret and PII detection. All keys, addresses, numbers and names are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm.pii import find_personal_data
from postflow.llm.secrets import max_window_entropy, redact_secrets, scan_secrets
from postflow.llm.spans import summarize_spans
from postflow.llm.weak_supervision import estimate_reliabilities
from tests.llm.corpora import (
    documents,
    make_random_text,
    prose,
    load_sample_texts,
    with_edge_case_rows,
)
from tests.running import spark_run

RANDOM_KEY = "q7Zp2LmX9vTb4KsR8wYd1NcF"
SECRET_TEXTS = [
    f"😀 the key {RANDOM_KEY} opens it",
    "\ufeffé Password : 'hunter22' and token=" + "0a1b2c3d" * 4 + ", AKIA" + "Q7" * 8,
    "secret: token: abcdefgh",
    "see 3f2504e0-4f89-41d3-9a0c-0305e82c3301 and AbstractQuickBrownFoxJumpsLazyDog2",
    "at org/questions/48151/how-to-fix-my-vpn or q7Zp2LmX9vTb4KsREXAMPLE",
    "a" * 60 + RANDOM_KEY + "a" * 60,
    "api_key=abcdef " * 3_000,
]
SECRET_PARTS = [
    "token",
    "API_key",
    "=",
    ": ",
    "'",
    " ",
    "AKIA",
    "B2" * 4,
    "0af9" * 3,
    "é",
    "\n",
]
KEY_ALPHABETS = {
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base32": string.ascii_uppercase + "234567",
    "hex": string.digits + "ABCDEF",
}

PII_CASES = {
    "Write to Maria Schmidt today": ("person", "Maria Schmidt"),
    "ask Dr. Velo Karanu about it": ("person", "Velo Karanu"),
    "call (415) 555-0132 now": ("localphone", "(415) 555-0132"),
    "the ssn 219-09-9999 is void": ("ssn", "219-09-9999"),
    "pay to GB82 WEST 1234 5698 7654 32 soon": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "born 1984-03-12 in town": ("birthdate", "1984-03-12"),
    "lives at 12 Nolu Street now": ("address", "12 Nolu Street"),
    "email velo [at] example [dot] org": (
        "spelledemail",
        "velo [at] example [dot] org",
    ),
}
NON_PII_TEXTS = [
    "the General Public License applies",
    "order number 415-555-0132 has shipped",
    "released on 2021-03-12 at noon",
    "near Santa Maria Airport",
    prose(1),
]
PII_PARTS = [*"a_@", "b.c", ".", "1", "25", "256.", "0.", *" -+(", "4242" * 2, "😀"]
LONG_RUNS = [
    "1" * 50_000,
    "1-" * 20_000,
    "a" * 100_000 + "@",
    "a@" + "b." * 20_000,
    "1." * 4_000,
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?",
        lambda match: match[1],
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda match: passes_luhn(match[0])),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match[0])) <= 15,
    ),
}

SECRET_ROWS = with_edge_case_rows(
    [
        *SECRET_TEXTS,
        *(make_random_text(seed, SECRET_PARTS, 60) for seed in range(200)),
        *load_sample_texts(),
    ]
)
PII_ROWS = with_edge_case_rows(
    [
        *PII_CASES,
        *NON_PII_TEXTS,
        *LONG_RUNS,
        *(make_random_text(seed, PII_PARTS, 80) for seed in range(300)),
        *load_sample_texts(),
    ]
)


def reference_report(doc_id, text, rules):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    counts = Counter(kind for *_, kind in spans)
    return (
        doc_id,
        *(counts[kind] for kind in rules),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def get_reported_spans(report, rows, doc_id):
    """Return ``(kind, text)`` for each span in ``report`` for the given document."""
    serialized = next(row.spans for row in report if row.doc_id == doc_id)
    spans = [entry.split(":") for entry in serialized.split(",") if entry]
    return [
        (kind, rows[doc_id][1][int(start) : int(end)]) for kind, start, end in spans
    ]


@spark_run
def secrets(spark):
    return summarize_spans(
        scan_secrets(documents(spark, SECRET_ROWS)), list(REFERENCE_SECRET_RULES)
    ).collect()


@spark_run
def share_of_keys_masked(spark):
    rng = random.Random(0)
    cases = [(name, n) for name in KEY_ALPHABETS for n in (20, 24, 32)]
    rows = [
        (case_id, f"use {''.join(rng.choices(KEY_ALPHABETS[name], k=length))} here")
        for case_id, (name, length) in enumerate(cases)
        for _ in range(500)
    ]
    redacted_rows = redact_secrets(documents(spark, rows), "#").collect()
    masked_counts = Counter(
        row.doc_id for row in redacted_rows if row.text == "use # here"
    )
    return {case: masked_counts[case_id] / 500 for case_id, case in enumerate(cases)}


@spark_run
def redacted(spark):
    corpus_df = documents(spark, with_edge_case_rows(SECRET_TEXTS[:4]))
    return corpus_df.collect(), redact_secrets(corpus_df, "#").collect()


@spark_run
def personal_data(spark):
    pii_df = find_personal_data(documents(spark, PII_ROWS))
    return summarize_spans(pii_df, list(REFERENCE_PII_RULES)).collect()


@spark_run
def spans_of_nothing(spark):
    return [
        scan(documents(spark, [])).collect()
        for scan in (scan_secrets, find_personal_data)
    ]


def test_secret_rules_match_reference_regexes(secrets):
    expected = [reference_report(*row, REFERENCE_SECRET_RULES) for row in SECRET_ROWS]
    assert Counter(row[:5] for row in secrets) == Counter(expected)


def test_detects_high_entropy_key_with_and_without_padding(secrets):
    assert get_reported_spans(secrets, SECRET_ROWS, 0) == [("entropy", RANDOM_KEY)]
    assert ("entropy", SECRET_TEXTS[5]) in get_reported_spans(secrets, SECRET_ROWS, 5)


@pytest.mark.parametrize("alphabet", KEY_ALPHABETS)
@pytest.mark.parametrize(("length", "least"), [(20, 0.9), (24, 0.95), (32, 0.98)])
def test_random_keys_of_each_alphabet_are_masked(
    share_of_keys_masked, alphabet, length, least
):
    assert share_of_keys_masked[alphabet, length] >= least


@pytest.mark.parametrize("doc_id", [2, 3, 4])
def test_ignores_short_values_and_allowlisted_strings(secrets, doc_id):
    assert get_reported_spans(secrets, SECRET_ROWS, doc_id) == []


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    texts = [
        make_random_text(seed, string.hexdigits[: 1 + seed], 20 + 3 * seed)
        for seed in range(22)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        max_window_entropy(F.col("text"), string.hexdigits)
    )
    expected = [
        max(entropy(text[i : i + 20]) for i in range(len(text) - 19)) for text in texts
    ]
    assert [value for (value,) in entropy_df.collect()] == pytest.approx(
        expected, abs=1e-9
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(redacted):
    before, after = redacted
    expected_texts = {0: "😀 the key # opens it", 1: "\ufeffé #' and #, #"}
    changes = {
        doc_id: {"text": text, "n_chars": len(text)}
        for doc_id, text in expected_texts.items()
    }
    assert [row.asDict() for row in after] == [
        row.asDict() | changes.get(row.doc_id, {}) for row in before
    ]


def test_pii_rules_match_reference_regexes(personal_data):
    expected = [reference_report(*row, REFERENCE_PII_RULES) for row in PII_ROWS]
    assert Counter(row[:6] for row in personal_data) == Counter(expected)


@pytest.mark.parametrize(("doc_id", "span"), list(enumerate(PII_CASES.values())))
def test_classifier_detects_pii_supported_by_labeling_functions(
    personal_data, doc_id, span
):
    assert get_reported_spans(personal_data, PII_ROWS, doc_id) == [span]


@pytest.mark.parametrize("number", range(len(NON_PII_TEXTS)))
def test_classifier_avoids_false_positives(personal_data, number):
    assert get_reported_spans(personal_data, PII_ROWS, len(PII_CASES) + number) == []


def test_estimates_reliabilities_from_votes_without_ground_truth():
    rng = random.Random(1)
    expected = [0.95, 0.85, 0.7, 0.6]
    vote_counts = Counter(
        tuple(
            true_label * rng.choices([1, -1, 0], [p, 1 - p, 0.5])[0] for p in expected
        )
        for true_label in rng.choices([1, -1], k=40_000)
    )
    votes = np.array(list(vote_counts))
    counts = np.array(list(vote_counts.values()))
    assert estimate_reliabilities(votes, counts, np.full(4, 0.8)) == pytest.approx(
        expected, abs=0.02
    )


def test_empty_corpus_returns_no_spans(spans_of_nothing):
    assert spans_of_nothing == [[], []]
