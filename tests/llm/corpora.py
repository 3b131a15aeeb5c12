"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row version kept spans tokens length offset lane label point held_out clean".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\x00b \x0b\x0c c\r\n",
    "😀 É\u00a0ß \u2003",
    "w " * 30_000,
]


def prose(seed, words=200):
    """Generate sentences of random pseudo-words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    text = ""
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        text += word.capitalize() if text[-2:-1] in ("", ".") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
    return text.rstrip()


def edited(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` words replaced by random ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("wxyz", k=7))
    return " ".join(words)


def documents(spark, rows, **columns):
    """Build a corpus from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    rows = list(rows)
    default_columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [len(row[1]) if row[1] else None for row in rows], pa.int64()
        ),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(default_columns | columns))


def with_edge_case_rows(texts):
    """Return rows for ``texts``, plus edge cases, a duplicate first row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id")]


def get_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def load_sample_rows(table="documents"):
    return pq.read_table(f"{get_sample_dir()}/{table}.parquet").to_pylist()


def load_sample_texts():
    return [row["text"] for row in load_sample_rows()]


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def make_random_text(seed, fragments, count):
    """Concatenate ``count`` randomly sampled ``fragments``."""
    return "".join(random.Random(seed).choices(fragments, k=count))
