"""Column expressions for hashtag extraction, tokenization and text normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags and words are runs of Unicode letters, Unicode numbers and underscores. Java's \w is ASCII
# only, and its Unicode mode would also match combining marks and the zero-width non-joiner.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
HASHTAG_PATTERN = rf"#({WORD_CHARACTER}+)"

# Letter and digit variants that are equivalent in tags, each paired with its canonical form.
CHAR_NORMALIZATIONS = (
    (string.ascii_uppercase, string.ascii_lowercase),
    ("\N{ARABIC LETTER YEH}", "\N{ARABIC LETTER FARSI YEH}"),
    ("\N{ARABIC LETTER ALEF MAKSURA}", "\N{ARABIC LETTER FARSI YEH}"),
    ("\N{ARABIC LETTER KAF}", "\N{ARABIC LETTER KEHEH}"),
    ("٠١٢٣٤٥٦٧٨٩", string.digits),
    ("۰۱۲۳۴۵۶۷۸۹", string.digits),
)
TATWEEL = "\N{ARABIC TATWEEL}"

SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def extract_hashtags(content: Column | str) -> Column:
    """Extract hashtags in order, without the ``#``, preserving duplicates and case."""
    return F.regexp_extract_all(content, F.lit(HASHTAG_PATTERN), 1)


def extract_words(content: Column | str) -> Column:
    """Extract words in order, excluding hashtags."""
    tag_or_word = rf"#{WORD_CHARACTER}+|({WORD_CHARACTER}+)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(tag_or_word), 1), "")


def join_tags(tags: Column | str) -> Column:
    """Join the non-null tags with commas; return null for a null array."""
    return F.array_join(tags, ",")


def split_tags(joined: Column | str) -> Column:
    """Split on commas into non-empty tags, keeping duplicates; null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(joined, F.lit("")), ","), "")


def distinct_tags(joined: Column | str) -> Column:
    """Return the distinct tags in a comma-separated string, in order of first occurrence."""
    return F.array_distinct(split_tags(joined))


def has_tags(joined: Column | str) -> Column:
    """Check whether a comma-separated string has a non-empty tag; return false for null."""
    return F.coalesce(F.btrim(joined, F.lit(",")) != "", F.lit(False))


def filter_non_empty_tags(tags: Column | str) -> Column:
    """Drop null and empty elements from a tag array, keeping duplicates."""
    return F.array_remove(F.array_compact(tags), "")


def fold_spelling(text: Column | str) -> Column:
    """Normalize ASCII case, Arabic letter variants and digits, and remove tatweel characters."""
    source_chars, target_chars = ("".join(chars) for chars in zip(*CHAR_NORMALIZATIONS))
    return F.translate(text, source_chars + TATWEEL, target_chars)


def squeeze_white_space(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks to one space, and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, for use as a key when comparing or grouping long texts."""
    return F.unhex(F.sha2(text, 256))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def trim_controls(text: Column | str) -> Column:
    """Trim spaces and control characters (U+0000 to U+0020) from both ends."""
    return F.btrim(text, F.lit(SPACE_AND_CONTROLS))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``; ``$`` would allow a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))
