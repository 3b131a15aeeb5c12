"""Test hashtag extraction, tokenization and whitespace handling."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.functions import text
from tests.results import evaluate_column_function


@pytest.mark.parametrize(
    ("content", "tags"),
    [
        ("#a#b", ("a", "b")),
        ("mail x#b", ("b",)),
        ("## a #", ()),
        ("#Tag #tag #Tag", ("Tag", "tag", "Tag")),
        ("#بازار_سهام \n#x", ("بازار_سهام", "x")),
        ("#a\N{ZERO WIDTH NON-JOINER}b", ("a",)),
        ("#م\N{ARABIC DAMMA}ثبت", ("م",)),
        ("#½²٣", ("½²٣",)),
        (None, None),
    ],
)
def test_hashtags_consist_of_letters_numbers_and_underscores(spark, content, tags):
    assert evaluate_column_function(spark, text.extract_hashtags, [content]) == [tags]


def _is_stable_across_unicode_versions(character):
    """Check that the character is assigned and has the same category as in Unicode 3.2.

    Java and Python support different Unicode versions, so they may disagree on newer characters.
    """
    return (
        unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
        != "Cn"
    )


_CHARACTERS = st.sampled_from("# _") | st.characters(codec="utf-8").filter(
    _is_stable_across_unicode_versions
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(_CHARACTERS), min_size=30, max_size=60))
def test_extract_hashtags_matches_python_word_regex(spark, contents):
    expected = [tuple(re.findall(r"#(\w+)", content)) for content in contents]
    assert evaluate_column_function(spark, text.extract_hashtags, contents) == expected


def test_extract_words_excludes_hashtags(spark):
    assert evaluate_column_function(
        spark, text.extract_words, ["buy #a, x#b ## now"]
    ) == [("buy", "x", "now")]


def test_join_tags_skips_nulls_and_distinguishes_empty_from_null(spark):
    arrays = [None, [], ["a", None, "b"]]
    assert evaluate_column_function(spark, text.join_tags, arrays, "array<string>") == [
        None,
        "",
        "a,b",
    ]


def test_stored_tag_parsing_ignores_empty_tokens(spark):
    tag_strings = [None, "", ",", "a,,b,a", " a"]
    assert evaluate_column_function(spark, text.distinct_tags, tag_strings) == [
        (),
        (),
        (),
        ("a", "b"),
        (" a",),
    ]
    assert evaluate_column_function(spark, text.has_tags, tag_strings) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_spelling_variants_are_normalized(spark):
    assert evaluate_column_function(spark, text.fold_spelling, ["BankÉ", "كـي٣۴"]) == [
        "bankÉ",
        "کی34",
    ]


def test_only_ascii_whitespace_is_collapsed_or_trimmed(spark):
    content = ["\x01 a \t\r\nb\N{NO-BREAK SPACE} "]
    assert evaluate_column_function(spark, text.squeeze_white_space, content) == [
        "\x01 a b\N{NO-BREAK SPACE}"
    ]
    assert evaluate_column_function(spark, text.trim_controls, content) == [
        "a \t\r\nb\N{NO-BREAK SPACE}"
    ]


def test_full_match_rejects_trailing_newline(spark):
    def is_number(value):
        return text.is_full_match(value, r"\d+")

    assert evaluate_column_function(spark, is_number, ["12", "12\n", "۱۲"]) == [
        True,
        False,
        False,
    ]
