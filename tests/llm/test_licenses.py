import numpy as np
import pytest

from postflow.llm import license_templates as known
from postflow.llm.alignment import GAP, MATCH, MISMATCH, align_in_band, winnow
from postflow.llm.licenses import scan_licenses
from tests.llm.corpora import documents, edited, prose, with_edge_case_rows
from tests.running import spark_run

REWORDED_MIT = "The " + edited(known.MIT_TERMS, 1, 6).replace(
    "copy, modify,", "and also to"
)
FULL_MIT_LICENSE = f"""{known.MIT_TERMS}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
CASES = {
    FULL_MIT_LICENSE: ["MIT"],
    known.MIT_TERMS: ["MIT"],
    "Licensed under CC BY-NC 4.0.\nAll rights reserved. All rights reserved.": [
        "CC-BY-NC-4.0",
        *["LicenseRef-All-Rights-Reserved"] * 2,
    ],
    REWORDED_MIT: ["MIT"],
    known.APACHE_NOTICE.upper()
    .replace("\n", "\n * ")
    .replace('"', "”"): ["Apache-2.0"],
    known.MIT_TERMS[:200]: [],
    "Licensed under CC BY-NC 3.0. All rights": [],
    f"reserved {prose(1)}": [],
    f"{prose(2, 20_000)} {known.ISC_TERMS}": ["ISC"],
}
EMBEDDED_LICENSES = [
    f"é😀 {prose(3, 30)} {template.text} {prose(4, 30)}" for template in known.TEMPLATES
]
ROWS = with_edge_case_rows(
    ["Released under the MIT License.", *CASES, *EMBEDDED_LICENSES]
)


@spark_run
def license_rows(spark):
    return scan_licenses(documents(spark, ROWS)).collect()


@spark_run
def licenses_of_nothing(spark):
    return scan_licenses(documents(spark, [])).collect()


def get_matches_for_text(license_rows, text):
    return [row for row in license_rows if ROWS[row.doc_id][1] == text]


def test_identifies_each_template_with_correct_offsets(license_rows):
    for template, text in zip(known.TEMPLATES, EMBEDDED_LICENSES):
        [match] = get_matches_for_text(license_rows, text)
        assert (match.license, match.form, match.coverage) == (
            template.license,
            template.form,
            1,
        )
        assert text[match.start : match.end] == template.text.rstrip("./")


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_tolerates_edits_and_markup_but_ignores_fragments(license_rows, text):
    assert (
        sorted(row.license for row in get_matches_for_text(license_rows, text))
        == CASES[text]
    )


def test_full_license_match_spans_entire_text(license_rows):
    [match] = get_matches_for_text(license_rows, FULL_MIT_LICENSE)
    assert (match.form, match.coverage) == ("terms", 1)
    assert FULL_MIT_LICENSE[match.start : match.end] == FULL_MIT_LICENSE.rstrip(".")


def test_license_opening_is_not_classified_as_full_terms(license_rows):
    assert [
        match.form for match in get_matches_for_text(license_rows, known.MIT_TERMS)
    ] == ["opening"]


def test_edits_reduce_coverage(license_rows):
    assert 0.8 < get_matches_for_text(license_rows, REWORDED_MIT)[0].coverage < 0.95


def test_duplicate_row_matches_twice_and_edge_case_rows_do_not_match(license_rows):
    assert len(get_matches_for_text(license_rows, ROWS[0][1])) == 2
    assert max(row.doc_id for row in license_rows) == len(CASES) + len(
        EMBEDDED_LICENSES
    )


@pytest.mark.parametrize("seed", range(10))
def test_wide_band_alignment_matches_full_smith_waterman_score(seed):
    template, text = np.random.default_rng(seed).integers(1, 5, (2, 25), np.uint64)
    scores = np.zeros((26, 26), int)
    for row, column in np.ndindex(25, 25):
        diagonal_score = scores[row, column] + (
            MATCH if template[row] == text[column] else MISMATCH
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
        scores[row + 1, column + 1] = max(diagonal_score, gap_score, 0)
    assert align_in_band(template, text, -25, 25).score == scores.max()


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(0, 2**60, 1_000), 4)
    assert np.diff([-1, *positions, 1_000]).max() <= 4
    assert len(positions) < 450


def test_empty_corpus_produces_no_matches(licenses_of_nothing):
    assert licenses_of_nothing == []
