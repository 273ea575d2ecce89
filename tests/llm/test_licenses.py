"""Tests for the license scanner, using real license text embedded in synthetic documents."""

import pytest

from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillhouse.llm.license_texts import STANDARD_TEMPLATES
from tillhouse.llm.licenses import compute_num_bands, scan_licenses


def test_detects_every_template_at_any_offset_without_false_positives(spark):
    cases = [
        (name, text, offset)
        for name, text in STANDARD_TEMPLATES
        for offset in range(0, 140, 7)
    ]
    texts = [
        f"{generate_text(offset, offset)}\n{text.upper()}\n{generate_text(offset, offset % 3 * 40)}"
        for _, text, offset in cases
    ]
    actual = sorted(
        collect_tuples(
            scan_licenses(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "licenses",
        )
    )
    assert [names for _, names in actual] == [[name] for name, _, _ in cases]


def test_detects_clauses_without_license_name_or_header(spark):
    trademark_clause = """6. Trademarks. This License does not grant permission to use the trade names,
        trademarks, service marks, or product names of the Licensor, except as required for
        reasonable and customary use in describing the origin of the Work and reproducing the
        content of the NOTICE file."""
    patent_clause = """Each contributor grants you a non-exclusive, worldwide, royalty-free patent license
        under the contributor's essential patent claims, to make, use, sell, offer for sale, import
        and otherwise run, modify and propagate the contents of its contributor version."""
    ambiguous_clause = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU General Public License for more details."""
    texts = [
        f"{generate_text(1, 50)} {text} {generate_text(2, 50)}"
        for text in (trademark_clause, patent_clause, ambiguous_clause)
    ]
    actual = sorted(
        collect_tuples(
            scan_licenses(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "licenses",
        )
    )
    assert actual == [(0, ["Apache-2.0"]), (1, ["GPL-3.0"]), (2, [])]


def test_computes_exact_containment_and_applies_threshold(spark):
    terms = [f"term{n}" for n in range(104)]
    rows = [
        (
            num_terms * 1000 + offset,
            f"{generate_text(offset, offset)} {' '.join(terms[:num_terms])} {generate_text(1, 300)}",
        )
        for num_terms in (83, 84, 104)
        for offset in range(0, 260, 3)
    ]
    for doc_id, _, matches in collect_tuples(
        scan_licenses(make_documents_df(spark, rows), [("Own", " ".join(terms))])
    ):
        num_terms, offset = divmod(doc_id, 1000)
        assert matches == (
            [("Own", (num_terms - 4) / 100, offset, offset + num_terms)]
            if num_terms > 83
            else []
        )


def test_returns_one_result_per_edge_case_row_and_scans_long_text_in_full(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, EDGE_CASE_ROWS[-1][1] + " © 2020 — all rights “reserved”"),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows), [*STANDARD_TEMPLATES, ("Blank", None)]
    )
    actual = collect_tuples(result_df, "doc_id", "licenses")
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1]] == [
        (1, ["LicenseRef-All-Rights-Reserved"])
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.15, 0.5, 0.9])
def test_band_count_meets_target_collision_probability(similarity):
    assert 1 - (1 - similarity**2) ** compute_num_bands(similarity, 0.9999) >= 0.9999
