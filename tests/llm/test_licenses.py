"""Test license matches and spans, the winnowing guarantee, and banded alignment against the full scoring matrix."""

import re

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.licenses import Template, scan_licenses, standard_templates
from shelfrank.llm.licenses.matching import align_in_band, winnow
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def collect_matches(frame, texts, templates=None):
    """Return a list of (license, coverage, matched substring) tuples for each text."""
    rows = (
        scan_licenses(frame(make_documents(texts), DOCUMENTS_SCHEMA), templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(m.license, m.coverage, row.text[m.start : m.end]) for m in row.matches]
        for row in rows
    ]


def compute_local_alignment_score(template, text, diagonals):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(template), len(text)):
        if column - row in diagonals:
            diagonal = scores[row, column] + (
                2 if template[row] == text[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
    return scores.max()


def test_banded_alignment_matches_reference_implementation():
    rng = np.random.default_rng(1)
    for _ in range(100):
        template = rng.integers(4, size=12)
        text = rng.integers(4, size=25)
        band_start = int(rng.integers(-12, 20))
        diagonals = range(band_start, band_start + int(rng.integers(1, 40)))
        alignment = align_in_band(template, text, diagonals)
        assert alignment.score == compute_local_alignment_score(
            template, text, diagonals
        )
        assert np.array_equal(template[alignment.in_template], text[alignment.in_text])


@pytest.mark.parametrize(("gram", "window"), [(2, 2), (3, 5)])
def test_winnowing_bounds_density_and_keeps_a_fingerprint_per_window(gram, window):
    terms = np.random.default_rng(2).integers(2**63, size=400)
    run_length = gram + window - 1
    _, fingerprints = winnow(terms, gram, window)
    assert len(fingerprints) < 2.3 * len(terms) / (window + 1)
    assert all(
        winnow(terms[start : start + run_length], gram, window)[1][0] in fingerprints
        for start in range(400 - run_length)
    )


def test_every_template_matches_itself_with_exact_span(frame):
    templates = standard_templates()
    matches = collect_matches(
        frame,
        [
            f"😀 É {prose(n, n)}\n{template.text}\n{prose(n)}"
            for n, template in enumerate(templates)
        ],
    )
    assert matches == [
        [(template.license, 1.0, template.text.rstrip(".\n"))] for template in templates
    ]


def test_edits_lower_coverage_and_other_versions_do_not_match(frame):
    mit_text = max(
        (
            template.text
            for template in standard_templates()
            if template.license == "MIT"
        ),
        key=len,
    )
    edited_text = re.sub(
        "(?m)^",
        "# ",
        mit_text.replace("Software", "Little Tool").replace("merge, publish, ", ""),
    ).upper()
    multi_license_text = (
        f"All rights reserved. {prose(1, 30_000)} Licensed under CC BY-NC 4.0."
    )
    near_misses = [
        "Licensed under the Apache License, Version 1.1",
        "Released under the sun",
        mit_text[:200],
        "all",
        "rights reserved",
    ]
    [(name, coverage, _)], multi_license_matches, *near_miss_matches = collect_matches(
        frame, [edited_text, multi_license_text, *near_misses]
    )
    assert name == "MIT" and 0.9 < coverage < 1
    assert [match[0] for match in multi_license_matches] == [
        "CC-BY-NC-4.0",
        "All-Rights-Reserved",
    ]
    assert not any(near_miss_matches)


def test_breaks_custom_template_ties_by_name_and_rejects_short_templates(frame):
    duplicate_templates = [
        Template(name, "for internal use only") for name in ("B", "A")
    ]
    assert collect_matches(frame, ["For internal use only!"], duplicate_templates) == [
        [("A", 1.0, "For internal use only")]
    ]
    with pytest.raises(ValueError, match="3 terms"):
        scan_licenses(frame([], DOCUMENTS_SCHEMA), [Template("A", "too short")])


def test_finds_no_licenses_in_edge_case_rows_or_empty_input(frame):
    scanned_df = scan_licenses(
        with_conflicting_columns(frame(make_edge_case_documents(), DOCUMENTS_SCHEMA))
    )
    assert_rows_equal(
        scanned_df.select("license", "coverage", "matches"),
        [(None, 0.0, [])] * len(make_edge_case_documents()),
    )
    assert_preserves_columns(scanned_df, replaced=["matches"])
    assert collect_matches(frame, [None]) == [[]] and collect_matches(frame, []) == []


def test_job_finds_license_notices_in_sample_documents(spark, sample_tables):
    notices = {
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "the Apache License, Version 2.0": "Apache-2.0",
    }
    docs = collect_rows(
        queries.read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, name)
        for doc_id, text in docs
        for notice, name in notices.items()
        if notice in text
    ]
    assert expected
    assert_rows_equal(
        queries.license_matches(spark, sample_tables).selectExpr(
            "doc_id", "explode(matches.license)"
        ),
        expected,
    )
