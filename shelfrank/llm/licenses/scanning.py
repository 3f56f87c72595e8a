"""Licence scanning using an inverted index of template fingerprints.

Each fingerprint shared by a text and a template implies a start offset for that template, called its diagonal. Where
enough fingerprints have similar diagonals, the text and template are aligned in a band around them. The index is small
and is shipped with the tasks, so documents are read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.llm.batches import Ragged, map_texts, concat_ranges
from shelfrank.llm.columns import pack_row, unpack_row
from shelfrank.llm.licenses.matching import Alignment, align_in_band, winnow
from shelfrank.llm.licenses.templates import Template, standard_templates
from shelfrank.llm.terms import tokenize

# Limits the size of the index shipped to every task. The full SPDX licence list has about half as many terms.
MAX_TEMPLATE_TERMS = 2_000_000

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class LicenseSettings:
    """Winnowing keeps one n-gram per ``window``, and an alignment may drift ``band`` terms from its fingerprints.

    A text region is a candidate if it has at least ``min_fingerprint_share`` of a template's fingerprints, and a
    match if at least ``min_coverage`` of the template's terms align with identical terms.
    """

    gram: int = 2
    window: int = 2
    band: int = 8
    min_fingerprint_share: float = 0.25
    min_coverage: float = 0.6


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    start: int
    end: int


def _suppress_overlapping_matches(matches: list[_Match], length: int) -> list[dict]:
    """Return matches from best to worst, dropping any that overlap an already selected match."""
    is_covered, selected = np.zeros(length, bool), []
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.license, match.start),
    ):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match._asdict())
    return selected


class _TemplateIndex:
    """Inverted index from each fingerprint to its (template, position) postings."""

    def __init__(
        self, templates: Sequence[Template], settings: LicenseSettings
    ) -> None:
        self._settings, (self._licenses, texts, key_terms) = settings, zip(*templates)
        self._terms, self._key_terms = (
            tokenize(pa.array(column)).hashes for column in (texts, key_terms)
        )
        if self._terms.sizes.min() < (min_terms := settings.gram + settings.window - 1):
            raise ValueError(
                f"a template needs {min_terms} terms to be found for certain"
            )
        if len(self._terms.values) > MAX_TEMPLATE_TERMS:
            raise ValueError(
                f"the templates have over {MAX_TEMPLATE_TERMS} terms: scan for them in portions"
            )
        fingerprints = [
            winnow(self._terms[i], settings.gram, settings.window)
            for i in range(len(templates))
        ]
        self._print_counts = np.array([len(positions) for positions, _ in fingerprints])
        positions, hashes = map(np.concatenate, zip(*fingerprints))
        order = np.argsort(hashes)
        template_ids = np.repeat(np.arange(len(fingerprints)), self._print_counts)
        unique_hashes, starts = np.unique(hashes[order], return_index=True)
        self._hashes = pd.Index(unique_hashes)
        self._postings = Ragged(
            np.column_stack([template_ids, positions])[order],
            np.append(starts, len(order)),
        )

    def _candidates(self, terms: Ragged) -> Iterator[tuple[int, int, range]]:
        """Yield the text index, template index and diagonals of each region with enough matching fingerprints.

        Hits are counted in bins two bands wide that overlap by one band, so diagonals within a band share a bin.
        """
        settings = self._settings
        positions, hashes = winnow(terms.values, settings.gram, settings.window)
        hash_ids = self._hashes.get_indexer(hashes)
        positions = positions[hash_ids >= 0]
        hash_ids = hash_ids[hash_ids >= 0]
        counts = self._postings.sizes[hash_ids]
        template_ids, template_pos = self._postings.values[
            concat_ranges(self._postings.offsets[hash_ids], counts)
        ].T
        text_ids = np.repeat(
            np.searchsorted(terms.offsets, positions, side="right") - 1, counts
        )
        bins = (
            np.repeat(positions, counts) - terms.offsets[text_ids] - template_pos
        ) // settings.band
        hits = {
            "owner": np.tile(text_ids, 2),
            "template": np.tile(template_ids, 2),
            "strip": np.r_[bins, bins - 1],
        }
        histogram = (
            pa.table(hits)
            .group_by(list(hits), use_threads=False)
            .aggregate([([], "count_all")])
        )
        text_ids, template_ids, bins, hit_counts = (
            histogram[name].to_numpy() for name in (*hits, "count_all")
        )
        is_candidate = (
            hit_counts
            >= settings.min_fingerprint_share * self._print_counts[template_ids]
        )
        for text_id, template_id, bin_id in zip(
            text_ids[is_candidate], template_ids[is_candidate], bins[is_candidate]
        ):
            yield text_id, template_id, range(
                (bin_id - 1) * settings.band, (bin_id + 3) * settings.band
            )

    def _align(
        self, template_id: int, text: np.ndarray, diagonals: range
    ) -> Alignment | None:
        """Return the alignment if it meets ``min_coverage`` and includes all key terms, otherwise ``None``."""
        template_terms = self._terms[template_id]
        key_terms = set(self._key_terms[template_id].tolist())
        if not key_terms.issubset(
            text[
                max(0, diagonals.start) : diagonals.stop + len(template_terms)
            ].tolist()
        ):
            return None
        alignment = align_in_band(template_terms, text, diagonals)
        is_covered = len(alignment.in_template) >= self._settings.min_coverage * len(
            template_terms
        )
        return (
            alignment
            if is_covered
            and key_terms.issubset(template_terms[alignment.in_template].tolist())
            else None
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the non-overlapping licence matches for each text."""
        terms = tokenize(texts)
        matches = [[] for _ in range(len(texts))]
        for text_id, template_id, diagonals in self._candidates(terms.hashes):
            if alignment := self._align(template_id, terms.hashes[text_id], diagonals):
                first, last = (
                    terms.hashes.offsets[text_id] + alignment.in_text[i]
                    for i in (0, -1)
                )
                coverage = len(alignment.in_text) / len(self._terms[template_id])
                span = (terms.starts[first], terms.ends[last])
                matches[text_id].append(
                    _Match(
                        alignment.score, coverage, self._licenses[template_id], *span
                    )
                )
        return pa.array(
            [
                hits and _suppress_overlapping_matches(hits, max(m.end for m in hits))
                for hits in matches
            ],
            _MATCHES_TYPE,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Add the ``matches`` for each ``text``, best first, and the ``license`` and ``coverage`` of the best match.

    Each match has a ``license``, a template ``coverage`` from 0 to 1, and zero-based character offsets ``start`` and
    ``end`` (exclusive). Case, punctuation and line breaks are ignored. Overlaps are resolved by highest alignment
    score, then highest coverage, then licence name. A text with no match, including a null or empty one, gets an
    empty list, a null licence and coverage 0. Duplicate rows get the same result. Output columns overwrite input
    columns of the same name; empty input gives empty output.
    """
    index = _TemplateIndex(templates or standard_templates(), settings)
    matches = map_texts(
        index.scan, "text", from_arrow_type(_MATCHES_TYPE).simpleString()
    ).alias("matches")
    best_match = F.get("matches", 0)
    coverage = F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage")
    return unpack_row(
        docs.select(pack_row(), matches),
        best_match["license"].alias("license"),
        coverage,
        "matches",
    )
