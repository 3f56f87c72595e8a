"""Tests for reading and writing semicolon-delimited CSV exports. The malformed lines are synthetic."""

import os

import pytest

from shelfrank.operators.auditing import validate_lines
from shelfrank.plans.deliveries import audit_deliveries
from shelfrank.sources import schemas
from tests import awkward
from tests.support import assert_rows_equal, settings


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_rejected_lines_are_quarantined_unchanged(spark, frame, tmp_path):
    raw_lines = ["User-ID;ISBN;Rating", "1;a;5;surplus", '"1";"a;b";"ten"', " ;;3"]
    lines = frame(
        [
            ("f", line_no, "ratings", awkward.START, text)
            for line_no, text in enumerate(raw_lines, 1)
        ],
        schemas.CSV_LINES,
    )
    flags = validate_lines(lines).select(
        "line_no", "wrong_width", "bad_number", "rejected"
    )
    assert_rows_equal(
        flags,
        [(2, True, False, False), (3, False, True, True), (4, False, False, True)],
    )
    assert_rows_equal(
        audit_deliveries(lines, str(tmp_path)), [("f", "ratings", 3, 1, 1, 2)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        [("f", line_no, "ratings", raw_lines[line_no - 1]) for line_no in (3, 4)],
    )
