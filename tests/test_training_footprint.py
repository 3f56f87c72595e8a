"""Tests for disk and memory usage during factor model training."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from shelfrank.sources.scratch import SHUFFLE_CLEANUP_SETTING, releasing_shuffles


@pytest.fixture
def ratings(spark):
    return spark.range(20_000).selectExpr(
        "string(id % 1999) user_id", "string(id % 2003) isbn", "id % 11 rating"
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
