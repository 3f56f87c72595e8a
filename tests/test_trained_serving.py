"""Tests for the reports and recommendations of both models when trained with the service's settings."""

import numpy as np
import pytest
from shelfrank.queries import training
from shelfrank.queries.indexing import ID_INDEX_SQL
from shelfrank.queries.serving import USER_HISTORY_SQL
from shelfrank.queries.tables import SPLIT_RATINGS_SQL
from tests.support import (
    assert_matches_sql,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trained"))


@pytest.fixture(scope="module", autouse=True)
def lists(spark, learnable_tables, folder):
    return training.recommend(spark, learnable_tables, folder)


def test_recommend_writes_user_histories_and_rejected_requests(
    spark, learnable_tables, folder
):
    histories, rejected = (
        spark.read.parquet(f"{folder}/answers/{name}")
        for name in ("histories", "rejected")
    )
    assert_matches_sql(
        histories,
        f"SELECT * FROM ({USER_HISTORY_SQL}) WHERE rank <= 5",
        learnable_tables,
    )
    assert_matches_sql(
        rejected.select("request_id", "error"),
        "SELECT request_id, 'missing user_id' AS error FROM recommend_requests WHERE coalesce(user_id, '') = ''",
        learnable_tables,
    )
