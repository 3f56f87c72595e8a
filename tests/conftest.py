"""Shared fixtures: a Spark session, a DataFrame factory and four directories of input tables."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from tests.support import (
    to_arrow_table,
    get_test_data_dir,
    create_local_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that creates a DataFrame from tuples and a schema."""

    def create_df(rows: list, schema: str) -> DataFrame:
        return spark.createDataFrame(to_arrow_table(rows, schema), schema)

    return create_df


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Directory of tables with realistic amounts of dirty data and skew, and learnable ratings."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, ties, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def learnable_tables(spark, tmp_path_factory) -> str:
    """Directory of the edge-case tables with an added synthetic signal that models should learn."""
    return write_tables(
        tmp_path_factory.mktemp("learnable"), awkward.build_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
