"""Shared test helpers for Spark sessions, test data and assertions."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType
from shelfrank.session import build_session
from shelfrank.sources import schemas

TOLERANCE = 1e-9


def create_local_session(checkpoint_dir: Path | str) -> SparkSession:
    """Create a local Spark session that stores intermediate tables in ``checkpoint_dir``."""
    spark_conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(checkpoint_dir),
    }
    return build_session("shelfrank-tests", spark_conf)


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset directory under ``TEST_DATA_DIR``."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return str(Path(root) / name)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from row tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(tables_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``tables_dir`` as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``sql``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(sql, tables_dir)
    schema_strings = [
        from_arrow_schema(table.schema).simpleString()
        for table in (actual_table, expected_table)
    ]
    assert schema_strings[0] == schema_strings[1], " instead of ".join(schema_strings)
    assert_rows_equal(actual_table, collect_rows(expected_table))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def collect_vectors(table: DataFrame | pa.Table, key: str) -> dict[object, np.ndarray]:
    """Map each ``key`` value to its ``features`` vector in double precision."""
    return {
        entity_id: np.array(values)
        for entity_id, values in collect_rows(table.select([key, "features"]))
    }


def rank_by_dot_product(
    vector: np.ndarray, items: dict[str, np.ndarray]
) -> list[tuple[str, float]]:
    """Return (item ID, score) pairs sorted by descending dot product, breaking ties by ID."""
    scores = np.cumsum(vector * np.array(list(items.values())), axis=1)[:, -1]
    return sorted(
        zip(items, scores.tolist()),
        key=lambda item_score: (-item_score[1], item_score[0]),
    )


def rmse(errors: Iterable[float]) -> float:
    """Return the root mean squared error."""
    return math.sqrt(np.mean(np.square(list(errors))))
