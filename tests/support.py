"""Shared test helpers for running reference SQL and comparing tables."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import calibration, chunk_drift, comparison, frames


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that a few hundred rows exercise the code paths meant for billions."""
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, large_data_conf):
        patch.setattr(comparison, "MIN_SLICE_ROWS", 150)
        patch.setattr(comparison, "MAX_SLICE_ROWS", 150)
        patch.setattr(chunk_drift, "MAX_LANDMARKS", 60)
        patch.setattr(calibration, "MAX_INLINE_KNOTS", 4)
        patch.setattr(calibration, "KNOTS_PER_PAGE", 3)
        patch.setattr(frames, "BROADCAST_ROWS", 2)
        yield


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister shuffle outputs as if all executors were lost, forcing completed stages to be recomputed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def query_matrix(query: str, data_dir: str | Path) -> np.ndarray:
    """Return the result of a DuckDB query as a float matrix, with nulls converted to NaN."""
    return run_sql(query, data_dir).to_pandas().to_numpy(float)


def to_records(table: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def index_by_key(table: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Index rows by the given columns, asserting that the key is unique."""
    rows = to_records(table)
    by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_columns} is not unique"
    return by_key


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows and column order match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        matches = list(row) == list(expected_row) and all(
            _values_match(row[name], expected_row[name], tolerance)
            for name in expected_row
        )
        assert matches, f"got {row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    """Return a sort key that compares non-float values first and uses floats only to break ties."""
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        value
        for value in row.values()
        if isinstance(value, float) and not math.isnan(value)
    ]
