"""Test helpers for comparing results and inspecting query plans and stage metrics."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples, converting timestamps to naive UTC."""

    def normalize_value(value: object) -> object:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return _sort_rows(
        [
            tuple(map(normalize_value, row))
            for row in df.selectExpr(*columns or ["*"]).collect()
        ]
    )


def _sort_rows(records: list[tuple]) -> list[tuple]:
    return sorted(
        records,
        key=lambda row: [
            (cell is not None, cell) for cell in row if type(cell) is not float
        ],
    )


def assert_same_rows(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result. Only doubles are compared with a tolerance."""
    relation = connection.sql(sql)
    types = [str(sql_type).lower() for sql_type in relation.types]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(t, t)) for name, t in zip(relation.columns, types)
    ], f"{df.dtypes} against {relation.columns} of {types}"
    actual = rows(df)
    expected = _sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_read_and_shuffled_rows(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run ``job`` and return its input and shuffle write record counts, summed over all stages."""
    stages = collect_stage_metrics(spark, job)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run ``job`` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, Spark evicts skipped stages first, regardless of age. They processed no rows, so ignore them.
    return list(
        map(
            sc._jsc.sc().statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )
