"""Compare Spark and DuckDB results, ignoring row order and allowing a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive execution plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its stages read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def measure_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records of its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def measure_bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes of its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def measure_max_task_bytes_read(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of bytes any single task read from files."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_bytes = 0
    for stage in _run_and_get_stages(spark, action):
        if stage.inputBytes() > max_bytes:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for task in map(tasks.apply, range(tasks.size())):
                max_bytes = max(
                    max_bytes, task.taskMetrics().get().inputMetrics().bytesRead()
                )
    return max_bytes


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    actual = collect_rows(df)
    expected = _sort_rows(expected_rows)
    for row, expected_row in zip(actual, expected):
        assert _values_match(
            row, expected_row
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"got columns {df.columns}, expected {columns}"
    assert_rows(df, rows)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    normalized = (
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in rows
    )
    return sorted(normalized, key=_sort_key)


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by non-float values, then rounded floats, so floating-point noise does not affect the order."""
    exact_values = [None if isinstance(cell, float) else cell for cell in row]
    return repr(exact_values), repr(
        [f"{cell:.6g}" for cell in row if isinstance(cell, float)]
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return (
            math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(ours)
            and math.isnan(theirs)
        )
    return ours == theirs
