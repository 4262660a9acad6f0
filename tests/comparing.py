"""Helpers for comparing Spark results with expected rows or DuckDB output."""

import contextlib
import datetime
import io
import math
import os
import uuid
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "match_log",
    "stored_games",
    "league_games",
    "game_text",
    "past_decks",
    "card_catalog",
)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = df.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return _sort_rows(zip(*columns, strict=True))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def query_duckdb(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in (table for table in TABLES if table in query):
            path = f"{data_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, expected = query_duckdb(data_dir, query)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def get_explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written by its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first. They wrote nothing, so ignore them.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_ids
    )


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        doubles_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in doubles_last]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
