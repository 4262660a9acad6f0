"""Scratch storage in the cluster's shared checkpoint directory.

Results that are reused, or that end an iteration, are materialized there as Parquet. They then
survive executor loss, downstream reads benefit from column pruning, and Spark has accurate size
statistics when choosing between a broadcast join and a shuffle join.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deckwise.sources.filesystem import read_parquet, resolve

_application_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark_context.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def get_application_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch_dirs:
        file_system, scratch_dir = resolve(
            spark, f"{get_checkpoint_dir(spark)}/deckwise-{uuid.uuid4().hex}"
        )
        file_system.mkdirs(scratch_dir)
        file_system.deleteOnExit(scratch_dir)
        _application_scratch_dirs[app_id] = file_system.makeQualified(
            scratch_dir
        ).toString()
    return _application_scratch_dirs[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path that is cleaned up with the enclosing scope or application."""
    return f"{_scoped_scratch_dir.get() or get_application_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that streaming queries don't accumulate it.

    DataFrames created inside the block must not be used after it exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        file_system, path = resolve(spark, scope_dir)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return read_parquet(spark, df.schema, path)


def iterate_materialized(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, times: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing each new state and then deleting the previous."""
    spark, previous_path = state.sparkSession, None
    for _ in range(times):
        next_state = step(state)
        path = new_scratch_path(spark, "state")
        next_state.write.parquet(path)
        if previous_path is not None:
            file_system, previous_dir = resolve(spark, previous_path)
            file_system.delete(previous_dir, True)
        state = read_parquet(spark, next_state.schema, path)
        previous_path = path
    return state
