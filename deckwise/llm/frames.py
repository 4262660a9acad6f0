"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckwise.llm.arrays import lengths_to_offsets
from deckwise.scale.scratch import new_scratch_path, scratch_scope
from deckwise.scale.skew import estimate_size_bytes, get_target_parallelism
from deckwise.scale.workers import ship_package
from deckwise.sources.filesystem import read_parquet

SLICE_BYTES = 1 << 20
BROADCAST_BYTES = 8 << 20
_SPLIT_BYTES = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set a small Arrow batch size if none is configured.

    Spark's default of 64 MB per batch, buffered in both the JVM and Python, uses hundreds of
    megabytes outside the executor heap.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4000000")


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def doc_key(docs: DataFrame) -> Column:
    """Build a join key from document ID and text hash, which tolerates null or duplicate IDs."""
    text_hash = xxhash64(docs["text"].cast("string"))
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back to truncate lineage."""
    return _write(frame, new_scratch_path(frame.sparkSession, "table"))


def materialize_append(
    frame: DataFrame, paths: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Write a new table part and append its path to ``paths``. Return the part and the full table.

    Unlike a union, the full table is read in a single scan regardless of the number of parts.
    """
    spark = frame.sparkSession
    paths.append(new_scratch_path(spark, "table"))
    return _write(frame, paths[-1]), read_parquet(spark, frame.schema, *paths)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(build(), path)


def _write(frame: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back, deleting shuffle files right after the write. Spark would
    keep them until garbage collection, so a multi-step job would need disk space for every step.
    """
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return read_parquet(spark, frame.schema, path)


def with_join_hint(frame: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table of IDs and hashes: broadcast if small, else merge.

    Distinct keys compress poorly, so the file size bounds the in-memory size. This allows a higher
    broadcast threshold than Spark's, which often avoids shuffling the text side of the join.
    """
    return frame.hint(
        "broadcast" if estimate_size_bytes(frame) <= BROADCAST_BYTES else "merge"
    )


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep documents whose ``doc_key`` is (``"semi"``) or isn't (``"anti"``) in ``keys``."""
    distinct_keys = with_join_hint(materialize(keys.select("doc_key").distinct()))
    return docs.join(distinct_keys, doc_key(docs) == distinct_keys["doc_key"], how)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition an input that is too small to provide one file split per core."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores)
        if estimate_size_bytes(frame) < cores * _SPLIT_BYTES
        else frame
    )


def slice_by_text_bytes(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most ``max_bytes`` of text, or a single oversized row."""
    offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
    start = 0
    while start < len(batch):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield batch.slice(start, stop - start)
        start = stop


def map_text_batches(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map size-bounded batches with a ``text`` column to the columns that ``func`` returns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Share one allocator between Arrow and NumPy so each can reuse memory the other frees.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for batch_slice in slice_by_text_bytes(batch, slice_bytes):
                yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    configure_workers(frame.sparkSession)
    return (
        repartition_if_small(frame)
        .withColumn("text", sanitize_text())
        .mapInArrow(map_partition, schema)
    )


def map_texts(
    frame: DataFrame, func: Callable[[pa.Array], Sequence], fields: str
) -> DataFrame:
    """Replace the ``text`` column with the ``fields`` that ``func`` computes from it."""
    passthrough_schema = frame.drop("text").schema
    passthrough_cols = passthrough_schema.names
    return map_text_batches(
        frame,
        lambda batch: [*batch.select(passthrough_cols).columns, *func(batch["text"])],
        StructType(passthrough_schema.fields + StructType.fromDDL(fields).fields),
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, spread across all tasks. The caller must bound group sizes."""
    return _repartition_and_group(frame, keys).applyInArrow(
        lambda group: func(group), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by key. Either side may be empty."""
    cogrouped = _repartition_and_group(left, keys).cogroup(
        _repartition_and_group(right, keys)
    )
    return cogrouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def _repartition_and_group(frame: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition explicitly, as AQE would coalesce small but expensive groups into a few tasks."""
    configure_workers(frame.sparkSession)
    return frame.repartition(get_target_parallelism(frame.sparkSession), *keys).groupBy(
        *keys
    )
