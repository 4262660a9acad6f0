"""Hot key detection, skew-tolerant joins and repartitioning of small inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from deckwise.scale.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.deckwise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

_SKEW_CHECK_MIN_BYTES = 256 << 20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may process; larger groups are split.

    This setting only affects the execution strategy, never the result.
    """
    max_rows = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))
    if max_rows < 1:
        raise ValueError(f"{MAX_GROUP_ROWS_KEY} must be at least 1, not {max_rows}")
    return max_rows


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and hot-key DataFrames. The second is ``None`` if no key is hot.

    Keys are counted by hash, so a collision at worst causes a small group to be treated as hot.
    For small inputs, such as a micro-batch, a much cheaper total row count is checked first.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    if estimate_size_bytes(df) < _SKEW_CHECK_MIN_BYTES and df.count() <= max_rows:
        return df, None
    hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
    hot_keys_df = materialize(
        hashed_df.groupBy("_key_hash").count().filter(f"count > {max_rows}")
    )
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = with_join_hint(hot_keys_df)
    return (
        hashed_df.join(hot_keys_df, "_key_hash", "left_anti").drop("_key_hash"),
        hashed_df.join(hot_keys_df, "_key_hash", "left_semi").drop("_key_hash"),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, else a sort-merge join.

    The choice uses the actual file size. Without a hint, Spark may broadcast the *other* side based
    on an estimate that ignores ``explode``. In a sort-merge join, AQE splits skewed partitions.
    """
    threshold = (
        materialized_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return materialized_df.hint(
        "broadcast" if estimate_size_bytes(materialized_df) <= threshold else "merge"
    )


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a computed lookup table with few rows per join key.

    The lookup table is materialized first, both to measure its size and because AQE can't split a
    skewed partition when the other side comes directly from an aggregation on the join key.
    """
    return skewed_df.join(with_join_hint(materialize(lookup_df)), on, how)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows with distinct keys across all tasks before a fan-out step.

    AQE sizes partitions by input size and would run a large fan-out in only a few tasks. Using a
    hash of the keys stops Spark from eliminating this shuffle after an aggregation on those keys.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), xxhash64(*keys))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits to use all cores. Large scans are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, "seq")
