"""Top-K selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from deckwise.scale.skew import get_target_parallelism


def require_positive(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group with a ``rank`` column.

    Each task computes a partial top-K first, so no task receives an entire group. Spark does this
    automatically up to ``windowGroupLimitThreshold``; for larger ``k``, the groups are salted.
    """
    require_positive(k)
    spark = df.sparkSession
    if not per:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.selectExpr(
            "*", f"pmod(xxhash64(*), {get_target_parallelism(spark)}) AS _salt"
        )
        df = _rank_and_limit(salted_df, order_by, k, [*per, "_salt"]).drop("_salt")
    return _rank_and_limit(df, order_by, k, per)


def _rank_and_limit(
    df: DataFrame, order_by: Sequence[Column], k: int, per: Sequence[str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")
