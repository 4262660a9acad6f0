"""Skew-tolerant window functions that don't require all rows of a key to fit in one task.

Non-skewed keys use a regular window. Hot keys are range-partitioned into consecutive blocks. Each
block is processed independently, then adjusted with a carry-over value computed from one-row
summaries of the other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, max_by, min_by

from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, split_hot_keys, get_target_parallelism


@dataclass(frozen=True)
class KeyWindow:
    """Window functions over the ordered rows of each key. Keys and values must not be null."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    @property
    def window(self) -> WindowSpec:
        """The window spec that partitions and orders the rows."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the previous row's value, or null for the first row of a key."""
        return df.withColumn(output_col, lag(value).over(self.window))

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the next row's value, or null for the last row of a key."""
        return df.withColumn(output_col, lead(value).over(self.window))

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add a column with the running sum of ``value``, including the current row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, F.sum(value).over(running_window))


class _BlockWindow(KeyWindow):
    """A ``KeyWindow`` for hot keys whose rows have been split into numbered blocks."""

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy("_row")

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        carry_df = self._carried(df, max_by(value, "_row"), lag("_summary"))
        partial_df = super().with_previous(self._by_block(df), output_col, value)
        return self._corrected(partial_df, carry_df, output_col, coalesce)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        carry_df = self._carried(df, min_by(value, "_row"), lead("_summary"))
        partial_df = super().with_next(self._by_block(df), output_col, value)
        return self._corrected(partial_df, carry_df, output_col, coalesce)

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        cumulative_df = self._carried(df, F.sum(value), F.sum("_summary"))
        carry_df = cumulative_df.withColumn("_carried", expr("_carried - _summary"))
        partial_df = super().with_running_sum(self._by_block(df), output_col, value)
        return self._corrected(partial_df, carry_df, output_col, add)

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Repartition by block so AQE doesn't coalesce blocks of highly compressible duplicates."""
        return df.repartition(
            get_target_parallelism(df.sparkSession), *self.keys, "_block"
        )

    def _carried(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Aggregate each block and compute its carry-over value from the key's block summaries."""
        summary_window = Window.partitionBy(*self.keys).orderBy("_block")
        summary_df = df.groupBy(*self.keys, "_block").agg(
            summary_expr.alias("_summary")
        )
        return materialize(
            summary_df.withColumn("_carried", carry_expr.over(summary_window))
        )

    def _corrected(
        self,
        df: DataFrame,
        carry_df: DataFrame,
        output_col: str,
        combine: Callable[..., Column],
    ) -> DataFrame:
        return (
            df.join(with_join_hint(carry_df), [*self.keys, "_block"], "left")
            .withColumn(output_col, combine(col(output_col), col("_carried")))
            .drop("_summary", "_carried")
        )


def apply_ordered_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[DataFrame, KeyWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to non-skewed and hot keys, with the matching ``KeyWindow``.

    ``order_by`` must define a total order within each key, with no ties.
    """
    non_skewed_df, hot_df = split_hot_keys(df, keys)
    result = transform(non_skewed_df, KeyWindow(keys, order_by))
    if hot_df is None:
        return result
    # Use several blocks per task to balance the downstream shuffles by block.
    block_count = 4 * get_target_parallelism(df.sparkSession)
    # Range boundaries are non-deterministic, so materialize the blocks before using them.
    blocks_df = materialize(
        hot_df.repartitionByRange(block_count, *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _row",
        )
    )
    return result.unionByName(
        transform(blocks_df, _BlockWindow(keys, order_by)).drop("_block", "_row")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key, handling hot keys of any size."""
    return apply_ordered_by_key(
        df,
        keys,
        order_by,
        lambda subset_df, window: window.with_running_sum(
            subset_df, output_col, lit(1)
        ),
    )
