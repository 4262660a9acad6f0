"""Compute the time ranges a batch covers, so that reads of the history can be pruned to them.

Times are epoch microseconds, which allows Parquet row group skipping.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deckwise.functions.dates import split_at_largest_gaps

_MICROS_PER_DAY = 86_400_000_000
_MAX_SPANS = 8


def to_micros(duration: datetime.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // datetime.timedelta(microseconds=1)


def floor_time_sql(time_col: str, step: int) -> str:
    """Return a SQL expression that rounds ``time_col`` down to a multiple of ``step``."""
    return f"({time_col} - pmod({time_col}, {step}))"


def compute_covering_spans(
    df: DataFrame, start_col: str, end_col: str, margin: int
) -> list[tuple[int, int]]:
    """Return a few spans that cover every row from ``start_col`` to ``end_col``, plus a margin.

    The distinct days, which are few enough to collect, are split at their largest gaps. An outlier
    from years ago therefore adds one day to the scan rather than all the years in between.
    """
    days_expr = f"explode(sequence({floor_time_sql(start_col, _MICROS_PER_DAY)}, {end_col}, {_MICROS_PER_DAY}))"
    days = [day for (day,) in df.selectExpr(days_expr).distinct().collect()]
    spans = split_at_largest_gaps(days, _MAX_SPANS)
    return [(start - margin, end + _MICROS_PER_DAY + margin) for start, end in spans]


def overlaps_any_span(
    start_col: str, end_col: str, spans: list[tuple[int, int]]
) -> Column:
    """Return a predicate for whether the range from ``start_col`` to ``end_col`` overlaps any span."""
    predicates = [
        f"{end_col} >= {start} AND {start_col} <= {end}" for start, end in spans
    ]
    return expr(" OR ".join(predicates) or "false")
