"""Match dates and calendar periods. Always uses UTC, regardless of the session time zone."""

from collections.abc import Collection, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deckwise.functions.expressions import with_column_evaluated_once

GRAINS = ("day", "week", "month")

# ISO-8601 date and time, an optional fraction down to microseconds, then Z or an offset.
ISO_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(?:[.][0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def parse_timestamp(date: str) -> Column:
    """Parse an ISO-8601 string into a timestamp, or null if it is invalid."""
    parsed_sql = f"coalesce(try_cast({date} AS TIMESTAMP), {_parse_large_offset_timestamp(date)})"
    return expr(rf"IF({date} RLIKE r'\A{ISO_TIMESTAMP_PATTERN}\z', {parsed_sql}, NULL)")


def _parse_large_offset_timestamp(date: str) -> str:
    """Return SQL to parse a timestamp whose offset exceeds the 18-hour limit of Spark's cast."""
    local_micros = (
        f"unix_micros(try_cast(left({date}, length({date}) - 6) || 'Z' AS TIMESTAMP))"
    )
    offset_minutes = (
        f"CAST(try_cast(right({date}, 6) AS INTERVAL HOUR TO MINUTE) AS BIGINT)"
    )
    has_large_offset = f"substr({date}, -5, 2) BETWEEN '18' AND '23'"
    return f"IF({has_large_offset}, timestamp_micros({local_micros} - 60000000 * {offset_minutes}), NULL)"


def from_utc_ntz(timestamp_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to a TIMESTAMP."""
    since_epoch = f"{timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(18, 6)))")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    since_epoch = f"INTERVAL '0.000001' SECOND * unix_micros({timestamp})"
    return expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}")


def period_start(timestamp: str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, week (from Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {', '.join(GRAINS)}")
    date_sql = (
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )
    return expr(date_sql if grain == "day" else f"trunc({date_sql}, '{grain}')")


def with_period_columns(games_df: DataFrame, *grains: str) -> DataFrame:
    """Add a column named after each grain with the period start of the game's ``date``.

    The columns are null if the date can't be parsed.
    """
    period_cols = {grain: period_start("_instant", grain) for grain in grains}
    return (
        with_column_evaluated_once(games_df, "_instant", parse_timestamp("date"))
        .withColumns(period_cols)
        .drop("_instant")
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> list[str | None]:
    """Collect the sorted distinct values of a date column, whose cardinality is bounded.

    Dates are returned as strings because a game's year may be outside Python's date range.
    """
    rows = (
        df.select(date_col)
        .distinct()
        .selectExpr(f"unix_date({date_col})", f"string({date_col})")
        .collect()
    )
    return [date_str for _, date_str in sorted(rows, key=lambda row: row[0] or 0)]


def is_in_days(date_col: str, days: Collection[str | None]) -> Column:
    """Build a null-aware predicate for a date being in ``days`` that supports scan pruning."""
    date_literals = ", ".join(f"DATE '{value}'" for value in days if value is not None)
    predicates = [f"{date_col} IN ({date_literals})" if date_literals else "false"]
    if None in days:
        predicates.append(f"{date_col} IS NULL")
    return expr(" OR ".join(predicates))


def split_at_largest_gaps(
    days: Iterable[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover distinct integers with at most ``max_ranges`` inclusive ``(first, last)`` ranges."""
    days = sorted(days)
    gap_indices = [i for i in range(1, len(days)) if days[i] - days[i - 1] > 1]
    largest_gap_indices = sorted(gap_indices, key=lambda i: days[i - 1] - days[i])[
        : max_ranges - 1
    ]
    boundaries = sorted({0, *largest_gap_indices, len(days)})
    return [(days[start], days[end - 1]) for start, end in pairwise(boundaries)]
