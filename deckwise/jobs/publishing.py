"""Jobs that rank decks and publish the result. Arguments are validated before any write."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deckwise.operators.ranking import (
    DEFAULT_LEADERBOARD_SIZE,
    DEFAULT_CRITERION,
    MIN_GAMES,
    get_score_expr,
    top_decks,
    top_decks_all_criteria,
)
from deckwise.operators.stats import (
    compute_deck_stats_all_grains,
    compute_deck_stats_by_period,
)
from deckwise.sources.deck_records import read_deck_stats
from deckwise.sources.games import read_games
from deckwise.sources.serving import (
    publish_table,
    read_published_table,
    write_leaderboard_text,
)

BOARD_GRAINS = ("week", "month", "all")

_PERIOD_COLUMNS = ("grain", "period_start")
_BOARD_KEY_COLUMNS = ("criterion", *_PERIOD_COLUMNS)


def publish_board(
    spark: SparkSession,
    source: str,
    table: str,
    criterion: str = DEFAULT_CRITERION,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    location: str | None = None,
) -> DataFrame:
    """Rank stored deck records, overwrite ``table`` with the leaderboard, and return it."""
    leaderboard_df = top_decks(read_deck_stats(spark, source), criterion, k, min_games)
    return publish_table(leaderboard_df, table, location)


def export_board(
    spark: SparkSession,
    source: str,
    output: str,
    criterion: str = DEFAULT_CRITERION,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
) -> None:
    """Rank stored deck records and write a single text file to ``output``, which must not exist."""
    leaderboard_df = top_decks(read_deck_stats(spark, source), criterion, k, min_games)
    write_leaderboard_text(leaderboard_df, output)


def publish_period_stats(
    spark: SparkSession, source: str, table: str, location: str | None = None
) -> DataFrame:
    """Publish weekly, monthly and all-time deck statistics, partitioned by grain and period."""
    return publish_stats_from_games(read_games(spark, source), table, location)


def publish_stats_from_games(
    games_df: DataFrame, table: str, location: str | None = None
) -> DataFrame:
    """Publish deck statistics for all grains from a DataFrame of games."""
    return publish_table(
        compute_deck_stats_all_grains(games_df),
        table,
        location,
        partition_by=_PERIOD_COLUMNS,
    )


def publish_period_boards(
    spark: SparkSession,
    source: str,
    table: str,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    location: str | None = None,
) -> DataFrame:
    """Publish weekly, monthly and all-time leaderboards for every criterion."""
    stats_df = compute_deck_stats_all_grains(read_games(spark, source))
    return publish_boards_from_stats(stats_df, table, k, min_games, location)


def publish_boards_from_stats(
    stats_df: DataFrame,
    table: str,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    location: str | None = None,
) -> DataFrame:
    """Publish leaderboards from statistics for all grains, with one partition per leaderboard."""
    leaderboards_df = top_decks_all_criteria(
        stats_df, k, min_games, per=_PERIOD_COLUMNS
    )
    return publish_table(
        leaderboards_df, table, location, _BOARD_KEY_COLUMNS, small_partitions=True
    )


def publish_monthly_boards(
    spark: SparkSession,
    source: str,
    table: str,
    criterion: str = DEFAULT_CRITERION,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    location: str | None = None,
) -> DataFrame:
    """Publish one leaderboard per month for a single criterion."""
    stats_df = compute_deck_stats_by_period(read_games(spark, source), "month")
    leaderboards_df = top_decks(stats_df, criterion, k, min_games, per=["period_start"])
    return publish_table(leaderboards_df, table, location)


def read_ranks(
    spark: SparkSession,
    table: str,
    first: int = 1,
    last: int | None = None,
    criterion: str | None = None,
    grain: str | None = None,
    period: datetime.date | None = None,
    location: str | None = None,
) -> DataFrame:
    """Read ranks ``first`` to ``last`` (all by default) from a published leaderboard table.

    ``criterion``, ``grain`` and ``period`` (its start date) filter the leaderboards, and only the
    matching ones are scanned. Leaderboards and ranks that don't exist return no rows.
    """
    leaderboards_df = _filter_boards(
        read_published_table(spark, table, location), criterion, grain, period
    )
    return _filter_rank_range(leaderboards_df, first, last).orderBy(
        *(c for c in _BOARD_KEY_COLUMNS if c in leaderboards_df.columns), "rank"
    )


def read_board(
    spark: SparkSession,
    table: str,
    criterion: str,
    grain: str,
    period: datetime.date | None = None,
    first: int = 1,
    last: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Read one period's leaderboard, or a page of it, with its total rows as ``board_size``."""
    leaderboard_df = _filter_boards(
        read_published_table(spark, table, location), criterion, grain, period
    )
    with_size_df = leaderboard_df.filter(
        col("period_start").eqNullSafe(period)
    ).selectExpr(
        *_BOARD_KEY_COLUMNS,
        "int(count(*) OVER ()) AS board_size",
        f"* EXCEPT ({', '.join(_BOARD_KEY_COLUMNS)})",
    )
    return _filter_rank_range(with_size_df, first, last).sortWithinPartitions("rank")


def _filter_boards(
    leaderboards_df: DataFrame,
    criterion: str | None,
    grain: str | None,
    period: datetime.date | None,
) -> DataFrame:
    if criterion is not None:
        get_score_expr(criterion)
    if grain not in (None, *BOARD_GRAINS):
        raise ValueError(
            f"unknown grain {grain!r}; choose one of {', '.join(BOARD_GRAINS)}"
        )
    for column, filter_value in zip(
        _BOARD_KEY_COLUMNS, (criterion, grain, period), strict=True
    ):
        if filter_value is not None:
            if column not in leaderboards_df.columns:
                raise ValueError(f"the boards of this table have no {column}")
            leaderboards_df = leaderboards_df.filter(col(column) == filter_value)
    return leaderboards_df


def _filter_rank_range(
    leaderboards_df: DataFrame, first: int, last: int | None
) -> DataFrame:
    rank = col("rank")
    return leaderboards_df.filter(
        rank >= first if last is None else rank.between(first, last)
    )
