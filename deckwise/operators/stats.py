"""Aggregate game sides into five statistics, grouped by deck or by any other key.

``games``
    number of sides; a mirror match counts twice
``victories``
    number of winning sides
``players``
    exact count of distinct players
``clan_max``
    highest clan trophies among the winners, at least 0
``strength``
    own minus opposing strength, summed over wins and divided by *games*

Aggregation runs in two stages. Partial aggregates per group and player spread a popular deck across
all tasks to avoid skew, and the final aggregation shuffles only one row per task and group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckwise.functions.dates import with_period_columns
from deckwise.functions.expressions import exprs
from deckwise.operators.sides import explode_sides, explode_sides_by_period
from deckwise.schemas import STATISTICS

WIN_COUNT_AGGS = ("count_if(won) AS victories", "count(won) AS games")
WIN_COUNT_MERGE_AGGS = ("sum(victories) AS victories", "sum(games) AS games")
PARTIAL_STATS_AGGS = (
    *WIN_COUNT_AGGS,
    "max(IF(won AND clan > 0, clan, 0)) AS clan_max",
    "sum(IF(won, gap, 0)) AS winning_gap",
)
FINAL_STATS_AGGS = {
    "victories": "sum(victories)",
    "games": "sum(games)",
    "clan_max": "max(clan_max)",
    "strength": "sum(winning_gap) / sum(games)",
}


def compute_partial_stats(game_sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial aggregates per group and player."""
    return game_sides.groupBy(*keys, "player").agg(*exprs(*PARTIAL_STATS_AGGS))


def merge_partial_stats(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by ``keys``."""
    return partial_stats.groupBy(*keys).agg(
        *exprs(
            *WIN_COUNT_MERGE_AGGS,
            "max(clan_max) AS clan_max",
            "sum(winning_gap) AS winning_gap",
        )
    )


def finalize_stats(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five statistics per group. The input must have one row per group and player."""
    final_aggs = FINAL_STATS_AGGS | {"players": "count(*)"}
    return partial_stats.groupBy(*keys).agg(
        *exprs(*(f"{final_aggs[name]} AS {name}" for name in STATISTICS))
    )


def compute_stats(game_sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five statistics for sides grouped by ``keys``."""
    return finalize_stats(compute_partial_stats(game_sides, keys), keys)


def compute_win_counts(game_sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute only ``victories`` and ``games`` per group, which needs a single shuffle."""
    return game_sides.groupBy(*keys).agg(*exprs(*WIN_COUNT_AGGS))


def merge_win_counts(win_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``victories`` and ``games`` by ``keys``."""
    return win_counts.groupBy(*keys).agg(*exprs(*WIN_COUNT_MERGE_AGGS))


def deck_stats(games: DataFrame) -> DataFrame:
    """Compute statistics per deck. The same cards in a different order count as a different deck."""
    return compute_stats(explode_sides(games), ["deck"])


def compute_deck_stats_by_period(games: DataFrame, grain: str) -> DataFrame:
    """Compute statistics per deck and ``period_start``, excluding games with unparseable dates."""
    stats = compute_stats(explode_sides_by_period(games, grain), [grain, "deck"])
    return stats.withColumnRenamed(grain, "period_start")


def expand_time_grains(df: DataFrame) -> DataFrame:
    """Emit each row once per grain: ``week``, ``month`` and ``all`` (only ``all`` if undated).

    A rollup doesn't work here because weeks can span month boundaries.
    """
    return df.selectExpr(
        "*",
        "stack(3, 'week', week, 'month', month, 'all', NULL) AS (grain, period_start)",
    ).filter("grain = 'all' OR period_start IS NOT NULL")


def compute_deck_stats_all_grains(games: DataFrame) -> DataFrame:
    """Compute weekly, monthly and all-time statistics per deck in a single scan."""
    game_sides = expand_time_grains(
        explode_sides(with_period_columns(games, "week", "month"))
    )
    return compute_stats(game_sides, ["grain", "period_start", "deck"])


def strength_per_win(games: DataFrame) -> DataFrame:
    """Average each deck's winning strength gap over all its games and over its wins only."""
    return (
        explode_sides(games)
        .groupBy("deck")
        .agg(
            *exprs(
                *WIN_COUNT_AGGS,
                "sum(IF(won, gap, 0)) / count(*) AS strength",
                "try_divide(sum(IF(won, gap, 0)), count_if(won)) AS strength_per_win",
            )
        )
    )


def get_distinct_deck_players(games: DataFrame) -> DataFrame:
    """Return the distinct (``deck``, ``player``) pairs."""
    return explode_sides(games).select("deck", "player").distinct()


def collect_deck_player_sets(games: DataFrame) -> DataFrame:
    """Return one row per deck with its sorted ``player_ids`` and player count.

    Pairs are deduplicated across all tasks first, so the final aggregation only processes the IDs
    it outputs. If a deck has too many players for one row, use :func:`get_distinct_deck_players`.
    """
    player_set_aggs = exprs(
        "sort_array(collect_list(player)) AS player_ids", "count(*) AS players"
    )
    return get_distinct_deck_players(games).groupBy("deck").agg(*player_set_aggs)
