"""Leaderboard reports and their serving formats.

Published tables are stored in the session's warehouse directory, or at ``location`` if given.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deckwise.jobs import publishing
from deckwise.operators import ranking, trends
from deckwise.operators.stats import deck_stats
from deckwise.plans import common_sql as sql
from deckwise.scale.scratch import new_scratch_path
from deckwise.sources.dataset import read_past_deck_stats, stored_games, table_path
from deckwise.sources.serving import write_cells, to_cells

# Page requests from a front end: (criterion, grain, period, first rank, last rank).
SITE_REQUESTS = (
    ("ratio", "all"),
    ("strength", "week", date(2024, 12, 30), 1, 20),
    ("players", "month", date(2025, 1, 1), 21, 40),
    ("clanMax", "month", date(2024, 11, 1), 91, 120),
    ("games", "week", date(2023, 1, 2), 1, 20),
)

_PERIOD_BOARDS = "deckwise_period_boards"
_SCORES = {
    "ratio": "victories / games",
    "victories": "victories",
    "games": "games",
    "players": "players",
    "clanMax": "clan_max",
    "strength": "-strength",
}


def _all_leaderboards_sql(stats_sql: str, per: str = "") -> str:
    queries = (
        f"SELECT '{criterion}' AS criterion, * FROM {sql.leaderboard_sql('stats', score, per)}"
        for criterion, score in _SCORES.items()
    )
    return f"WITH stats AS {stats_sql} {' UNION ALL '.join(queries)}"


def publish_leaderboard(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the past season's 100 best win ratios as table ``deckwise_leaderboard``."""
    source_path = table_path(data_dir, "past_decks")
    return publishing.publish_board(
        spark, source_path, "deckwise_leaderboard", location=location
    )


PUBLISH_LEADERBOARD_SQL = (
    f"SELECT * FROM {sql.leaderboard_sql(sql.PAST_STATS, 'victories / games')}"
)


def export_leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the past season's top 100 decks by wins to a single file, and return its lines."""
    output_path = new_scratch_path(spark, "leaderboard-text")
    publishing.export_board(
        spark, table_path(data_dir, "past_decks"), output_path, "victories"
    )
    return spark.read.text(output_path).selectExpr(
        r"int(substring_index(value, '\t', 1)) AS rank", "value AS line"
    )


EXPORT_LEADERBOARD_TEXT_SQL = f"""
SELECT rank, rank || chr(9) || {sql.STATS_JSON} AS line
FROM {sql.leaderboard_sql(sql.PAST_STATS, "victories")}"""


def leaderboard_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the past season's ``clanMax`` leaderboard as cells for a wide-column store."""
    leaderboard = ranking.top_decks(read_past_deck_stats(spark, data_dir), "clanMax")
    return write_cells(
        to_cells(leaderboard, ranking.DEFAULT_LEADERBOARD_SIZE),
        new_scratch_path(spark, "cells"),
    )


LEADERBOARD_CELLS_SQL = f"""
SELECT printf('%03d', rank) AS row_key, 'deck' AS family,
       unnest(['id', 'victories', 'games', 'players', 'clanMax', 'strength']) AS qualifier,
       unnest([deck, victories::VARCHAR, games::VARCHAR, players::VARCHAR, clan_max::VARCHAR,
               {sql.format_double_sql("strength")}]) AS value
FROM {sql.leaderboard_sql(sql.PAST_STATS, "clan_max")}"""


def publish_period_leaderboards(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish all six leaderboards per week, month and all time as ``deckwise_period_boards``."""
    source_path = table_path(data_dir, "stored_games")
    return publishing.publish_period_boards(
        spark, source_path, _PERIOD_BOARDS, location=location
    )


PUBLISH_PERIOD_LEADERBOARDS_SQL = _all_leaderboards_sql(
    sql.PERIOD_STATS, per="grain, period_start"
)


def leaderboard_lookup(
    spark: SparkSession,
    data_dir: str,
    first: int = 11,
    last: int = 30,
    location: str | None = None,
) -> DataFrame:
    """Publish each month's most played decks, then read back ranks ``first`` to ``last``."""
    source_path = table_path(data_dir, "stored_games")
    table_name = "deckwise_monthly_boards"
    publishing.publish_monthly_boards(
        spark, source_path, table_name, "games", location=location
    )
    return publishing.read_ranks(spark, table_name, first, last)


LEADERBOARD_LOOKUP_SQL = f"""
SELECT * EXCLUDE (grain) FROM {sql.leaderboard_sql(sql.PERIOD_STATS, "games", per="grain, period_start")}
WHERE grain = 'month' AND rank BETWEEN 11 AND 30"""


def serve_board_pages(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple] = SITE_REQUESTS,
    location: str | None = None,
) -> DataFrame:
    """Publish all period leaderboards and return the requested pages, tagged by request number."""
    publish_period_leaderboards(spark, data_dir, location)
    pages = (
        publishing.read_board(spark, _PERIOD_BOARDS, *request) for request in requests
    )
    numbered_pages = (
        page.selectExpr(f"{n} AS request", "*") for n, page in enumerate(pages, 1)
    )
    return reduce(DataFrame.union, numbered_pages)


SERVE_BOARD_PAGES_SQL = f"""
WITH boards AS (
    SELECT criterion, grain, period_start,
           (count(*) OVER (PARTITION BY criterion, grain, period_start))::INT AS board_size,
           * EXCLUDE (criterion, grain, period_start)
    FROM ({PUBLISH_PERIOD_LEADERBOARDS_SQL})),
requests(request, criterion, grain, period, low, high) AS (
    VALUES (1, 'ratio', 'all', NULL, 1, 100), (2, 'strength', 'week', DATE '2024-12-30', 1, 20),
           (3, 'players', 'month', DATE '2025-01-01', 21, 40),
           (4, 'clanMax', 'month', DATE '2024-11-01', 91, 120),
           (5, 'games', 'week', DATE '2023-01-02', 1, 20))
SELECT request, boards.* FROM requests JOIN boards USING (criterion, grain)
WHERE period IS NOT DISTINCT FROM period_start AND rank BETWEEN low AND high"""


def top_decks_all_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past season's top 100 decks for each of the six criteria."""
    return ranking.top_decks_all_criteria(read_past_deck_stats(spark, data_dir))


TOP_DECKS_ALL_CRITERIA_SQL = _all_leaderboards_sql(sql.PAST_STATS)


def top_decks_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 2,500 decks by player count from stored games (minimum three games)."""
    return ranking.top_decks(
        deck_stats(stored_games(spark, data_dir)), "players", 2500, 3
    )


TOP_DECKS_CUSTOM_SQL = f"""
SELECT * FROM {sql.leaderboard_sql(sql.DECK_STATS, "players", k=2500, min_games=3)}"""


def rank_all_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every eligible deck of the past season by each of the six criteria."""
    return ranking.rank_every_deck(read_past_deck_stats(spark, data_dir))


RANK_ALL_DECKS_SQL = f"""
SELECT deck,
       row_number() OVER (ORDER BY victories / games DESC, deck DESC) AS ratio_rank,
       row_number() OVER (ORDER BY victories DESC, deck DESC) AS victories_rank,
       row_number() OVER (ORDER BY games DESC, deck DESC) AS games_rank,
       row_number() OVER (ORDER BY players DESC, deck DESC) AS players_rank,
       row_number() OVER (ORDER BY clan_max DESC, deck DESC) AS clan_rank,
       row_number() OVER (ORDER BY strength, deck DESC) AS strength_rank
FROM {sql.PAST_STATS} WHERE games >= 10"""


def top_decks_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past season's top 100 decks by the 95% Wilson lower bound of their win ratio."""
    return ranking.top_decks_by_confidence(read_past_deck_stats(spark, data_dir))


TOP_DECKS_BY_CONFIDENCE_SQL = f"""
WITH bounds AS (
    SELECT deck, victories, games,
           CASE WHEN victories = 0 THEN 0
                ELSE (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                     / (1 + z * z / n) END AS lower_bound
    FROM (SELECT *, games AS n, victories / games AS p, 1.96::DOUBLE AS z FROM past_decks))
SELECT * FROM {sql.leaderboard_sql("bounds", "lower_bound")}"""


def top_decks_by_clan_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 decks by win ratio in each bucket of 1,000 clan trophies."""
    return ranking.top_decks_by_clan_tier(stored_games(spark, data_dir))


TOP_DECKS_BY_CLAN_TIER_SQL = f"""
WITH tiers AS (
    SELECT floor(clan / 1000)::INT AS tier, deck, {sql.WIN_COUNT_AGGS}, count(DISTINCT player) AS players
    FROM {sql.SIDES} GROUP BY ALL)
SELECT * FROM {sql.leaderboard_sql("tiers", "victories / games", per="tier")}"""


def leaderboard_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week leaderboard rank changes, including decks that entered or left."""
    return trends.compute_leaderboard_movers(stored_games(spark, data_dir))


LEADERBOARD_MOVERS_SQL = f"""
WITH weekly AS (SELECT week, deck, {sql.WIN_COUNT_AGGS} FROM {sql.DATED_SIDES} GROUP BY ALL),
boards AS {sql.leaderboard_sql("weekly", "victories / games", per="week")}
SELECT week, deck, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM boards
FULL JOIN (SELECT week + 7 AS week, deck, rank AS previous_rank FROM boards) USING (week, deck)
WHERE week IN (SELECT week FROM weekly)"""
