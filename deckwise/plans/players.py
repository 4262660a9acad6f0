"""Player-level reports."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.operators import ownership, players, ratings
from deckwise.plans import common_sql as sql
from deckwise.sources.dataset import stored_games


def _streaks_sql(column: str) -> str:
    return f"""(
SELECT *, row_number() OVER (PARTITION BY player ORDER BY instant, seq) AS step,
       row_number() OVER (PARTITION BY player ORDER BY instant, seq)
       - row_number() OVER (PARTITION BY player, {column} ORDER BY instant, seq) AS run
FROM {sql.TIMELINES})"""


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's game, win, opponent and deck counts, and their most played deck."""
    return players.compute_player_stats(stored_games(spark, data_dir))


PLAYER_STATS_SQL = f"""
SELECT player, count(*) AS games, {sql.VICTORIES_AGG}, count(*) FILTER (drawn) AS draws,
       count(DISTINCT opponent) AS opponents, count(DISTINCT deck) AS decks,
       first(deck ORDER BY uses DESC, deck DESC) AS favourite_deck,
       avg(own_strength) AS mean_strength
FROM (SELECT *, count(*) OVER (PARTITION BY player, deck) AS uses FROM {sql.SIDES})
GROUP BY player"""


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest win streak and the deck used in its first game."""
    return players.find_longest_win_streaks(stored_games(spark, data_dir))


PLAYER_WIN_STREAKS_SQL = f"""
SELECT player, count(*) AS wins, arg_min(seq, step) AS first_seq, arg_max(seq, step) AS last_seq,
       arg_min(deck, step) AS deck
FROM {_streaks_sql("won")} WHERE won GROUP BY player, run
QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, min(step)) = 1"""


def player_deck_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's deck usage streaks with their time range, results and next deck."""
    return players.find_deck_usage_streaks(stored_games(spark, data_dir))


PLAYER_DECK_SPELLS_SQL = f"""
SELECT player, row_number() OVER history AS spell_no, deck, min(instant) AS started_at,
       max(instant) AS ended_at, count(*) AS games, {sql.VICTORIES_AGG},
       lead(deck) OVER history AS next_deck
FROM {_streaks_sql("deck")} GROUP BY player, deck, run
WINDOW history AS (PARTITION BY player ORDER BY min(step))"""


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player graph's connected components: the main pool and any isolated groups."""
    return players.find_player_pools(stored_games(spark, data_dir))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly player ratings to help separate player skill from deck quality."""
    return ratings.compute_player_ratings(stored_games(spark, data_dir))


def deck_edge_over_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible deck's win ratio lift over its players' results with other decks."""
    return players.compute_deck_win_ratio_lift(stored_games(spark, data_dir))


DECK_EDGE_OVER_SKILL_SQL = f"""
SELECT deck, count(*) AS games, avg(won::INT) AS ratio, avg(skill) AS expected_ratio,
       avg(won::INT - skill) AS edge
FROM (SELECT deck, won,
             floor((sum(won::INT) OVER career - sum(won::INT) OVER same_deck + 5)
                   / (count(*) OVER career - count(*) OVER same_deck + 10) * 2 ** 24)
             / 2 ** 24 AS skill
      FROM {sql.SIDES}
      WINDOW career AS (PARTITION BY player), same_deck AS (PARTITION BY player, deck))
GROUP BY deck HAVING games >= 10"""


def farmed_wins(
    spark: SparkSession, data_dir: str, min_wins: int = 10, min_share: float = 0.25
) -> DataFrame:
    """Find players with at least ``min_wins`` wins and ``min_share`` of wins over one opponent."""
    return players.detect_win_farming(
        stored_games(spark, data_dir), min_wins, min_share
    )


FARMED_WINS_SQL = f"""
SELECT player, opponent, count(*) AS victories,
       count(*) / sum(count(*)) OVER (PARTITION BY player) AS share
FROM {sql.SIDES} WHERE won AND player <> opponent
GROUP BY player, opponent QUALIFY victories >= 10 AND share >= 0.25"""


def buildable_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five eligible card sets that each player owns but has never played."""
    return ownership.recommend_buildable_decks(stored_games(spark, data_dir))


BUILDABLE_DECKS_SQL = f"""
WITH proven AS (
    SELECT card_set, cards, {sql.WIN_COUNT_AGGS} FROM {sql.CARD_SIDES} GROUP BY ALL HAVING games >= 10),
owners AS (
    SELECT player, list(DISTINCT card) AS owned, list(DISTINCT card_set) AS played
    FROM {sql.CARD_USES} GROUP BY player)
SELECT player, (row_number() OVER best)::INT AS rank, card_set, victories, games
FROM owners JOIN proven ON list_has_all(owned, cards) AND NOT list_contains(played, card_set)
WINDOW best AS (PARTITION BY player ORDER BY victories / games DESC, card_set DESC)
QUALIFY rank <= 5"""
