"""Reports on head-to-head deck performance."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.operators import matchups, ratings
from deckwise.plans import common_sql as sql
from deckwise.sources.dataset import stored_games


def deck_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of decks that played each other."""
    return matchups.matchups(stored_games(spark, data_dir))


DECK_MATCHUPS_SQL = f"""
SELECT deck AS deck_a, opposing_deck AS deck_b, count(*) AS games, count(*) FILTER (won) AS wins_a,
       count(*) FILTER (NOT won) AS wins_b, count(*) FILTER (drawn) AS draws, avg(gap) AS mean_gap
FROM {sql.SIDES} WHERE deck < opposing_deck GROUP BY ALL"""


def deck_best_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deck's top three counters by win ratio (minimum ten games per matchup)."""
    return matchups.best_counters(stored_games(spark, data_dir))


DECK_BEST_COUNTERS_SQL = f"""
SELECT deck, (row_number() OVER best)::INT AS rank, counter, games, victories
FROM (SELECT opposing_deck AS deck, s.deck AS counter, {sql.WIN_COUNT_AGGS}
      FROM {sql.SIDES} s WHERE s.deck <> opposing_deck GROUP BY ALL)
WHERE games >= 10
WINDOW best AS (PARTITION BY deck ORDER BY victories / games DESC, counter DESC)
QUALIFY rank <= 3"""


def outcomes_by_strength_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts and the upset rate by strength gap, in buckets of 0.25."""
    return matchups.outcomes_by_gap(stored_games(spark, data_dir))


OUTCOMES_BY_STRENGTH_GAP_SQL = f"""
SELECT floor(gap * 4) / 4 AS gap_from, count(*) AS games,
       count(*) FILTER (won AND NOT drawn) AS stronger_wins,
       count(*) FILTER (NOT won AND NOT drawn) AS weaker_wins, count(*) FILTER (drawn) AS draws,
       count(*) FILTER (NOT won AND NOT drawn) / count(*) AS upset_rate
FROM {sql.SIDES} WHERE gap > 0 GROUP BY ALL"""


def draw_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how counting draws as side 2 wins affects each eligible deck's win ratio."""
    return matchups.draw_rule_impact(stored_games(spark, data_dir))


DRAW_RULE_IMPACT_SQL = f"""
SELECT deck, count(*) FILTER (won AND NOT drawn) AS wins, count(*) FILTER (drawn) AS draws,
       count(*) FILTER (NOT won AND NOT drawn) AS losses,
       (wins + count(*) FILTER (drawn AND side = 2)) / count(*) AS ratio,
       (wins + draws / 2) / count(*) AS neutral_ratio
FROM {sql.SIDES} GROUP BY deck HAVING count(*) >= 10"""


def deck_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted deck ratings, where wins over stronger decks count for more."""
    return ratings.compute_deck_ratings(stored_games(spark, data_dir))
