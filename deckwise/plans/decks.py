"""Deck-level reports, both all-time and by period."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.functions.formats import stats_json
from deckwise.jobs.analysis import analyze
from deckwise.jobs.publishing import publish_period_stats
from deckwise.operators import stats, trends
from deckwise.operators.overlap import player_overlap
from deckwise.operators.ranking import CRITERIA, filter_eligible
from deckwise.plans import common_sql as sql
from deckwise.scale.scratch import new_scratch_path
from deckwise.sources.dataset import (
    read_past_deck_stats,
    past_decks,
    stored_games,
    table_path,
)
from deckwise.sources.deck_records import (
    read_deck_stats,
    explode_record_players,
    write_stats_json,
)


def analyze_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each deck's statistics and player set for ranking, and return the statistics."""
    output_path = new_scratch_path(spark, "deck-records")
    analyze(spark, table_path(data_dir, "stored_games"), output_path)
    return read_deck_stats(spark, output_path)


ANALYZE_GAMES_SQL = f"SELECT * FROM {sql.DECK_STATS}"


def eligible_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics and win ratio for decks that meet the 10-game minimum for ranking."""
    decks = filter_eligible(stats.deck_stats(stored_games(spark, data_dir)))
    return decks.selectExpr("*", f"{CRITERIA['ratio']} AS ratio")


ELIGIBLE_DECKS_SQL = (
    f"SELECT *, victories / games AS ratio FROM {sql.DECK_STATS} WHERE games >= 10"
)


def deck_player_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct player IDs for each deck."""
    return stats.collect_deck_player_sets(stored_games(spark, data_dir))


DECK_PLAYER_SETS_SQL = f"""
SELECT deck, list_sort(list(DISTINCT player)) AS player_ids, count(DISTINCT player) AS players
FROM {sql.SIDES} GROUP BY deck"""


def deck_strength_per_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each deck's winning strength gap over all its games and over its wins only."""
    return stats.strength_per_win(stored_games(spark, data_dir))


DECK_STRENGTH_PER_WIN_SQL = f"""
SELECT deck, {sql.WIN_COUNT_AGGS}, avg(CASE WHEN won THEN gap ELSE 0 END) AS strength,
       avg(gap) FILTER (won) AS strength_per_win
FROM {sql.SIDES} GROUP BY deck"""


def deck_stats_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five statistics per deck and week."""
    return stats.compute_deck_stats_by_period(stored_games(spark, data_dir), "week")


DECK_STATS_WEEKLY_SQL = (
    f"SELECT * EXCLUDE (grain) FROM {sql.PERIOD_STATS} WHERE grain = 'week'"
)


def deck_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five statistics per deck and month."""
    return stats.compute_deck_stats_by_period(stored_games(spark, data_dir), "month")


DECK_STATS_MONTHLY_SQL = (
    f"SELECT * EXCLUDE (grain) FROM {sql.PERIOD_STATS} WHERE grain = 'month'"
)


def publish_deck_stats_all_grains(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish weekly, monthly and all-time statistics to the ``deckwise_deck_stats`` table."""
    source_path = table_path(data_dir, "stored_games")
    return publish_period_stats(spark, source_path, "deckwise_deck_stats", location)


PUBLISH_DECK_STATS_ALL_GRAINS_SQL = f"SELECT * FROM {sql.PERIOD_STATS}"


def deck_stats_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the past season's decks as JSON lines, and return each deck's line."""
    decks = read_past_deck_stats(spark, data_dir)
    write_stats_json(decks, new_scratch_path(spark, "deck-json"))
    return decks.select("deck", stats_json().alias("json"))


DECK_STATS_JSON_SQL = f"SELECT deck, {sql.STATS_JSON} AS json FROM {sql.PAST_STATS}"


def deck_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deck's rolling seven-day statistics for every day it was played."""
    return trends.compute_rolling_deck_stats(stored_games(spark, data_dir))


DECK_ROLLING_STATS_SQL = f"""
WITH sides AS {sql.DATED_SIDES}
SELECT deck, played.day, {sql.STATS_AGGS}
FROM (SELECT DISTINCT deck, day FROM sides) played JOIN sides USING (deck)
WHERE sides.day BETWEEN played.day - 6 AND played.day GROUP BY deck, played.day"""


def weekly_deck_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's distinct deck count and the concentration of play in the top decks."""
    return trends.compute_weekly_diversity(stored_games(spark, data_dir))


WEEKLY_DECK_DIVERSITY_SQL = f"""
SELECT week, total::BIGINT AS sides, count(*) AS decks,
       count(*) FILTER (week = first_week) AS new_decks, max(n / total) AS top_share,
       count(*) FILTER (2 * (reached - n) < total) AS decks_for_half,
       total * total / sum(n * n) AS effective_decks
FROM (SELECT *, min(week) OVER (PARTITION BY deck) AS first_week,
             sum(n) OVER (PARTITION BY week) AS total,
             sum(n) OVER (PARTITION BY week ORDER BY n DESC, deck) AS reached
      FROM (SELECT week, deck, count(*) AS n FROM {sql.DATED_SIDES} GROUP BY ALL))
GROUP BY week, total"""


def deck_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of (player, deck) pairs, in cohorts by week of first use."""
    return trends.compute_deck_retention(stored_games(spark, data_dir))


DECK_RETENTION_SQL = f"""
WITH played AS (SELECT DISTINCT player, deck, week FROM {sql.DATED_SIDES}),
adopted AS (SELECT player, deck, min(week) AS cohort_week FROM played GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS adoptions FROM adopted GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, adoptions, count(*) AS active,
       count(*) / adoptions AS retention
FROM played JOIN adopted USING (player, deck) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, adoptions"""


def deck_player_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each eligible past-season deck's top five matches by Jaccard similarity of players."""
    return player_overlap(
        explode_record_players(filter_eligible(past_decks(spark, data_dir)))
    )


DECK_PLAYER_OVERLAP_SQL = """
WITH members AS (
    SELECT deck, len(player_ids) AS n, unnest(player_ids) AS player
    FROM past_decks WHERE games >= 10),
pairs AS (
    SELECT a.deck, b.deck AS other_deck, count(*) AS shared,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM members a JOIN members b ON a.player = b.player AND a.deck <> b.deck
    GROUP BY a.deck, b.deck, a.n, b.n)
SELECT deck, (row_number() OVER best)::INT AS rank, other_deck, shared, similarity FROM pairs
WINDOW best AS (PARTITION BY deck ORDER BY similarity DESC, other_deck DESC)
QUALIFY rank <= 5"""
