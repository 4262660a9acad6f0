"""Card-level reports."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.operators import cards, combinations, neighbours
from deckwise.plans import common_sql as sql
from deckwise.sources.dataset import card_catalog, stored_games

_CARD_SETS = (
    f"(SELECT card_set, cards, {sql.WIN_COUNT_AGGS} FROM {sql.CARD_SIDES} GROUP BY ALL)"
)
_COUNTED_SIDES = f"(SELECT count(*) FROM {sql.CARD_SIDES})"
_SUBSETS = f"""(
SELECT sets.*, bit_count(mask)::INT AS size,
       array_to_string(list_filter(cards, lambda card, i: (mask >> (i - 1)) & 1 = 1), '')
           AS combination
FROM {_CARD_SETS} sets, range(1, 256) masks(mask))"""
_FREQUENT = f"""(
SELECT combination, size, sum(games)::BIGINT AS games, sum(games) / {_COUNTED_SIDES} AS support
FROM {_SUBSETS} GROUP BY combination, size HAVING 100 * sum(games) >= {_COUNTED_SIDES})"""


def canonical_deck_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deck statistics, treating any ordering of the same eight cards as one deck."""
    return cards.card_set_stats(stored_games(spark, data_dir))


CANONICAL_DECK_STATS_SQL = f"""
SELECT card_set, count(DISTINCT deck) AS spellings, {sql.STATS_AGGS}
FROM {sql.CARD_SIDES} GROUP BY card_set"""


def card_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five statistics for each played card, with its name and share of all sides."""
    return cards.card_stats(
        stored_games(spark, data_dir), card_catalog(spark, data_dir)
    )


CARD_STATS_SQL = f"""
SELECT card, card_name, {sql.STATS_AGGS}, count(*) / {_COUNTED_SIDES} AS share
FROM {sql.CARD_USES} LEFT JOIN card_catalog USING (card) GROUP BY card, card_name"""


def card_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card pair's co-occurrence lift and win ratio relative to its individual cards."""
    return cards.pair_synergy(stored_games(spark, data_dir))


CARD_PAIR_SYNERGY_SQL = f"""
WITH uses AS {sql.CARD_USES},
singles AS (SELECT card, count(*) AS n, avg(won::INT) AS ratio FROM uses GROUP BY card),
pairs AS (
    SELECT card AS card_a, card_b, {sql.WIN_COUNT_AGGS}
    FROM (SELECT card, won, unnest(cards) AS card_b FROM uses) WHERE card < card_b GROUP BY ALL)
SELECT card_a, card_b, games, victories, games * {_COUNTED_SIDES} / (a.n * b.n) AS lift,
       victories / games / nullif((a.ratio + b.ratio) / 2, 0) AS synergy
FROM pairs JOIN singles a ON a.card = card_a JOIN singles b ON b.card = card_b"""


def card_combination_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 card combinations by win ratio for each size from one to eight."""
    return combinations.combination_leaderboards(stored_games(spark, data_dir))


CARD_COMBINATION_LEADERBOARDS_SQL = f"""
WITH stats AS (
    SELECT size, combination AS deck, {sql.STATS_AGGS}
    FROM {sql.CARD_SIDES} JOIN {_SUBSETS} USING (card_set) GROUP BY size, combination)
SELECT * RENAME (deck AS combination)
FROM {sql.leaderboard_sql("stats", "victories / games", per="size")}"""


def frequent_card_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets: card combinations that appear in at least 1% of all sides."""
    return combinations.frequent_combinations(stored_games(spark, data_dir))


FREQUENT_CARD_SETS_SQL = f"""
WITH frequent AS (SELECT *, regexp_extract_all(combination, '..') AS cards FROM {_FREQUENT})
SELECT * EXCLUDE (cards), NOT EXISTS (
    SELECT 1 FROM frequent larger
    WHERE larger.games = f.games AND larger.size > f.size AND list_has_all(larger.cards, f.cards)
) AS closed
FROM frequent f"""


def card_completion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules from frequent combinations to one more card, at confidence >= 50%."""
    return combinations.completion_rules(stored_games(spark, data_dir))


CARD_COMPLETION_RULES_SQL = f"""
WITH frequent AS (SELECT *, regexp_extract_all(combination, '..') AS cards FROM {_FREQUENT}),
rules AS (
    SELECT games, card, array_to_string(list_filter(cards, lambda c: c <> card), '') AS chosen
    FROM (SELECT *, unnest(cards) AS card FROM frequent))
SELECT chosen, card, rules.games, rules.games / part.games AS confidence,
       rules.games / part.games / single.support AS lift
FROM rules JOIN frequent part ON part.combination = chosen
JOIN frequent single ON single.combination = card
WHERE 2 * rules.games >= part.games"""


def card_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's weekly usage share and wins, with the previous week's share."""
    return cards.weekly_card_trends(stored_games(spark, data_dir))


CARD_WEEKLY_TRENDS_SQL = f"""
WITH weeks AS (SELECT week, count(*) AS sides FROM {sql.CARD_SIDES} GROUP BY week),
shares AS (
    SELECT week, card, count(*) AS games, {sql.VICTORIES_AGG}, count(*) / sides AS share
    FROM {sql.CARD_USES} JOIN weeks USING (week) GROUP BY week, card, sides)
SELECT this.*,
       CASE WHEN weeks.week IS NOT NULL THEN coalesce(earlier.share, 0) END AS previous_share
FROM shares this LEFT JOIN weeks ON weeks.week = this.week - 7
LEFT JOIN shares earlier ON earlier.week = this.week - 7 AND earlier.card = this.card"""


def card_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's win ratio against each card in the opposing deck."""
    return cards.card_counters(stored_games(spark, data_dir))


CARD_COUNTERS_SQL = f"""
WITH uses AS {sql.CARD_USES}
SELECT card, opposing_card, count(*) AS games, {sql.VICTORIES_AGG},
       count(*) FILTER (won) / count(*) AS ratio
FROM uses JOIN (SELECT seq, 3 - side AS side, card AS opposing_card FROM uses) USING (seq, side)
GROUP BY ALL"""


def best_card_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-card swap that most improves each eligible card set's win ratio, if any."""
    return neighbours.best_swaps(stored_games(spark, data_dir))


BEST_CARD_SWAPS_SQL = f"""
WITH sets AS (SELECT *, victories / games AS ratio FROM {_CARD_SETS} WHERE games >= 10)
SELECT a.card_set, a.ratio, b.card_set AS better_set, b.ratio AS better_ratio,
       list_filter(a.cards, lambda card: NOT list_contains(b.cards, card))[1] AS remove_card,
       list_filter(b.cards, lambda card: NOT list_contains(a.cards, card))[1] AS add_card
FROM sets a JOIN sets b ON len(list_intersect(a.cards, b.cards)) = 7 AND b.ratio > a.ratio
QUALIFY row_number() OVER (PARTITION BY a.card_set ORDER BY b.ratio DESC, b.card_set DESC) = 1"""


def deck_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games and wins by total deck cost and number of spells."""
    return cards.cost_profile(
        stored_games(spark, data_dir), card_catalog(spark, data_dir)
    )


DECK_COST_PROFILE_SQL = f"""
SELECT total_cost, spells, count(*) AS games, {sql.VICTORIES_AGG}, count(DISTINCT card_set) AS card_sets
FROM (SELECT seq, side, won, card_set,
             CASE WHEN count(cost) = 8 THEN sum(cost)::BIGINT END AS total_cost,
             (count(*) FILTER (kind = 'spell'))::INT AS spells
      FROM {sql.CARD_USES} LEFT JOIN card_catalog USING (card) GROUP BY ALL)
GROUP BY ALL"""


def deck_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group card sets into families (connected components of one-card swaps) with their results."""
    return neighbours.card_set_families(stored_games(spark, data_dir))
