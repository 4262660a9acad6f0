"""Approximate aggregations using mergeable, bounded-size sketches instead of large exact sets."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from deckwise.functions.cards import (
    card_set_size,
    format_card_set,
    with_card_set,
    explode_combinations,
)
from deckwise.functions.dates import with_period_columns
from deckwise.functions.expressions import exprs
from deckwise.operators.ranking import MIN_GAMES, filter_eligible
from deckwise.operators.sides import explode_sides, explode_sides_by_period
from deckwise.operators.stats import WIN_COUNT_AGGS, expand_time_grains
from deckwise.scale.skew import repartition_by_keys

DAILY_SKETCHES_SCHEMA = "day DATE, deck STRING, games BIGINT, sketch BINARY"

# HyperLogLog with 2^12 registers: at most about 4 kB, and a standard error of 1.6%. IDs are hashed
# first because the sketch ignores empty strings.
_PLAYER_SKETCH_AGGS = (
    "count(*) AS games",
    "hll_sketch_agg(xxhash64(player), 12) AS sketch",
)
_SKETCH_MERGE_AGGS = (
    "sum(games) AS games",
    "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_players",
)
_MERGE_BUCKETS = 1024


def build_daily_player_sketches(games: DataFrame) -> DataFrame:
    """Build a game count and an HLL player sketch per deck and ``day`` (null if unparseable)."""
    return (
        explode_sides(with_period_columns(games, "day"))
        .groupBy("day", "deck")
        .agg(*exprs(*_PLAYER_SKETCH_AGGS))
    )


def estimate_deck_players(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly, monthly and all-time games and estimated players per deck."""
    sketches_with_periods = daily_sketches.selectExpr(
        "*", "trunc(day, 'week') AS week", "trunc(day, 'month') AS month"
    )
    return (
        expand_time_grains(sketches_with_periods)
        .groupBy("grain", "period_start", "deck")
        .agg(*exprs(*_SKETCH_MERGE_AGGS))
    )


def estimate_combination_players(
    games: DataFrame, sizes: range = range(2, 5)
) -> DataFrame:
    """Count games and estimate distinct players for each card combination of the given sizes."""
    card_set_sketches = (
        with_card_set(explode_sides(games))
        .groupBy("card_set")
        .agg(*exprs(*_PLAYER_SKETCH_AGGS))
    )
    return (
        explode_combinations(repartition_by_keys(card_set_sketches, "card_set"), sizes)
        .groupBy("combination")
        .agg(*exprs(*_SKETCH_MERGE_AGGS))
        .select(
            format_card_set("combination").alias("combination"),
            card_set_size("combination").alias("size"),
            "games",
            "approx_players",
        )
    )


def estimate_win_gap_quantiles(
    games: DataFrame, min_games: int = MIN_GAMES, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each deck's strength gap in its wins.

    Each percentile is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    gap_quantiles_agg = f"percentile_approx(IF(won, gap, NULL), array(0.1, 0.5, 0.9), {accuracy:d}) AS gaps"
    deck_quantiles = (
        explode_sides(games)
        .groupBy("deck")
        .agg(*exprs(*WIN_COUNT_AGGS, gap_quantiles_agg))
    )
    return (
        filter_eligible(deck_quantiles, min_games)
        .filter("victories > 0")
        .selectExpr(
            "deck", "victories", "gaps[0] AS p10", "gaps[1] AS p50", "gaps[2] AS p90"
        )
    )


def estimate_popular_decks(
    games: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the decks used by at least ``min_share`` of each month's sides, using top-k sketches.

    The count error is at most ``tolerance`` times the month's sides. There are no false negatives,
    and no deck with a share below ``min_share - tolerance`` is returned. The small per-task
    sketches are merged in two stages so that no single task receives all of them.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be above 0 and below the share")
    # A frequent-items sketch with m counters has an error bound of 3.5 / m: half the tolerance here.
    num_counters = math.ceil(7 / tolerance)
    max_decks = math.ceil(1 / (min_share - tolerance))
    return (
        explode_sides_by_period(games, "month")
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("month", "lane")
        .agg(
            *exprs(
                "count(*) AS sides",
                f"approx_top_k_accumulate(deck, {num_counters}) AS top",
            )
        )
        .groupBy("month")
        .agg(
            *exprs(
                "sum(sides) AS month_sides",
                f"approx_top_k_combine(top, {num_counters}) AS top",
            )
        )
        .withColumn("top", expr(f"approx_top_k_estimate(top, {max_decks})"))
        .selectExpr("month", "month_sides", "inline(top) AS (deck, approx_games)")
        .filter(col("approx_games") >= col("month_sides") * (min_share - tolerance / 2))
        .select("month", "deck", "month_sides", "approx_games")
    )
