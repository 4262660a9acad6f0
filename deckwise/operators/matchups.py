"""Deck matchup statistics: head-to-head records, upsets and draws."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deckwise.functions.expressions import exprs
from deckwise.operators.ranking import (
    CRITERIA,
    MIN_GAMES,
    leaderboard_sort_order,
    filter_eligible,
)
from deckwise.operators.sides import compute_outcomes, explode_sides
from deckwise.operators.stats import WIN_COUNT_AGGS
from deckwise.scale.top import top_k_per_group


def matchups(games: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of decks that played, with ``deck_a < deck_b``.

    Draws also count as wins for side 2. ``mean_gap`` is the mean strength of ``deck_a`` minus that
    of ``deck_b``.
    """
    return (
        compute_outcomes(games)
        .filter("NOT is_mirror")
        .selectExpr(
            "least(winner_deck, loser_deck) AS deck_a",
            "greatest(winner_deck, loser_deck) AS deck_b",
            "winner_deck < loser_deck AS a_won",
            "is_draw",
            "gap",
        )
        .groupBy("deck_a", "deck_b")
        .agg(
            *exprs(
                "count(*) AS games",
                "count_if(a_won) AS wins_a",
                "count_if(NOT a_won) AS wins_b",
                "count_if(is_draw) AS draws",
                "avg(IF(a_won, gap, -gap)) AS mean_gap",
            )
        )
    )


def best_counters(
    games: DataFrame, k: int = 3, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return each deck's top ``k`` counters by win ratio, among matchups with ``min_games``."""
    directed_matchups = filter_eligible(matchups(games), min_games).selectExpr(
        "games",
        "stack(2, deck_a, deck_b, wins_b, deck_b, deck_a, wins_a) AS (deck, counter, victories)",
    )
    ranked = top_k_per_group(
        directed_matchups,
        leaderboard_sort_order(CRITERIA["ratio"], "counter"),
        k,
        per=["deck"],
    )
    return ranked.select("deck", "rank", "counter", "games", "victories")


def outcomes_by_gap(games: DataFrame, bucket_width: float = 0.25) -> DataFrame:
    """Count the stronger deck's wins, losses and draws, bucketed by strength gap."""
    return (
        compute_outcomes(games.filter("player1.deck.strength <> player2.deck.strength"))
        .withColumn(
            "gap_from", expr(f"abs(gap) - nanvl(abs(gap) % double({bucket_width}), 0)")
        )
        .groupBy("gap_from")
        .agg(
            *exprs(
                "count(*) AS games",
                "count_if(NOT is_draw AND gap > 0) AS stronger_wins",
                "count_if(NOT is_draw AND gap < 0) AS weaker_wins",
                "count_if(is_draw) AS draws",
            )
        )
        .selectExpr("*", "weaker_wins / games AS upset_rate")
    )


def draw_rule_impact(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compare each deck's win ratio with draws awarded to side 2 and counted as half a win."""
    counts = (
        explode_sides(games)
        .groupBy("deck")
        .agg(
            *exprs(
                *WIN_COUNT_AGGS,
                "count_if(won AND NOT drawn) AS wins",
                "count_if(drawn) AS draws",
            )
        )
    )
    return filter_eligible(counts, min_games).selectExpr(
        "deck",
        "wins",
        "draws",
        "games - wins - draws AS losses",
        "victories / games AS ratio",
        "(wins + draws / 2) / games AS neutral_ratio",
    )
