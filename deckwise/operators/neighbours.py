"""Similarity search over card sets.

Two sets share n cards if and only if they share an n-card subset, so sets are matched by grouping
on their subsets, which avoids pairwise comparison. At most 93 sets share a seven-card subset.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from deckwise.functions.cards import (
    DECK_SIZE,
    format_card,
    format_card_set,
    explode_combinations,
    explode_cards,
)
from deckwise.functions.expressions import exprs
from deckwise.operators.cards import card_set_counts
from deckwise.operators.ranking import MIN_GAMES, filter_eligible
from deckwise.scale.components import with_connected_component
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import join_skewed, repartition_by_keys


def best_swaps(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Find the one-card swap that most improves the win ratio of each set with ``min_games``."""
    established = filter_eligible(card_set_counts(games), min_games)
    return (
        explode_cards(established.selectExpr("card_set", "victories / games AS ratio"))
        .selectExpr(
            "*", "max(struct(ratio, card_set, card)) OVER (PARTITION BY rest) AS best"
        )
        .filter("best.ratio > ratio")
        .groupBy("card_set", "ratio")
        .agg(expr("max(struct(best, card)) AS swap"))
        .select(
            format_card_set("card_set").alias("card_set"),
            "ratio",
            format_card_set("swap.best.card_set").alias("better_set"),
            col("swap.best.ratio").alias("better_ratio"),
            format_card("swap.card").alias("remove_card"),
            format_card("swap.best.card").alias("add_card"),
        )
    )


def card_set_families(games: DataFrame) -> DataFrame:
    """Return each card set's ``family`` (connected component by one-card swaps) and its totals."""
    card_sets = materialize(card_set_counts(games))
    edges = (
        explode_cards(card_sets)
        .selectExpr("card_set AS a", "min(card_set) OVER (PARTITION BY rest) AS b")
        .filter("a <> b")
    )
    members = materialize(
        with_connected_component(card_sets, "card_set", materialize(edges))
    )
    totals = members.groupBy("component").agg(
        format_card_set("min(card_set)").alias("family"),
        *exprs(
            "count(*) AS family_size",
            "sum(games) AS family_games",
            "sum(victories) AS family_victories",
        ),
    )
    formatted_members = members.select(
        "component", format_card_set("card_set").alias("card_set")
    )
    return join_skewed(formatted_members, totals, "component").drop("component")


def nearest_established(
    games: DataFrame, min_games: int = MIN_GAMES, min_shared: int = 5
) -> DataFrame:
    """Match each rare card set to an established set that shares the most cards with it.

    A set is established if it has at least ``min_games``. An inverted index maps each subset to the
    most played established set containing it. Rare sets look up their seven-card subsets first, and
    only unmatched sets fall back to the more numerous smaller subsets, so the match is always a
    nearest neighbour.
    """
    if not 0 < min_shared < DECK_SIZE:
        raise ValueError(
            f"min_shared must be from 1 to {DECK_SIZE - 1}, not {min_shared}"
        )
    card_sets = materialize(card_set_counts(games))
    established = repartition_by_keys(filter_eligible(card_sets, min_games), "card_set")
    unmatched = card_sets.filter(col("games") < min_games).select("card_set")
    matches = []
    for num_shared in reversed(range(min_shared, DECK_SIZE)):
        matches.append(
            materialize(_match_by_shared_cards(unmatched, established, num_shared))
        )
        unmatched = unmatched.join(matches[-1], "card_set", "anti")
    return reduce(DataFrame.union, matches).select(
        format_card_set("card_set").alias("card_set"),
        format_card_set("nearest.card_set").alias("nearest_set"),
        "shared",
        col("nearest.games").alias("nearest_games"),
    )


def _match_by_shared_cards(
    card_sets: DataFrame, established: DataFrame, num_shared: int
) -> DataFrame:
    subset_sizes = range(num_shared, num_shared + 1)
    subset_index = (
        explode_combinations(established, subset_sizes)
        .groupBy("combination")
        .agg(expr("max(struct(games, card_set)) AS nearest"))
    )
    return (
        join_skewed(
            explode_combinations(
                repartition_by_keys(card_sets, "card_set"), subset_sizes
            ),
            subset_index,
            "combination",
        )
        .groupBy("card_set")
        .agg(*exprs("max(nearest) AS nearest", f"{num_shared} AS shared"))
    )
