"""Combinations of one to eight cards: leaderboards, frequent itemsets and association rules."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from deckwise.functions.cards import (
    DECK_SIZE,
    format_card,
    card_set_size,
    format_card_set,
    first_cards,
    last_cards,
    explode_combinations,
    explode_cards,
)
from deckwise.functions.expressions import exprs
from deckwise.operators.cards import card_set_counts, card_set_tallies
from deckwise.operators.ranking import (
    DEFAULT_LEADERBOARD_SIZE,
    CRITERIA,
    MIN_GAMES,
    leaderboard_sort_order,
    filter_eligible,
)
from deckwise.operators.stats import (
    merge_partial_stats,
    merge_win_counts,
    finalize_stats,
)
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, join_skewed, repartition_by_keys
from deckwise.scale.top import top_k_per_group
from deckwise.schemas import STATISTICS

ALL_SIZES = range(1, DECK_SIZE + 1)
MIN_SUPPORT = 0.01


def combination_leaderboards(
    games: DataFrame, k: int = DEFAULT_LEADERBOARD_SIZE, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the top ``k`` combinations of each size by win ratio, with their five statistics.

    Ranking needs only two sums per card set. The expensive distinct player count is computed
    afterwards, and only over card sets containing one of the at most ``8 * k`` ranked combinations.
    """
    partial_stats = materialize(card_set_tallies(games))
    card_sets = repartition_by_keys(
        materialize(merge_win_counts(partial_stats, ["card_set"])), "card_set"
    )
    counts = _count_combinations_with_min_games(card_sets, min_games, small_size=4)
    leaderboards = top_k_per_group(
        counts.withColumn("size", card_set_size("combination")),
        leaderboard_sort_order(CRITERIA["ratio"], "combination"),
        k,
        per=["size"],
    )
    keys = ["size", "rank", "combination"]
    set_combinations = explode_combinations(card_sets.select("card_set"), ALL_SIZES)
    matching_sets = join_skewed(
        set_combinations, leaderboards.select(*keys), "combination"
    )
    ranked_stats = join_skewed(partial_stats, matching_sets, "card_set")
    return finalize_stats(
        merge_partial_stats(ranked_stats, [*keys, "player"]), keys
    ).select(
        "size", "rank", format_card_set("combination").alias("combination"), *STATISTICS
    )


def frequent_combinations(
    games: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the combinations that appear in at least ``min_support`` of all sides.

    A combination is ``closed`` if no proper superset has the same game count.
    """
    frequent = _find_frequent_itemsets(games, min_support)
    superset_counts = (
        explode_cards(frequent, "combination")
        .groupBy(col("rest").alias("combination"))
        .agg(expr("max(games) AS extended_games"))
    )
    return frequent.join(superset_counts, "combination", "left").select(
        format_card_set("combination").alias("combination"),
        card_set_size("combination").alias("size"),
        *exprs("games", "support", "games IS DISTINCT FROM extended_games AS closed"),
    )


def completion_rules(
    games: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = 0.5
) -> DataFrame:
    """Return association rules with antecedent ``chosen`` and a single consequent ``card``."""
    frequent = _find_frequent_itemsets(games, min_support)
    candidate_rules = explode_cards(frequent, "combination").withColumn(
        "rest_size", card_set_size("rest")
    )
    antecedents = frequent.selectExpr("combination AS rest", "games AS chosen_games")
    consequents = candidate_rules.filter("rest_size = 0").selectExpr(
        "card", "support AS card_support"
    )
    return (
        candidate_rules.join(antecedents, "rest")
        .join(consequents, "card")
        .select(
            format_card_set("rest").alias("chosen"),
            format_card("card").alias("card"),
            *exprs(
                "games",
                "games / chosen_games AS confidence",
                "games / chosen_games / card_support AS lift",
            ),
        )
        .filter(col("confidence") >= min_confidence)
    )


def _find_frequent_itemsets(games: DataFrame, min_support: float) -> DataFrame:
    """Return ``games`` and ``support`` per frequent itemset, at most 255 / ``min_support`` rows."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    card_sets = materialize(card_set_counts(games))
    num_sides = card_sets.agg(F.sum("games")).first()[0] or 1
    min_games = ceil(Fraction(str(min_support)) * num_sides)
    frequent = _count_combinations_with_min_games(
        repartition_by_keys(card_sets, "card_set"), min_games, small_size=3
    )
    return frequent.selectExpr(
        "combination", "games", f"games / {num_sides} AS support"
    )


def _count_combinations_with_min_games(
    card_sets: DataFrame, min_games: int, small_size: int
) -> DataFrame:
    """Count ``victories`` and ``games`` for every combination with at least ``min_games``.

    With only 100 cards the number of small combinations is bounded, so all of them are counted. A
    larger one is counted only if its prefix and suffix both have enough games (Apriori pruning),
    which keeps the long tail of rare combinations out of the shuffle.
    """

    def count_eligible(candidates: DataFrame) -> DataFrame:
        return materialize(
            filter_eligible(merge_win_counts(candidates, ["combination"]), min_games)
        )

    small_counts = count_eligible(
        explode_combinations(card_sets, ALL_SIZES[:small_size])
    )
    candidates = explode_combinations(card_sets, ALL_SIZES[small_size:])
    frequent_subsets = with_join_hint(small_counts.selectExpr("combination AS part"))
    for slice_cards in (last_cards, first_cards):
        candidates = candidates.join(
            frequent_subsets,
            slice_cards("combination", small_size) == col("part"),
            "semi",
        )
    return small_counts.union(count_eligible(candidates))
