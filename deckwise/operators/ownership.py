"""Recommend decks that a player can build from the cards they own.

Eligible card sets are indexed in a trie that maps each prefix of sorted cards to the possible next
cards. Traversal follows only the cards a player owns, which avoids a cross join of players and
sets. Small collections run out of matching prefixes after a few levels. Large collections, which
could build very many sets, get their results from a small trie of the top-ranked sets and skip the
larger tries.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, explode, expr, lit

from deckwise.functions.cards import (
    DECK_SIZE,
    NUM_CARD_IDS,
    decode_card_set,
    format_card_set,
)
from deckwise.functions.expressions import exprs
from deckwise.operators.cards import card_set_tallies
from deckwise.operators.ranking import (
    CRITERIA,
    MIN_GAMES,
    leaderboard_sort_order,
    filter_eligible,
)
from deckwise.operators.stats import merge_win_counts
from deckwise.scale.ordered import with_row_number
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, repartition_by_keys
from deckwise.scale.top import top_k_per_group

_TIER_GROWTH_FACTOR = 32
# A card collection is a bitmap stored in two longs, one for even card IDs and one for odd.
_BITMAP_AGG_EXPRS = [
    f"bit_or(IF(card % 2 = {parity}, shiftleft(1L, int(card div 2)), 0)) AS {name}"
    for parity, name in enumerate(("even", "odd"))
]
_IS_OWNED_EXPR = "bit_get(IF(card % 2 = 0, even, odd), int(card div 2)) = 1"


def recommend_buildable_decks(
    games: DataFrame, k: int = 5, min_games: int = MIN_GAMES, first_tier: int = 4096
) -> DataFrame:
    """Return each player's top ``k`` card sets by win ratio among those owned but never played.

    A player owns every card in their well-formed decks. Sets need at least ``min_games``.
    ``first_tier`` is the number of top-ranked sets searched first; it doesn't affect the result.
    """
    played_sets = materialize(
        card_set_tallies(games).select("player", "card_set", "victories", "games")
    )
    eligible_sets = filter_eligible(
        merge_win_counts(played_sets, ["card_set"]), min_games
    )
    single_group = eligible_sets.withColumn("board", lit(0))
    sort_order = leaderboard_sort_order(CRITERIA["ratio"], "card_set")
    ranked_sets = materialize(
        with_row_number(single_group, ["board"], sort_order, "place")
    )
    pending_players = (
        played_sets.select("player", explode(decode_card_set("card_set")).alias("card"))
        .groupBy("player")
        .agg(*exprs(*_BITMAP_AGG_EXPRS))
        .filter(f"bit_count(even) + bit_count(odd) > {DECK_SIZE}")
    )

    tier_results = []
    tier_size = first_tier
    num_sets = ranked_sets.count()
    while tier_size < num_sets:
        top_sets = materialize(
            _top_unplayed_owned_decks(
                pending_players,
                ranked_sets.filter(f"place <= {tier_size}"),
                played_sets,
                k,
            )
        )
        completed_players = top_sets.filter(f"rank = {k}").select("player")
        tier_results.append(top_sets.join(completed_players, "player", "semi"))
        pending_players = materialize(
            pending_players.join(completed_players, "player", "anti")
        )
        tier_size = tier_size * _TIER_GROWTH_FACTOR
    return reduce(
        DataFrame.unionByName,
        tier_results,
        _top_unplayed_owned_decks(pending_players, ranked_sets, played_sets, k),
    ).select(
        "player",
        "rank",
        format_card_set("card_set").alias("card_set"),
        "victories",
        "games",
    )


def _top_unplayed_owned_decks(
    player_bitmaps: DataFrame, ranked_sets: DataFrame, played_sets: DataFrame, k: int
) -> DataFrame:
    place_values = ", ".join(
        f"{NUM_CARD_IDS**position}L" for position in range(DECK_SIZE - 1)
    )
    trie = materialize(
        ranked_sets.selectExpr("card_set", f"explode(array({place_values})) AS place")
        .groupBy(expr("card_set div place div 100 AS card_set"))
        .agg(expr("collect_set(card_set div place % 100) AS following"))
    )

    def extend_with_owned_cards(paths: DataFrame) -> DataFrame:
        extensions = paths.withColumn("card", explode("following")).filter(
            _IS_OWNED_EXPR
        )
        return extensions.selectExpr(
            "player", "even", "odd", "card_set * 100 + card AS card_set"
        )

    all_cards_expr = f"sequence(0, {NUM_CARD_IDS - 1}) AS following"
    paths = extend_with_owned_cards(
        repartition_by_keys(player_bitmaps, "player").selectExpr(
            "*", "1L AS card_set", all_cards_expr
        )
    )
    for _ in range(DECK_SIZE - 1):
        paths = extend_with_owned_cards(paths.join(with_join_hint(trie), "card_set"))
    unplayed_sets = paths.join(
        with_join_hint(played_sets), ["player", "card_set"], "anti"
    )
    return top_k_per_group(
        unplayed_sets.join(with_join_hint(ranked_sets), "card_set"),
        [asc("place")],
        k,
        ["player"],
    )
