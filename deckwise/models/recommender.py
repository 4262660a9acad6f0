"""Deck recommendations based on what players with similar card preferences use.

A player's profile is the frequency of each card among their decks. Players are clustered by profile
(the ``taste`` column holds the cluster id), each cluster ranks every eligible deck, and a player is
recommended their cluster's top decks that they haven't played. Most decks have a single player, so
card preferences carry much more signal than the decks that two players have in common.
"""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, expr, lit

from deckwise.functions.cards import (
    DECK_SIZE,
    NUM_CARD_IDS,
    with_card_set,
    explode_cards,
)
from deckwise.functions.expressions import exprs
from deckwise.models.features import with_features
from deckwise.operators.ranking import (
    MIN_GAMES,
    leaderboard_sort_order,
    filter_eligible,
)
from deckwise.operators.sides import explode_sides
from deckwise.scale.ordered import with_row_number
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, repartition_by_keys
from deckwise.scale.top import top_k_per_group

_DEFAULT_CLUSTER = -1


def recommend_decks(
    games: DataFrame,
    k: int = 5,
    min_games: int = MIN_GAMES,
    num_clusters: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return each player's top ``k`` unplayed decks among those with at least ``min_games`` games."""
    player_decks = materialize(
        explode_sides(games).groupBy("player", "deck").agg(expr("count(*) AS games"))
    )
    player_clusters = materialize(
        _with_player_cluster(player_decks, num_clusters, seed)
    )
    player_decks = player_decks.join(with_join_hint(player_clusters), "player")
    rankings = with_join_hint(
        materialize(_rank_decks_by_cluster(player_decks, min_games, num_clusters))
    )

    # Each of the first k unplayed ranks is within k of the top or of a played rank, so a player
    # needs only k candidates per played deck rather than one per ranked deck.
    played_ranks = materialize(
        player_decks.join(rankings, ["taste", "deck"]).select(
            "player", "taste", "place"
        )
    )
    candidate_ranks = (
        played_ranks.unionByName(
            player_clusters.selectExpr("player", "taste", "0L AS place")
        )
        .withColumn("place", expr(f"explode(sequence(place + 1, place + {k:d}))"))
        .subtract(played_ranks)
    )
    return (
        top_k_per_group(candidate_ranks, [asc("place")], k, per=["player"])
        .join(rankings, ["taste", "place"])
        .select("player", "rank", "deck", "score")
    )


def _with_player_cluster(
    player_decks: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Assign each player a cluster. Players without a well-formed deck get the default cluster."""
    card_counts = (
        explode_cards(with_card_set(player_decks))
        .groupBy("player", "card")
        .count()
        .groupBy("player")
        .agg(
            *exprs("collect_list(struct(card, count)) AS cards", "sum(count) AS total")
        )
    )
    sorted_counts = repartition_by_keys(card_counts, "player").sortWithinPartitions(
        "player"
    )
    shares = expr(f"transform(cards.count, count -> count / (total / {DECK_SIZE}))")
    profiles = with_features(sorted_counts, NUM_CARD_IDS, col("cards.card"), shares)
    profiles = materialize(profiles.select("player", "features"))
    all_players = player_decks.select("player").distinct()
    if profiles.isEmpty():
        return all_players.withColumn("taste", lit(_DEFAULT_CLUSTER))
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=10, solver="row", predictionCol="taste"
    )
    clustered = k_means.fit(profiles).transform(profiles).drop("features")
    return all_players.join(clustered, "player", "left").fillna(_DEFAULT_CLUSTER)


def _rank_decks_by_cluster(
    player_decks: DataFrame, min_games: int, num_clusters: int
) -> DataFrame:
    """Compute the ``score`` and rank (``place``) of every eligible deck in every cluster.

    The score is the deck's player count in the cluster plus its average player count per cluster,
    so that small clusters fall back on overall popularity.
    """
    deck_totals = player_decks.groupBy("deck").agg(
        *exprs("sum(games) AS games", "count(*) AS players")
    )
    cluster_player_counts = player_decks.groupBy("taste", "deck").agg(
        expr("count(*) AS fans")
    )
    scores = (
        filter_eligible(deck_totals, min_games)
        .selectExpr(
            "deck",
            "players",
            f"explode(sequence({_DEFAULT_CLUSTER}, {num_clusters - 1})) AS taste",
        )
        .join(cluster_player_counts, ["taste", "deck"], "left")
        .selectExpr(
            "taste", "deck", f"coalesce(fans, 0) + players / {num_clusters} AS score"
        )
    )
    return with_row_number(
        materialize(scores), ["taste"], leaderboard_sort_order("score"), "place"
    )
