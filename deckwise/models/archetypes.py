"""Deck archetypes, found by k-means clustering of multi-hot encoded card sets."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from deckwise.functions.cards import (
    DECK_SIZE,
    NUM_CARD_IDS,
    decode_card_set,
    format_card_set,
    explode_cards,
)
from deckwise.functions.expressions import exprs
from deckwise.models.features import with_features
from deckwise.operators.cards import card_set_counts
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import repartition_by_keys


def deck_archetypes(
    games: DataFrame, num_archetypes: int = 12, seed: int = 0
) -> DataFrame:
    """Return each card set's ``archetype`` and its squared ``distance`` to the cluster centroid.

    Card sets are not weighted by how often they are played. All archetypes are used if there are
    enough sets: a cluster that k-means leaves empty is assigned the set farthest from its centroid.
    """
    card_sets = repartition_by_keys(
        card_set_counts(games), "card_set"
    ).sortWithinPartitions("card_set")
    ones = expr(f"array_repeat(1D, {DECK_SIZE})")
    features_df = materialize(
        with_features(card_sets, NUM_CARD_IDS, decode_card_set("card_set"), ones)
    )
    if features_df.isEmpty():
        assignments = features_df.withColumn("archetype", lit(0))
    else:
        k_means = KMeans(
            k=num_archetypes,
            seed=seed,
            maxIter=30,
            tol=0.01,
            solver="row",
            predictionCol="archetype",
        )
        assignments = k_means.fit(features_df).transform(features_df)
    assignments = materialize(assignments.select("card_set", "games", "archetype"))

    non_empty_clusters = {
        row.archetype for row in assignments.select("archetype").distinct().collect()
    }
    for empty_cluster in sorted(set(range(num_archetypes)) - non_empty_clusters):
        candidates = _with_centroid_distance(assignments).filter("distance > 0")
        farthest = candidates.orderBy(desc("distance"), "card_set").first()
        if farthest is None:
            break
        new_archetype = expr(
            f"IF(card_set = {farthest.card_set}, {empty_cluster}, archetype)"
        )
        assignments = materialize(assignments.withColumn("archetype", new_archetype))
    return _with_centroid_distance(assignments).withColumn(
        "card_set", format_card_set("card_set")
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add the squared ``distance`` to exact centroids recomputed from ``assignments``.

    The centroids are broadcast, one row per archetype.
    """
    cluster_size = f"sum(count) OVER (PARTITION BY archetype) / {DECK_SIZE}"
    centroids = (
        explode_cards(assignments)
        .groupBy("archetype", "card")
        .count()
        .selectExpr("archetype", "card", f"count / ({cluster_size}) AS share")
        .groupBy("archetype")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(card, share))) AS mean",
                "sum(share * share) AS squared_length",
            )
        )
    )
    dot_product = "aggregate(cards, 0D, (sum, card) -> sum + mean[card])"
    return (
        assignments.join(broadcast(centroids), "archetype")
        .withColumn("cards", decode_card_set("card_set"))
        .selectExpr(
            "card_set",
            "games",
            "archetype",
            f"greatest(0, {DECK_SIZE} - 2 * {dot_product} + squared_length) AS distance",
        )
    )
