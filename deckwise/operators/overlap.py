"""Exact top-K similarity join of decks by player overlap, without a self-join on skewed players.

Players with few decks are self-joined directly. For heavy players, such as bots, each deck only
gets K *candidates*: the most similar decks when counting shared heavy players alone. No other deck
can reach its top K through heavy players only.

The ``crew`` column holds a deck's set of heavy players. Among decks that share exactly the same
players with a given deck, the one with the fewest players is the most similar, so only the K
smallest decks per crew can be candidates. The same holds for each subset of a crew's *hubs*, its
few players with the most decks, which makes the work linear for crews that contain only hubs.
Larger crews are compared by blocked matrix multiplication, and each task keeps only the top K of
its block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from deckwise.functions.expressions import exprs
from deckwise.operators.ranking import leaderboard_sort_order
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, join_skewed, get_target_parallelism
from deckwise.scale.top import top_k_per_group
from deckwise.scale.workers import ship_package

# Decks with the same values in these columns get the same candidates.
_QUERY_KEY = ["crew", "players"]
_CANDIDATE_SCHEMA = (
    "crew array<long>, players long, other_deck string, similarity double"
)


def player_overlap(
    deck_players: DataFrame,
    k: int = 5,
    heavy_threshold: int = 32,
    max_hubs: int = 6,
    max_crew: int = 512,
    block_decks: int = 1024,
) -> DataFrame:
    """Return each deck's top ``k`` other decks by Jaccard ``similarity`` of their player sets.

    Expects distinct ``(deck, player)`` rows. A player with more than ``heavy_threshold`` decks is
    heavy. The few decks with more than ``max_crew`` heavy players are also joined directly. These
    thresholds, ``max_hubs`` and ``block_decks`` only affect performance, not the result.
    """
    deck_sizes = materialize(
        deck_players.groupBy("deck").agg(expr("count(*) AS players"))
    )
    decks_per_player = deck_players.groupBy("player").agg(expr("count(*) AS decks"))
    indexed_players = decks_per_player.withColumn(
        "number", monotonically_increasing_id()
    )
    heavy_players = materialize(indexed_players.filter(col("decks") > heavy_threshold))
    light_rows = deck_players.join(with_join_hint(heavy_players), "player", "anti")
    pairs = _count_shared_players(light_rows, light_rows)
    if not heavy_players.isEmpty():
        heavy_rows = deck_players.join(with_join_hint(heavy_players), "player")
        decks, direct_pairs = _group_by_hub_set(heavy_rows, deck_sizes, max_crew)
        # Keep k + 1, because a deck can be its own candidate.
        targets = materialize(
            top_k_per_group(decks, leaderboard_sort_order("-players"), k + 1, ["crew"])
        )
        queries = decks.select(_QUERY_KEY).distinct()
        candidates = _candidates_from_hubs(queries, targets, k + 1, max_hubs).union(
            _candidates_from_blocks(queries, targets, k + 1, max_hubs, block_decks)
        )
        top_candidates = (
            top_k_per_group(
                candidates.distinct(),
                leaderboard_sort_order("similarity", "other_deck"),
                k + 1,
                _QUERY_KEY,
            )
            .groupBy(_QUERY_KEY)
            .agg(expr("collect_list(other_deck) AS offers"))
        )
        candidate_pairs = join_skewed(decks, top_candidates, _QUERY_KEY).selectExpr(
            "deck", "explode(offers)", "0L"
        )
        pairs = _add_hub_overlap(
            pairs.union(direct_pairs).union(candidate_pairs), decks
        )

    scored_pairs = (
        pairs.filter("deck <> other_deck")
        .join(with_join_hint(deck_sizes), "deck")
        .join(
            with_join_hint(deck_sizes).toDF("other_deck", "other_players"), "other_deck"
        )
        .withColumn("similarity", expr("shared / (players + other_players - shared)"))
    )
    ranked = top_k_per_group(
        scored_pairs,
        leaderboard_sort_order("similarity", "other_deck"),
        k,
        per=["deck"],
    )
    return ranked.select("deck", "rank", "other_deck", "shared", "similarity")


def _count_shared_players(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.join(right.selectExpr("player", "deck AS other_deck"), "player")
        .groupBy("deck", "other_deck")
        .agg(expr("count(*) AS shared"))
    )


def _group_by_hub_set(
    heavy_rows: DataFrame, deck_sizes: DataFrame, max_crew: int
) -> tuple[DataFrame, DataFrame]:
    """Return each deck's size and ``crew`` (heaviest first), and the pairs for oversized crews."""
    oversized_decks = with_join_hint(
        materialize(heavy_rows.groupBy("deck").count().filter(f"count > {max_crew}"))
    )
    regular_rows, oversized_rows = (
        heavy_rows.join(oversized_decks, "deck", how) for how in ("anti", "semi")
    )
    player_sets = regular_rows.groupBy("deck").agg(
        expr("sort_array(collect_list(struct(decks, number)), false).number AS crew")
    )
    direct_pairs = _count_shared_players(oversized_rows, heavy_rows).union(
        _count_shared_players(regular_rows, oversized_rows)
    )
    return materialize(player_sets.join(deck_sizes, "deck")), direct_pairs


def _candidates_from_hubs(
    queries: DataFrame, targets: DataFrame, k: int, max_hubs: int
) -> DataFrame:
    """Generate candidates from the smallest decks containing each subset of a query's hubs."""

    def explode_hub_subsets(decks: DataFrame) -> DataFrame:
        bitmask_expr = f"explode(sequence(1, shiftleft(1, least(size(crew), {max_hubs})) - 1)) AS choice"
        subset_expr = f"filter(slice(crew, 1, {max_hubs}), (hub, at) -> bit_get(choice, at) = 1) AS hubs"
        return decks.selectExpr("*", bitmask_expr).selectExpr("*", subset_expr)

    smallest_by_subset = (
        top_k_per_group(
            explode_hub_subsets(targets),
            leaderboard_sort_order("-players"),
            k,
            ["hubs"],
        )
        .groupBy("hubs")
        .agg(expr("collect_list(struct(deck, crew, players)) AS holders"))
    )
    return (
        join_skewed(explode_hub_subsets(queries), smallest_by_subset, "hubs")
        .selectExpr(
            *_QUERY_KEY, "inline(holders) AS (other_deck, other_crew, other_players)"
        )
        .withColumn("shared", expr("size(array_intersect(crew, other_crew))"))
        .withColumn("similarity", expr("shared / (players + other_players - shared)"))
        .select("crew", "players", "other_deck", "similarity")
    )


def _candidates_from_blocks(
    queries: DataFrame, targets: DataFrame, k: int, max_hubs: int, block_decks: int
) -> DataFrame:
    """Generate candidates from the most similar decks sharing a player who isn't a hub of both."""
    ship_package(queries.sparkSession)
    combined = queries.unionByName(targets.drop("rank"), allowMissingColumns=True)
    player_rows = (
        combined.selectExpr(
            "*", "deck IS NULL AS asks", "posexplode(crew) AS (at, player)"
        )
        .selectExpr(
            "*",
            f"at < {max_hubs} AS is_hub",
            "explode(array(true, false)) AS asked_as_hub",
        )
        .filter("IF(asks, asked_as_hub = is_hub, NOT (asked_as_hub AND is_hub))")
    )
    join_keys = ["player", "asked_as_hub"]
    grid_sizes = player_rows.groupBy(*join_keys).agg(
        *exprs(
            f"ceil(count_if(asks) / {block_decks}) AS height",
            f"ceil(count_if(NOT asks) / {block_decks}) AS width",
        )
    )
    block_keys = [*join_keys, "row", "column"]
    return (
        join_skewed(
            player_rows, grid_sizes.filter("height > 0 AND width > 0"), join_keys
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(crew, players, deck), IF(asks, height, width)) AS own",
            "explode(sequence(0, IF(asks, width, height) - 1)) AS other",
        )
        .selectExpr(
            "*", "IF(asks, own, other) AS row", "IF(asks, other, own) AS column"
        )
        .select(*block_keys, "crew", "players", "deck")
        .repartition(get_target_parallelism(queries.sparkSession), *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(lambda block: _compare_blocks(block, k), _CANDIDATE_SCHEMA)
    )


def _compare_blocks(block: pa.Table, k: int) -> pa.Table:
    queries = block.filter(block["deck"].is_null())
    targets = block.filter(block["deck"].is_valid()).sort_by([("deck", "descending")])
    player_sets = [side["crew"].combine_chunks() for side in (queries, targets)]
    common_players = np.intersect1d(
        *(side.flatten().to_numpy() for side in player_sets)
    )

    def build_incidence_matrix(player_lists: pa.ListArray) -> np.ndarray:
        player_ids = player_lists.flatten().to_numpy()
        rows = pc.list_parent_indices(player_lists).to_numpy()
        is_common = np.isin(player_ids, common_players)
        matrix = np.zeros((len(player_lists), len(common_players)), np.float32)
        matrix[
            rows[is_common], np.searchsorted(common_players, player_ids[is_common])
        ] = 1
        return matrix

    shared_counts = (
        build_incidence_matrix(player_sets[0])
        @ build_incidence_matrix(player_sets[1]).T
    ).astype(np.int64)
    size_sums = np.add.outer(
        queries["players"].to_numpy(), targets["players"].to_numpy()
    )
    similarity = shared_counts / (size_sums - shared_counts)
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(queries)), top_indices.shape[1])
    columns = top_indices.ravel()
    return (
        queries.select(_QUERY_KEY)
        .take(rows)
        .append_column("other_deck", targets["deck"].take(columns))
        .append_column("similarity", pa.array(similarity[rows, columns]))
    )


def _add_hub_overlap(pairs: DataFrame, decks: DataFrame) -> DataFrame:
    """Sum the counts of duplicate pairs and add the size of their ``crew`` intersection."""
    player_sets = with_join_hint(decks).select("deck", "crew")
    intersection_size_expr = (
        "coalesce(array_size(array_intersect(crew, other_crew)), 0)"
    )
    return (
        pairs.groupBy("deck", "other_deck")
        .agg(expr("sum(shared) AS shared"))
        .join(player_sets.toDF("other_deck", "other_crew"), "other_deck", "left")
        .join(player_sets, "deck", "left")
        .selectExpr(
            "deck", "other_deck", f"shared + {intersection_size_expr} AS shared"
        )
    )
