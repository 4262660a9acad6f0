"""Near-duplicate document detection and removal.

Documents with identical shingle sets are first collapsed into one node. An inverted-index join on
MinHash coordinates (``collisions``) generates candidate pairs, and a pair becomes an edge only
after verification against the full shingle sets. There are therefore no false positives. The false
negative rate is at most ``miss_rate`` at the similarity threshold, and far lower above it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, monotonically_increasing_id
from xxhash import xxh3_128_digest

from deckwise.llm.arrays import from_list_array, to_list_array
from deckwise.llm.collisions import (
    TILE_NODES,
    find_candidates,
    head_matches,
    open_matches,
)
from deckwise.llm.frames import (
    doc_key,
    filter_by_key,
    with_join_hint,
    map_groups,
    map_texts,
    materialize,
)
from deckwise.llm.minhash import (
    match_threshold,
    compute_shingle_sets,
    compute_signatures,
)
from deckwise.scale.components import with_connected_component


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and candidate search settings for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6
    tile_nodes: int = TILE_NODES

    @property
    def min_matches(self) -> int:
        """Minimum number of matching MinHash coordinates for a pair to become a candidate."""
        return match_threshold(self.coordinates, self.percent / 100, self.miss_rate)


def find_near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to a near-duplicate group, ignoring other columns.

    Texts are split on ASCII whitespace and A-Z is lowercased. Two documents share an edge if their
    shingle sets have a Jaccard similarity of at least ``config.percent`` percent, and groups are
    the connected components. A text shorter than the shingle size counts as one shingle; a null or
    blank text forms a singleton group.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    group), ``kept``, ``group_size`` and ``doc_key``. Exactly one row per group is marked ``kept``,
    even among duplicate rows: one with the smallest ID, with nulls last. Texts are never truncated,
    and empty input returns no rows.
    """
    texts = docs.select(doc_key(docs).alias("doc_key"), "text")
    sketches = materialize(
        _compute_sketches(texts, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    exact_duplicates = with_join_hint(materialize(_find_exact_duplicates(sketches)))
    nodes = sketches.join(exact_duplicates, "row", "anti").withColumnRenamed(
        "row", "node"
    )
    edges = _find_verified_edges(nodes, texts, config)

    doc_nodes = sketches.join(exact_duplicates, "row", "left").selectExpr(
        "doc_key", "row", "n_shingles", "coalesce(node, row) AS node"
    )
    members = materialize(with_connected_component(doc_nodes, "node", edges))
    groups = materialize(
        members.groupBy("component")
        .agg(
            expr("min(struct(doc_key.doc_id IS NULL, doc_key, row)) AS first"),
            count("*").alias("size"),
        )
        .filter("size > 1")
    )
    return members.join(with_join_hint(groups), "component", "left").selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "coalesce(first.doc_key, doc_key).doc_id AS component_id",
        "coalesce(first.row = row, true) AS kept",
        "coalesce(size, 1) AS group_size",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns."""
    groups = materialize(
        find_near_duplicate_groups(docs, config).filter("group_size > 1")
    )
    dropped = groups.filter("NOT kept")
    duplicate_keys = (
        groups.filter("kept").select("doc_key").intersect(dropped.select("doc_key"))
    )
    unique_docs = filter_by_key(docs, dropped, "anti")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated_docs = filter_by_key(docs, duplicate_keys, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated_docs)


def _compute_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(batch, config.shingle_words)
        fingerprints = [
            xxh3_128_digest(shingles) for shingles in np.split(hashes, offsets[1:-1])
        ]
        signatures = to_list_array(
            *compute_signatures(hashes, offsets, config.coordinates)
        )
        return [np.diff(offsets), fingerprints, signatures]

    return map_texts(
        texts,
        sketch_batch,
        "n_shingles long, fingerprint binary, signature array<long>",
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each ``row`` that repeats an earlier shingle set to its first occurrence, as ``node``."""
    nonempty = sketches.filter("n_shingles > 0")
    fingerprint_counts = nonempty.groupBy("fingerprint").agg(
        F.min("row").alias("node"), count("*").alias("n")
    )
    canonical_nodes = with_join_hint(materialize(fingerprint_counts.filter("n > 1")))
    return (
        nonempty.join(canonical_nodes, "fingerprint")
        .filter("row <> node")
        .select("row", "node")
    )


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to span each component of the similarity graph."""
    threshold = config.min_matches
    tile_nodes = config.tile_nodes
    candidates = materialize(find_candidates(nodes, threshold))
    candidate_keys = materialize(
        nodes.select("node", "doc_key").join(candidates, "node", "semi")
    )
    shingle_sets = materialize(
        map_texts(
            texts.join(with_join_hint(candidate_keys), "doc_key").select(
                "node", "text"
            ),
            lambda batch: [
                to_list_array(*compute_shingle_sets(batch, config.shingle_words))
            ],
            "shingles array<long>",
        ).dropDuplicates(["node"])
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        with_shingles = tiles.join(shingle_sets.hint("merge"), "node")
        return materialize(
            map_groups(
                with_shingles,
                ["tile"],
                lambda t: _verify_candidate_pairs(t, config.percent),
                "a long, b long",
            )
        )

    with_bounds = materialize(
        candidates.join(_compute_size_bounds(shingle_sets, config.percent), "node")
    )
    head_edges = verify_tiles(head_matches(with_bounds, threshold, tile_nodes))
    with_components = materialize(
        with_connected_component(with_bounds, "node", head_edges)
    )
    return head_edges.union(
        verify_tiles(open_matches(with_components, threshold, tile_nodes))
    )


def _compute_size_bounds(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each node's set ``size`` and ``reach``, the maximum size of a set it could match.

    A shingle unique to one node cannot appear in any intersection. This exact bound prunes pages
    that share a template but fall below the similarity threshold, without generating their pairs.
    Signatures alone cannot rule those pages out.
    """
    unique_shingles = (
        shingle_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .selectExpr("node", "0 AS size", "1 AS own")
    )
    max_match_size = expr(
        f"sum(size - own) * {100 + threshold_pct} DIV {threshold_pct} - sum(size) AS reach"
    )
    sizes = shingle_sets.selectExpr("node", "size(shingles) AS size", "0 AS own")
    return (
        sizes.union(unique_shingles)
        .groupBy("node")
        .agg(F.sum("size").alias("size"), max_match_size)
    )


def _verify_candidate_pairs(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Verify a tile's pairs by exact Jaccard similarity, skipping pairs already connected."""
    nodes = tile["node"].to_pylist()
    hashes, offsets = from_list_array(tile["shingles"])
    shingle_sets = np.split(hashes, offsets[1:-1])
    components = tile["component"].to_numpy().copy()
    node_to_row = {node: row for row, node in enumerate(nodes)}
    edges = []
    for a, candidates in enumerate(tile["partners"].to_pylist()):
        for b in map(node_to_row.get, candidates):
            if components[a] != components[b] and _meets_jaccard_threshold(
                shingle_sets[a], shingle_sets[b], threshold_pct
            ):
                components[components == components[b]] = components[a]
                edges.append((nodes[a], nodes[b]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, threshold_pct: int
) -> bool:
    merged = np.sort(np.concatenate((first, second)), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= threshold_pct * (len(merged) - intersection_size)
