"""An inverted-index self-join that finds signatures matching on at least ``threshold`` coordinates.

Every node is indexed under each coordinate-value pair of its signature, and its entries are sorted
by ascending posting list length. The join uses prefix filtering: two nodes with ``threshold``
collisions must share an entry in both their *prefixes*, which exclude the last ``threshold - 1``
entries. Only prefix lists are merged; collisions in the long lists caused by boilerplate are
counted by direct lookup. See Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches", 2008.

The pairs are used to compute connected components, so pairs known to be connected are skipped.
``head_matches`` compares each node only with the head of each of its lists, which connects a
cluster of duplicates in linear time. ``open_matches`` then finds all remaining matches between
different components.

Both exclude pairs in which one node's ``size`` exceeds the other's ``reach``; the caller adds those
two columns. Both return *tiles*: bounded sets of ``(tile, node, component, partners)`` rows that
contain each node of their pairs once, so that a single task can verify them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, count, explode, expr, struct

from deckwise.functions.expressions import exprs
from deckwise.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from deckwise.llm.frames import materialize
from deckwise.llm.minhash import coordinate_index
from deckwise.scale.skew import with_join_hint, get_target_parallelism

TILE_NODES = 256

_PAIRS_AT_ONCE = 4096
_TILE = "tile long, node long, component long, partners array<long>"


def find_candidates(signatures: DataFrame, threshold: int) -> DataFrame:
    """Find nodes in ``(node, signature)`` rows sharing at least ``threshold`` entries with others.

    ``entries`` holds the shared entries, rarest first. ``weight`` is the total length of their
    posting lists, which is highest for the most representative member of a cluster.
    """
    postings = signatures.select("node", explode("signature").alias("entry"))
    list_lengths = materialize(
        postings.groupBy("entry").agg(count("*").alias("length")).filter("length > 1")
    )
    return (
        postings.join(with_join_hint(list_lengths), "entry")
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(length, entry))).entry AS entries"),
            F.sum("length").alias("weight"),
        )
        .filter(F.size("entries") >= threshold)
    )


def _prefix_postings(candidates: DataFrame, threshold: int) -> DataFrame:
    prefix = F.slice("entries", 1, F.size("entries") - (threshold - 1))
    return candidates.withColumn("entry", explode(prefix)).drop("entries")


def head_matches(
    candidates: DataFrame, threshold: int, tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return tiles of matches between each node and the top-weight node of each prefix list."""
    postings = _prefix_postings(candidates, threshold)
    max_weight_node = F.max(struct("weight", "node", "size", "reach")).alias("head")
    heads = materialize(postings.groupBy("entry").agg(max_weight_node))
    pairs = materialize(
        postings.join(with_join_hint(heads), "entry")
        .filter("node <> head.node AND size <= head.reach AND head.size <= reach")
        .selectExpr("node", "head.node AS head")
        .distinct()
        .join(candidates.hint("merge"), "node")
        .join(
            candidates.selectExpr("node AS head", "entries AS theirs").hint("merge"),
            "head",
        )
        .filter(F.size(array_intersect("entries", "theirs")) >= threshold)
        .selectExpr(f"xxhash64(head, node DIV {tile_nodes}) AS tile", "node", "head")
    )
    member_rows = pairs.selectExpr(
        "tile", "node", "node AS component", "array(head) AS partners"
    )
    head_rows = (
        pairs.select("tile", "head").distinct().selectExpr("*", "head", "array()")
    )
    return member_rows.union(head_rows)


def open_matches(
    candidates: DataFrame, threshold: int, tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return tiles of all matches between candidates with different ``component`` values.

    Posting lists that span only one component are skipped, as are postings whose ``reach`` is below
    the smallest ``size`` in their list. The remaining postings of a list are split into blocks of
    about ``tile_nodes``. Its largest component gets separate blocks, which are never compared with
    each other.
    """
    prefix_postings = _prefix_postings(candidates, threshold)
    multi_component_lists = materialize(
        prefix_postings.groupBy("entry")
        .agg(
            *exprs("min(size) AS smallest", "min(component) < max(component) AS mixed")
        )
        .filter("mixed")
    )
    postings = materialize(
        prefix_postings.join(with_join_hint(multi_component_lists), "entry").filter(
            "reach >= smallest"
        )
    )
    block_counts = materialize(
        postings.groupBy("entry", "component")
        .agg(count("*").alias("n"))
        .groupBy("entry")
        .agg(F.sum("n").alias("length"), F.max(struct("n", "component")).alias("main"))
        .filter("length > main.n")
        .selectExpr(
            "entry",
            "main.component AS main",
            f"ceil(main.n / {tile_nodes}) AS main_blocks",
            f"ceil((length - main.n) / {tile_nodes}) AS stray_blocks",
        )
    )
    block_expr = """IF(component = main, stray_blocks + pmod(xxhash64(node), main_blocks),
                  pmod(xxhash64(node), stray_blocks))"""
    paired_blocks_expr = (
        "sequence(0, stray_blocks + IF(component = main, 0, main_blocks) - 1)"
    )
    tiles = (
        postings.join(with_join_hint(block_counts), "entry")
        .join(candidates.select("node", "entries").hint("merge"), "node")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS other"
        )
        .withColumn(
            "tile", expr("xxhash64(entry, least(block, other), greatest(block, other))")
        )
        .select(
            "tile",
            "entry",
            "block",
            "other",
            "node",
            "component",
            "size",
            "reach",
            "entries",
        )
    )
    sorted_tiles = tiles.repartition(
        get_target_parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "block", "component")

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            yield from _count_tile_collisions(table, threshold).to_batches()

    return sorted_tiles.mapInArrow(match_partition, _TILE)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches to tile boundaries. Most tiles are tiny, so each table holds many."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tile_ids = table["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        pending = table.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of rows with equal keys."""
    is_run_end = np.append(np.any([key[1:] != key[:-1] for key in keys], axis=0), True)
    ends = np.flatnonzero(is_run_end) + 1
    return np.repeat(ends, np.diff(ends, prepend=0))


def _count_tile_collisions(postings: pa.Table, threshold: int) -> pa.Table:
    """Count collisions within each tile, emitting a match only for its first shared list."""
    tile, entry, block, other_block, node, component, size, reach = (
        column.to_numpy() for column in postings.drop_columns("entries").columns
    )
    entries, offsets = from_list_array(postings["entries"])
    row_indices = parent_indices(offsets)
    coordinates = coordinate_index(entries)
    signatures = np.zeros((len(node), coordinates.max() + 1), np.int64)
    signatures[row_indices, coordinates] = entries
    is_rarer = np.zeros(signatures.shape, bool)
    current_entry_index = np.flatnonzero(entries == entry[row_indices])
    is_rarer[row_indices, coordinates] = (
        np.arange(len(entries)) < current_entry_index[row_indices]
    )

    # Pair each posting with the later rows of its tile, skipping its own component or block.
    pair_starts = np.where(
        block == other_block, _run_ends(tile, component), _run_ends(tile, block)
    )
    pair_counts = _run_ends(tile) - pair_starts
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_AT_ONCE)) + 1
    )
    matches = []
    for rows in np.split(np.arange(len(node)), split_indices):
        a = np.repeat(rows, pair_counts[rows])
        b = concat_ranges(pair_starts[rows], pair_counts[rows])
        is_eligible = (
            (component[a] != component[b])
            & (size[a] <= reach[b])
            & (size[b] <= reach[a])
        )
        a, b = a[is_eligible], b[is_eligible]
        signatures_a = signatures[a]
        collides = (signatures_a == signatures[b]) & (signatures_a != 0)
        meets_threshold = np.count_nonzero(collides, axis=1) >= threshold
        keep = meets_threshold & ~(collides & is_rarer[a]).any(axis=1)
        matches.append((a[keep], b[keep]))

    a, b = map(np.concatenate, zip(*matches, strict=True))
    partners = to_list_array(
        node[b], lengths_to_offsets(np.bincount(a, minlength=len(node)))
    )
    with_partners = postings.select(["tile", "node", "component"]).append_column(
        "partners", partners
    )
    return with_partners.take(np.union1d(a, b))
