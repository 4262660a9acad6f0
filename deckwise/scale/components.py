"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-hash node in its neighbourhood, and the labels
become the nodes of the next iteration. The graph shrinks by a constant factor per iteration
regardless of its topology, including long paths. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, join_skewed, get_max_group_rows


def with_connected_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's component under edges ``(a, b)``."""
    label_history = []
    while not label_history or edges.count() > get_max_group_rows(nodes.sparkSession):
        node_labels = materialize(
            _assign_contraction_labels(edges, seed=len(label_history))
        )
        edges = materialize(_contract_edges(edges, node_labels))
        label_history.append(node_labels)

    components = _label_with_union_find(edges)
    for node_labels in reversed(label_history):
        joined_df = join_skewed(
            node_labels, components.withColumnRenamed("node", "label"), "label", "left"
        )
        components = joined_df.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return nodes.join(
        components.withColumnRenamed("node", key), key, "left"
    ).withColumn("component", coalesce("component", key))


def _assign_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            f"{min_hash_endpoint} AS label", "explode(array(a, b)) AS node"
        )
        .groupBy("node")
        .agg(expr(f"min_by(label, xxhash64({seed}, label)) AS label"))
    )


def _contract_edges(edges: DataFrame, node_labels: DataFrame) -> DataFrame:
    return (
        edges.join(with_join_hint(node_labels).toDF("a", "label_a"), "a")
        .join(with_join_hint(node_labels).toDF("b", "label_b"), "b")
        .filter("label_a <> label_b")
        .selectExpr("least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b")
        .distinct()
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The contracted graph must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            nodes = pa.array(list(parent), node_type)
            roots = pa.array([find_root(node) for node in parent], node_type)
            yield pa.record_batch({"node": nodes, "component": roots})

    return edges.repartition(1).mapInArrow(
        label_partition, edges.toDF("node", "component").schema
    )
