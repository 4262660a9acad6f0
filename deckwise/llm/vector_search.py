"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
The index is a table with one row per page of each shard's tree, and can be persisted and reused.
Queries are cogrouped with it in blocks of bounded size; neither side is broadcast or collected.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from deckwise.llm.arrays import from_list_array
from deckwise.llm.frames import map_cogroups, map_groups, materialize
from deckwise.llm.metric_tree import PAGE_ENTRIES, BestFirstSearch, Page, build_tree
from deckwise.scale.top import top_k_per_group

ROWS_PER_PARTITION = 16_384

_QUERY_BATCH_SIZE = 512
_PAGE_SCHEMA = """shard long, page long, leaf boolean, targets array<long>, points array<double>,
    radii array<double>, to_parent array<double>"""


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding itself, as ``query_id, rank, vec_id, score``.

    Both inputs are ``(vec_id, embedding)`` rows; other columns are ignored. Ties go to the smaller
    id. If both hold integers, scores are exact integers. Shorter vectors are zero-padded, and
    duplicate ids are resolved by keeping the greatest vector. A row is dropped if its id, its vector
    or a component is null, or if its squared norm is not a finite number of its type. If either
    input is empty, so is the result.
    """
    is_integral = _is_integral(vectors) and _is_integral(queries)
    index = materialize(build_index(vectors, part_rows))
    return search_index(
        index, queries, k, "long" if is_integral else "double", part_rows
    )


def build_index(
    vectors: DataFrame,
    rows_per_shard: int = ROWS_PER_PARTITION,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Build one M-tree per shard of about ``rows_per_shard`` vectors and return its pages as rows."""

    def build_shard(shard: pa.Table) -> pa.Table:
        pages = build_tree(*_ids_and_matrix(shard), page_entries)
        return pa.Table.from_pylist(
            [
                {"shard": shard["shard"][0].as_py(), "page": page_id}
                | page._replace(points=page.points.ravel())._asdict()
                for page_id, page in enumerate(pages)
            ]
        )

    return map_groups(
        _assign_partitions(vectors, "shard", rows_per_shard)[0],
        ["shard"],
        build_shard,
        _PAGE_SCHEMA,
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    score_type: str = "double",
    rows_per_block: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Search every shard of a stored index with every query block and merge the top-k results."""
    partitioned_queries, num_blocks = _assign_partitions(
        queries, "block", rows_per_block
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    candidates = map_cogroups(
        index.withColumn("block", expr(f"explode(sequence(0L, {num_blocks - 1}L))")),
        partitioned_queries.withColumn(
            "shard", expr(f"explode(sequence(0L, {last_shard}L))")
        ),
        ["shard", "block"],
        partial(
            _search_tree,
            k=k,
            dtype={"long": np.int64, "double": np.float64}[score_type],
        ),
        f"query_id long, vec_id long, score {score_type}",
    )
    top_matches = top_k_per_group(
        candidates, [desc("score"), asc("vec_id")], k, per=["query_id"]
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _assign_partitions(
    vectors: DataFrame, partition_col: str, part_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with ``partition_col`` added, and the partition count."""
    squared_norm_limit = "pow(2, 63)" if _is_integral(vectors) else "double('infinity')"
    valid_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).filter(
        f"vec_id IS NOT NULL AND aggregate(embedding, 0D, (s, x) -> s + x * x) < {squared_norm_limit}"
    )
    num_partitions = ceil(max(vectors.count(), 1) / part_rows)
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    return (
        deduplicated_df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _ids_and_matrix(
    table: pa.Table, min_width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values, offsets = from_list_array(table["embedding"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return table["vec_id"].to_numpy(), matrix


def _read_pages(tree: pa.Table) -> list[Page]:
    tree = tree.sort_by("page")
    list_columns = (
        from_list_array(tree[name])
        for name in ("targets", "points", "radii", "to_parent")
    )
    columns = [np.split(values, offsets[1:-1]) for values, offsets in list_columns]
    return [
        Page(leaf, targets, points.reshape(len(targets), -1), radii, to_parent)
        for leaf, targets, points, radii, to_parent in zip(
            tree["leaf"].to_pylist(), *columns
        )
    ]


def _search_tree(tree: pa.Table, block: pa.Table, k: int, dtype: type) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype))]
    if len(tree):
        pages = _read_pages(tree)
        width = pages[0].points.shape[1] - 1
        ids, queries = _ids_and_matrix(block, width)
        queries = queries[:, :width].astype(dtype)
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(BestFirstSearch(pages, ids[batch], queries[batch], k).run())
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])
