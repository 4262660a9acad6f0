"""Test M-tree search against brute-force inner product search."""

import numpy as np
import pytest

from deckwise.llm.metric_tree import BestFirstSearch, build_tree
from deckwise.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from deckwise.llm.vector_search import top_inner_products
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import with_conflicting_columns


def make_clustered_vectors(count: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    noise = rng.normal(0, spread, (count, 16))
    return np.floor(centres[rng.integers(40, size=count)] + noise)


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    expected = brute_force.run_sql(data_dir, "embeddings", NEAREST_EMBEDDINGS_SQL)
    assert_rows_equal(nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize("spread", [0, 10, 1000])
def test_covering_radii_bound_subtrees_and_search_is_exact(spread):
    vectors = make_clustered_vectors(1500, spread)
    pages = build_tree(np.arange(1500), vectors, capacity=8)

    def validate_and_collect_points(page) -> np.ndarray:
        assert len(page.targets) <= 8
        if page.leaf:
            return page.points
        children = [pages[page_id] for page_id in page.targets]
        subtree_points = [validate_and_collect_points(child) for child in children]
        for child, points, centre, radius in zip(
            children, subtree_points, *page[2:4], strict=True
        ):
            assert np.linalg.norm(points - centre, axis=1).max() <= radius
            assert np.allclose(
                np.linalg.norm(child.points - centre, axis=1), child.to_parent
            )
        return np.vstack(subtree_points)

    assert len(validate_and_collect_points(pages[-1])) == 1500
    search = BestFirstSearch(pages, np.arange(20), vectors[:20].astype(np.int64), k=10)
    expected = brute_force.top_inner_products(
        dict(enumerate(vectors.tolist())), range(20), 10
    )
    assert list(zip(*search.run(), strict=True)) == [
        (row[0], *row[2:]) for row in expected
    ]


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    vectors = make_clustered_vectors(8000, 10)
    search = BestFirstSearch(
        build_tree(np.arange(8000), vectors), np.arange(80), vectors[:80], 10
    )
    search.run()
    assert search.products_computed < 0.1 * 80 * 8000


def test_handles_duplicates_ties_and_large_integers_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {vec_id: rng.integers(-2, 3, 4).tolist() for vec_id in range(-50, 400)}
    vectors |= {vec_id: [2, 2, 2, 2] for vec_id in range(0, 400, 3)}
    vectors |= {
        1000: [2**30, 1],
        1001: [2**30, 2],
        1002: [2**30, 3],
        1010: [],
        1020: [1] * 9,
    }
    vectors_df = make_df(
        spark, vectors.items(), "vec_id BIGINT, embedding ARRAY<BIGINT>"
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), k=5, part_rows=150
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 2 == 0]
    assert_rows_equal(result_df, brute_force.top_inner_products(vectors, query_ids, 5))


def test_handles_invalid_rows_duplicate_ids_and_empty_inputs(spark):
    valid_rows = [
        (1, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (2, [0.0, 0.0]),
        (3, [-1.0, 0.0]),
        (3, [2.0, 0.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [np.nan]),
        (7, [-np.inf, 1.0]),
    ]
    schema = "vec_id INT, embedding ARRAY<FLOAT>"
    vectors_df = with_conflicting_columns(
        make_df(spark, valid_rows + invalid_rows, schema)
    )
    expected = brute_force.top_inner_products(dict(valid_rows), [1, 2, 3], 10)
    assert_rows_equal(top_inner_products(vectors_df, vectors_df), expected)
    assert (
        collect_sorted_rows(top_inner_products(vectors_df, vectors_df.limit(0))) == []
    )
    assert (
        collect_sorted_rows(top_inner_products(vectors_df.limit(0), vectors_df)) == []
    )
