"""Check that the scaling utilities return the same results regardless of partitioning."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc

from deckwise.scale.components import with_connected_component
from deckwise.scale.ordered import apply_ordered_by_key
from deckwise.scale.scratch import (
    iterate_materialized,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from deckwise.scale.skew import MAX_GROUP_ROWS_KEY, split_hot_keys
from deckwise.scale.top import top_k_per_group
from tests import brute_force
from tests.builders import make_df
from tests.comparing import assert_rows_equal

ROW_COUNTS_BY_KEY = {"hot": 300, "warm": 11, "full": 10, "": 1}


@pytest.fixture
def keyed(spark):
    rows = [
        (key, value) for key, size in ROW_COUNTS_BY_KEY.items() for value in range(size)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, rows, "key STRING, value INT")


def test_only_keys_above_row_limit_are_hot(keyed, configure):
    assert split_hot_keys(keyed, ["key"])[1] is None
    configure(MAX_GROUP_ROWS_KEY, 10)
    regular_df, hot_df = split_hot_keys(keyed, ["key"])
    assert_rows_equal(regular_df.groupBy("key").count(), [("", 1), ("full", 10)])
    assert_rows_equal(hot_df.groupBy("key").count(), [("hot", 300), ("warm", 11)])


def test_lag_lead_and_running_sum_span_block_boundaries(keyed, configure):
    configure(MAX_GROUP_ROWS_KEY, 10)

    def add_window_columns(df, window):
        df = window.with_previous(df, "previous", col("value"))
        df = window.with_running_sum(df, "total", col("value"))
        return window.with_next(df, "next", col("value"))

    assert_rows_equal(
        apply_ordered_by_key(keyed, ["key"], ["value"], add_window_columns),
        [
            (
                key,
                value,
                value - 1 if value else None,
                total,
                (value + 1) % size or None,
            )
            for key, size in ROW_COUNTS_BY_KEY.items()
            for value, total in enumerate(accumulate(range(size)))
        ],
    )


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_k_per_group(keyed, configure, threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    assert_rows_equal(
        top_k_per_group(keyed, [desc("value")], 3, per=["key"]),
        [
            (key, n - rank, rank)
            for key, n in ROW_COUNTS_BY_KEY.items()
            for rank in (1, 2, 3)
            if rank <= n
        ],
    )


def test_connected_components_of_long_path_star_and_isolated_nodes(spark, configure):
    configure(MAX_GROUP_ROWS_KEY, 40)
    edges = [
        *((node, node + 1) for node in range(500)),
        *((600, node) for node in range(601, 900)),
        *((950, 950), (960, 961), (961, 960)),
    ]
    nodes_df = make_df(spark, zip(range(1000)), "id BIGINT")
    components_df = with_connected_component(
        nodes_df, "id", make_df(spark, edges, "a BIGINT, b BIGINT")
    )
    expected_labels = brute_force.connected_components(
        edges + [(node, node) for node in range(1000)]
    )
    min_id_labels_df = components_df.selectExpr(
        "id", "min(id) OVER (PARTITION BY component)"
    )
    assert_rows_equal(min_id_labels_df, expected_labels.items())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists()
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_iterate_materialized_keeps_only_final_state(spark):
    with scratch_scope(spark):
        final_df = iterate_materialized(
            lambda df: df.selectExpr("id * 2 AS id"), spark.range(1, 2), times=3
        )
        assert_rows_equal(final_df, [(8,)])
        scope_dir = Path(final_df.inputFiles()[0].removeprefix("file:")).parents[1]
        assert len(list(scope_dir.iterdir())) == 1
