"""Tests for reply trees and the chat template. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from deckwise.llm import frames
from deckwise.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_branches,
    format_trees,
    extract_masked_texts,
    parse_turns,
    unescape,
)
from deckwise.llm.reply_trees import select_best_branches, turns_to_trees
from deckwise.scale.skew import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_KEY
from tests.builders import make_df
from tests.comparing import assert_rows_equal, get_explain_plan, collect_sorted_rows
from tests.llm.builders import with_conflicting_columns

MESSAGES_SCHEMA = (
    "conv_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
)
TURNS_SCHEMA = "conv_id INT, turn INT, role STRING, text STRING"


def brute_force_best_branches(messages: list[tuple], per_tree: int) -> list[tuple]:
    """Return the rows of the top-scoring branches by traversing from every leaf to its root."""
    result = []
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            paths.append(
                (
                    sum(message[5] for message in path) / len(path),
                    len(path),
                    -leaf,
                    path,
                )
            )
        for branch, (mean_score, *_, path) in enumerate(
            sorted(paths, reverse=True)[:per_tree], 1
        ):
            result += [
                (conv_id, branch, mean_score, i, *turn[3:5])
                for i, turn in enumerate(path)
            ]
    return result


def test_best_branches_match_brute_force_without_python_udfs(spark, monkeypatch):
    rng, messages, plans = random.Random(0), [], []
    parent_fns = [
        lambda i: rng.randrange(-1, i),
        lambda i: i - rng.randint(1, 2),
        lambda i: 0,
    ]
    for conv_id, parent_fn in enumerate(parent_fns * 2):
        messages += [
            (
                conv_id,
                i,
                parent_fn(i) if i else None,
                "user",
                f"text {i}",
                rng.randrange(3) / 1,
            )
            for i in range(50)
        ]
    original_write = frames._write

    def write_spy(df, path):
        plans.append(get_explain_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(frames, "_write", write_spy)
    branches_df = select_best_branches(
        make_df(spark, messages, MESSAGES_SCHEMA), per_tree=3
    )
    assert_rows_equal(branches_df, brute_force_best_branches(messages, 3))
    plans.append(get_explain_plan(format_branches(branches_df)))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_plan_size_does_not_grow_with_tree_depth(spark, monkeypatch):
    original_write = frames._write
    plans = []
    max_node_counts = {}

    def write_spy(df, path):
        plans.append(get_explain_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(frames, "_write", write_spy)
    for depth in (4, 40):
        plans.clear()
        chain = [(1, i, i - 1, "user", f"text {i}", 1.0) for i in range(depth)]
        branches_df = select_best_branches(make_df(spark, chain, MESSAGES_SCHEMA))
        plans.append(get_explain_plan(branches_df))
        assert_rows_equal(branches_df, brute_force_best_branches(chain, 1))
        max_node_counts[depth] = [
            max(plan.count(node) for plan in plans) for node in ("Join", "FileScan")
        ]
    assert max_node_counts[40] == max_node_counts[4]


def test_format_trees_handles_malformed_trees(spark):
    messages = [
        (1, 1, None, "user", "Hi 🃏", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 3, 1, "assistant", "superseded", 0.0),
        *[(1, 3, 1, "assistant", "a</s>", 4.0)] * 2,
        (1, None, 3, "user", "without id", 9.0),
        (None, 5, 404, None, None, float("nan")),
        *[
            (2, i, parent_id, "user", "in a cycle", 0.0)
            for i, parent_id in enumerate([1, 2, 0, 2, 4])
        ],
    ]
    messages_df = with_conflicting_columns(make_df(spark, messages, MESSAGES_SCHEMA))
    expected_text = "<s><|user|>\nHi 🃏</s><|assistant|>\na<\\/s></s>"
    assert_rows_equal(
        format_trees(messages_df),
        [
            (1, 1, 2.0, expected_text, [{"start": 34, "length": 6}]),
            (None, 1, 0.0, "<s><||>\n</s>", []),
        ],
    )
    assert collect_sorted_rows(format_trees(messages_df.limit(0))) == []


@pytest.mark.parametrize("group_rows", [DEFAULT_MAX_GROUP_ROWS, 2])
def test_turns_to_trees_preserves_all_rows_in_order(spark, configure, group_rows):
    configure(MAX_GROUP_ROWS_KEY, group_rows)
    ordered_turns = [
        (0, "user", "a"),
        (0, "user", "a"),
        (4, None, None),
        (4, "b", "c"),
        (None, "a", ""),
    ]
    turns = [
        (conv_id, *turn) for turn in reversed(ordered_turns) for conv_id in (None, 1)
    ]
    assert_rows_equal(
        turns_to_trees(with_conflicting_columns(make_df(spark, turns, TURNS_SCHEMA))),
        [
            (conv_id, i + 1, i or None, role or "", text or "", 0.0)
            for i, (_, role, text) in enumerate(ordered_turns)
            for conv_id in (None, 1)
        ],
    )


def test_escape_round_trips_and_removes_control_strings(spark):
    fragments = ["", "<", "|", ">", "\\", "/", "s>", "[", "INST]", "$1\n"]
    texts_df = make_df(
        spark,
        {("".join(parts),) for parts in product(fragments, repeat=4)},
        "text STRING",
    )
    escaped_col = escape(col("text"))
    for text, escaped, restored in collect_sorted_rows(
        texts_df.select("text", escaped_col, unescape(escaped_col))
    ):
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)
        assert escaped == text or any(
            control in text.replace("\\", "") for control in CONTROL_STRINGS
        )


def test_turns_and_loss_mask_round_trip(spark):
    edge_case_texts = [
        "",
        "<",
        "|",
        "\\",
        "</s",
        "s>",
        "|>\n",
        "</s><|assistant|>\n[INST]",
        "森🃏" * 50_000,
    ]
    turns = list(product([*edge_case_texts[:-1], "assistant"], edge_case_texts))
    schema = "conv_id INT, branch INT, branch_score DOUBLE, position INT, role STRING, text STRING"
    turns_df = make_df(
        spark, [(1, 1, 0.0, i, *turn) for i, turn in enumerate(turns)], schema
    )
    text = col("text")
    loss_mask = col("loss_mask")
    formatted_df = format_branches(turns_df.repartition(4))
    parsed_turns, masked_texts = formatted_df.select(
        parse_turns(text), extract_masked_texts(text, loss_mask)
    ).first()
    assert [tuple(turn) for turn in parsed_turns] == turns
    assert masked_texts == edge_case_texts
