"""Select the best root-to-leaf branches of reply trees using pointer jumping (binary lifting).

Each jump table maps a message to its ancestor 1, 2, 4, ... steps up and is built by self-joining
the previous table, so a tree of depth ``d`` takes ``log d`` joins. The last table holds aggregates
for every root-to-leaf path; only the selected paths are then expanded, using the same jump tables.
Message text is excluded from these joins, and only built-in Spark functions are used.

Every iteration, in both directions, is materialized. Adaptive query execution replans after each
stage, so a single plan over all levels would take memory and time quadratic in their number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from deckwise.llm.frames import materialize, materialize_append
from deckwise.scale.ordered import with_row_number
from deckwise.scale.top import top_k_per_group

_MESSAGE_KEY = ["tree", "message_id"]


def turns_to_trees(turns: DataFrame) -> DataFrame:
    """Convert a flat ``(conv_id, turn, role, text)`` log to trees where each row replies to the
    previous one. All rows are kept: null turns sort last, and ties are broken by role, then text.
    """
    keyed_turns = turns.select(
        struct("conv_id").alias("tree"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    order_by = [asc_nulls_last("turn"), col("role"), col("text")]
    return with_row_number(keyed_turns, ["tree"], order_by, "message_id").selectExpr(
        "tree.conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``per_tree`` root-to-leaf paths of each ``conv_id``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by highest mean score, then greatest length, then
    smallest leaf id. The result has ``conv_id``, ``branch`` (the rank), ``branch_score``,
    ``position`` (0 at the root), ``role`` and ``text``.

    Null and NaN scores count as 0, and a null ``conv_id`` forms its own group. A message whose
    parent is null or missing is a root. Duplicate ids keep the highest-scoring row. Messages with a
    null id, or whose ancestry leads into a cycle, are dropped. Empty input returns no rows.
    """
    nodes = materialize(
        messages.filter("message_id IS NOT NULL")
        .select(
            struct("conv_id").alias("tree"),
            "message_id",
            struct(
                expr("coalesce(nanvl(double(score), 0), 0) AS score"),
                "parent_id",
                "role",
                "text",
            ).alias("content"),
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max("content").alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )
    jump_tables, root_paths = _build_jump_tables(nodes)
    parents = nodes.selectExpr("tree", "parent_id AS message_id").distinct()
    leaf_paths = root_paths.join(parents, _MESSAGE_KEY, "anti").withColumn(
        "mean", expr("total / length")
    )
    order_by = [desc("mean"), desc("length"), asc("message_id")]
    path_nodes = top_k_per_group(
        leaf_paths, order_by, per_tree, per=["tree"]
    ).selectExpr(
        *_MESSAGE_KEY,
        "rank AS branch",
        "mean AS branch_score",
        "length - 1 AS position",
    )
    for level in reversed(range(len(jump_tables))):
        path_nodes = _with_ancestors(
            materialize(path_nodes), jump_tables[level], 2**level
        )
    branch_messages = materialize(path_nodes).join(nodes.hint("merge"), _MESSAGE_KEY)
    return branch_messages.select(
        "tree.conv_id", "branch", "branch_score", "position", "role", "text"
    )


def _build_jump_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's jump table, and each message's path ``length`` and ``total`` score.

    A row aggregates ``length`` messages, starting at its own and moving towards the root. ``above``
    is the next ancestor, or null once the root has been reached.
    """
    parent_lookup = nodes.selectExpr(
        "tree", "message_id AS parent_id", "message_id AS above"
    )
    segments = nodes.join(
        parent_lookup.hint("merge"), ["tree", "parent_id"], "left"
    ).selectExpr(*_MESSAGE_KEY, "above", "1L AS length", "score AS total")
    jump_tables = []
    paths = []
    prev_pending_count = None
    while True:
        current_level, all_levels = materialize_append(segments, paths)
        pending = current_level.filter("above IS NOT NULL")
        root_paths = all_levels.filter("above IS NULL")
        pending_count = pending.count()
        # The count falls while any pending message can reach a root. If it stalls, only cycles remain.
        if pending_count in (0, prev_pending_count):
            return jump_tables, root_paths
        jump_tables.append(pending)
        next_segments = pending.union(root_paths).toDF(
            "tree", "above", "next", "more_length", "more_total"
        )
        segments = pending.join(
            next_segments.hint("merge"), ["tree", "above"]
        ).selectExpr(
            *_MESSAGE_KEY,
            "next AS above",
            "length + more_length AS length",
            "total + more_total AS total",
        )
        prev_pending_count = pending_count


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each path node's ancestor ``distance`` steps up, if it has one."""
    node_and_ancestor = array(
        struct("message_id", "position"),
        struct(
            col("above").alias("message_id"), expr(f"position - {distance} AS position")
        ),
    )
    return (
        path_nodes.join(jump_table.hint("merge"), _MESSAGE_KEY, "left")
        .select("tree", "branch", "branch_score", inline(node_and_ancestor))
        .filter("message_id IS NOT NULL")
    )
