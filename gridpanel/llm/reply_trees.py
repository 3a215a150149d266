"""Extract root-to-leaf paths from reply trees with pointer-jumping self-joins.

A tree of depth d takes log2(d) joins to compute each message's depth and cumulative path score.
The same jump tables then expand the selected leaves into all messages on their paths. No row ever
holds a whole path or tree, and text is joined only at the end. Joins are salted when many replies
or paths can share one message as their join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    struct,
    when,
)

from gridpanel.llm.groups import salted_join
from gridpanel.operators.ordering import deduplicate_by_max, number_rows, top_k
from gridpanel.storage.workspace import materialize

# Maximum rows per join key in an unsalted join, where they all go to one task.
SKEW_THRESHOLD = 10_000


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows into linear reply chains.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are ordered
    by role and text. Rows with a null ``conv_id`` form one conversation.
    """
    columns = ("conv_id", "turn", "role", "text")
    numbered = number_rows(
        turns.select(*columns), [], list(map(asc_nulls_last, columns))
    )
    # A first turn's parent id does not exist in its conversation, so that turn becomes a root.
    return numbered.selectExpr(
        "conv_id",
        "position AS message_id",
        "position - 1 AS parent_id",
        "role",
        "text",
        "0D score",
    )


def _node_key(id_col: str) -> Column:
    return struct("conv_id", col(id_col).alias("message_id"))


def _left_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_col: str | None
) -> DataFrame:
    """Left join on ``join_key``, salting by the left side's ``salt_col`` if given."""
    if salt_col:
        return salted_join(left, right, join_key, salt_col, "left")
    return left.join(right, join_key, "left")


def _is_skewed(leaves: DataFrame, crowd: int) -> bool:
    """Return whether any conversation has more than ``crowd`` leaves.

    The leaf count bounds both the paths through a message and its descendants at any one depth.
    """
    return (
        not leaves.groupBy("node.conv_id").count().where(col("count") > crowd).isEmpty()
    )


def _compute_depths_and_jumps(
    nodes: DataFrame, salt_col: str | None
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each rooted node's ``depth`` and ``total``, and jump tables for 1, 2, 4, ... steps.

    During iteration, both columns cover the segment from a node to its ancestor ``up``, exclusive.
    """
    segments = nodes.selectExpr("node", "up", "1L AS depth", "score AS total")
    jump_tables, prev_n_pending = [], None
    while True:
        pending = segments.where("up IS NOT NULL")
        resolved = segments.where("up IS NULL")
        # Each join resolves at least one node as long as any pending node has a root.
        if (n_pending := pending.count()) in (0, prev_n_pending):
            return resolved, jump_tables
        jump_tables.append(pending.select("node", "up"))
        ancestors = segments.toDF("up", "next_up", "more_depth", "more_total")
        extended = _left_join(pending, ancestors, "up", salt_col).selectExpr(
            "node",
            "next_up",
            "depth + coalesce(more_depth, 0)",
            "total + coalesce(more_total, 0)",
        )
        segments = materialize(resolved.union(extended))
        prev_n_pending = n_pending


def select_best_paths(
    messages: DataFrame, branches: int | None = 1, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` root-to-leaf paths (all if None).

    Input rows are (``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text``, ``score``). Each
    output row has its path's 1-based ``rank`` and ``path_score`` (the mean message score), and its
    own 0-based ``position``. Ties go to the longer path, then to the lower leaf id.

    A null score is treated as 0. A message with a null or missing parent is a root. Messages in a
    cycle and their descendants have no root and are dropped. Rows sharing an id, even a null one,
    are deduplicated by highest score. ``crowd`` is the skew threshold: joins are salted if any
    conversation has more leaves than this. It does not affect the result.
    """
    messages = messages.select(
        _node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("up"),
        nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        "role",
        "text",
    )
    nodes = materialize(
        deduplicate_by_max(messages.drop("role", "text"), ["node"], ["score", "up"])
    )
    parents = nodes.selectExpr("up AS node").distinct()
    is_skewed = _is_skewed(nodes.join(parents, "node", "anti"), crowd)
    rooted_nodes, jump_tables = _compute_depths_and_jumps(
        nodes, "node" if is_skewed else None
    )

    leaves = rooted_nodes.join(parents, "node", "anti").selectExpr(
        "total / depth AS path_score", "node", "depth - 1 AS position"
    )
    order_by = [desc("path_score"), desc("position"), "node"]
    path_nodes = top_k(
        leaves, ["node.conv_id"], order_by, 2**31 - 1 if branches is None else branches
    )
    salt_col = "rank" if is_skewed else None
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("node", "position")
        ancestor = expr(f"struct(up AS node, position - {2**level} AS position)")
        expanded = _left_join(path_nodes, jump_table, "node", salt_col).select(
            "rank", "path_score", inline(array(current, ancestor))
        )
        path_nodes = expanded.where("position >= 0")
        # A salted join reads its input twice, so materialize to stop the plan doubling per level.
        path_nodes = materialize(path_nodes) if is_skewed else path_nodes
    unique_messages = deduplicate_by_max(
        messages, ["node"], ["score", "up", "role", "text"]
    )
    return _left_join(path_nodes, unique_messages, "node", salt_col).select(
        "node.conv_id",
        "rank",
        "path_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )
