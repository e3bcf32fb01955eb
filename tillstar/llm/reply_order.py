"""Compute the threaded message order for conversations of any size.

Thread order is a preorder traversal of the reply tree, visiting earlier replies first. The tree's
Euler tour is stored as a linked list in which each step points to its predecessor, and pointer
jumping ranks the list in a logarithmic number of joins (Tarjan and Vishkin, 1985). Each step has
at most one successor, so the joins are not skewed, and full paths are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordered import ordered_groups
from tillstar.operators.skew import equi_join, lookup_join
from tillstar.sources.frames import union_all
from tillstar.sources.scratch import materialize

MESSAGE_KEYS = ["conv_id", "number"]


def compute_thread_positions(replies: DataFrame) -> DataFrame:
    """Compute the 0-based `position` and `depth` of each (`conv_id`, `number`, `parent`) row.

    Messages are numbered from 1 within a conversation. The first has parent 0, and every other
    parent must be an earlier message. Conversations with no branches skip the Euler tour.
    """
    has_branches = F.bool_or(F.col("parent") != F.col("number") - 1)
    sizes = replies.groupBy("conv_id").agg(
        F.when(has_branches, 2 * F.count("*")).alias("steps")
    )
    with_sizes = materialize(
        lookup_join(replies, materialize(sizes), ["conv_id"], null_safe=True)
    )
    index = F.col("number") - 1
    results = [
        with_sizes.where("steps IS NULL").select(
            *MESSAGE_KEYS, *_position(index, index)
        )
    ]

    max_steps = with_sizes.agg(F.max("steps")).first()[0] or 0
    tour = _build_euler_tour(with_sizes.where("steps IS NOT NULL"))
    jump_distance = 1
    while jump_distance < max_steps:
        tour = materialize(_pointer_jump(tour))
        jump_distance = 2 * jump_distance
        ranked = tour.where((F.col("steps") <= jump_distance) & (F.col("step") > 0))
        position_cols = _position(F.col("entered") - 1, F.col("level") - 1)
        results.append(
            ranked.select("conv_id", F.col("step").alias("number"), *position_cols)
        )
        tour = tour.where(F.col("steps") > jump_distance)
    return union_all(results)


def _position(position: Column, depth: Column) -> list[Column]:
    return [position.alias("position"), depth.alias("depth")]


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build two tour steps per message: an entry step (`number`) and an exit step (`-number`)."""
    number = F.col("number")
    siblings = ordered_groups(replies, ["conv_id", "parent"], ["number"])
    last_replies = replies.groupBy("conv_id", F.col("parent").alias("number")).agg(
        F.max("number").alias("last_reply")
    )
    tree = siblings.with_previous({"elder": number}).rows
    tree = equi_join(tree, last_replies, MESSAGE_KEYS, "left", null_safe=True)

    def build_step(
        step_id: Column, predecessor: Column, entry_count: int, depth_delta: int
    ) -> Column:
        counts = {"entered": entry_count, "level": depth_delta}
        counts = (
            F.lit(count).cast("long").alias(name) for name, count in counts.items()
        )
        return F.struct(step_id.alias("step"), predecessor.alias("before"), *counts)

    entry_step = build_step(number, F.coalesce(-F.col("elder"), "parent"), 1, 1)
    exit_step = build_step(-number, F.coalesce(-F.col("last_reply"), number), 0, -1)
    return materialize(
        tree.select("conv_id", "steps", F.inline(F.array(entry_step, exit_step)))
    )


def _pointer_jump(tour: DataFrame) -> DataFrame:
    """Add the predecessor's counts to each step, then point it at the predecessor's predecessor."""
    predecessors = tour.select(
        "conv_id",
        F.col("step").alias("before"),
        F.struct("before", "entered", "level").alias("at"),
    )
    return equi_join(
        tour, predecessors, ["conv_id", "before"], "left", null_safe=True
    ).select(
        "conv_id",
        "steps",
        "step",
        # Steps that reach the list head get distinct out-of-range pointers to avoid join key skew.
        F.coalesce(F.nullifzero("at.before"), F.col("step") + 2 * F.col("steps")).alias(
            "before"
        ),
        *(
            (F.col(name) + F.zeroifnull(f"at.{name}")).alias(name)
            for name in ("entered", "level")
        ),
    )
