"""Connected components of an edge list, as rounds of joins and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, rep) for every node with an edge: `rep` is the smallest node of its component.

    `edges` has columns a and b; direction, repeats and self loops don't matter.
    Each round, every node moves to the first node of its closed neighbourhood
    and the edges between different targets remain. The order changes with the round (by id,
    then by a fresh hash), so the edges shrink by a constant factor on average, whatever the
    graph looks like, and the loop ends when none is left. `cut` writes a table
    and returns it without lineage. A node with very many edges reaches the
    aggregate as one row per task and the joins as a skewed key that adaptive
    execution splits.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = cut(both.where(F.col("a") != F.col("b")).distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(steps)

        def placed(name: str, turn=turn):
            place = F.xxhash64(F.col(name), F.lit(turn)) if turn else F.lit(0).cast("long")
            return F.struct(place.alias("place"), F.col(name).alias("node"))

        first = links.groupBy("a").agg(F.min(placed("b")).alias("first"))
        step = cut(first.select(F.col("a").alias("node"), F.least(placed("a"), F.col("first"))["node"].alias("rep")))
        left = step.select(F.col("node").alias("a"), F.col("rep").alias("rep_a"))
        right = step.select(F.col("node").alias("b"), F.col("rep").alias("rep_b"))
        moved = links.join(left, "a").join(right, "b").where(F.col("rep_a") != F.col("rep_b"))
        links = cut(moved.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).distinct())
        steps.append(step)
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("rep"))
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("node").alias("rep"), F.col("rep").alias("last"))
        labels = steps.pop().join(later, "rep", "left").select("node", F.coalesce("last", "rep").alias("rep"))
    labels = cut(labels)
    smallest = labels.groupBy("rep").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "rep").select("node", F.col("smallest").alias("rep"))
