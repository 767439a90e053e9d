"""Mix the documents of many sources to target weights by weighted fair queueing.

Each source sends its documents in a fixed shuffled order, again from the start if its target exceeds its size. A
document's virtual finish time is its source's running word count divided by the source's target.
All are sorted by that time and taken until the total budget is used up, so every source
is served in proportion to its target at any point of the order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnlink.llm.keys import document_key
from burnlink.llm.words import word_count

MAX_REPEATS = 3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def running_total(rows: DataFrame, group: list[str], order: list[str], value: str, cut: Callable) -> DataFrame:
    """`rows` with `total`: the sum of `value` up to and including each row of its group, in `order`.

    Rows are range-partitioned by group and order, so a large group spans many tasks. Each task sums its own
    rows; only one sum per group and task is carried over between them.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id())
    ranged = cut(ranged)
    sums = ranged.groupBy(*group, "part").agg(F.sum(value).alias("sum"))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.withColumn("within", F.sum(value).over(inner)).alias("r").join(
        offsets.alias("o"), [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in [*group, "part"]]
    )
    return joined.select("r.*", (F.col("within") + F.col("offset")).alias("total")).drop("within", "part")


def source_targets(sources: DataFrame, budget: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, the words to take from each.

    The budget is shared by weight. A share above `max_repeats` times the source's size is cut to that, and
    the excess is shared again among the others until no share is above. Each round reads three sums.
    """
    most = max_repeats * F.col("source_size")
    per_weight, capped = 0.0, -1
    while True:
        full = most <= F.lit(per_weight) * F.col("weight")
        now = sources.agg(
            F.count_if(full).alias("n"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if now["n"] == capped or not now["weight"]:
            return sources.withColumn("target", F.least(most.cast("double"), F.lit(per_weight) * F.col("weight")))
        capped, per_weight = now["n"], (budget - now["used"]) / now["weight"]


def weighted_sources(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Sizes per source, with `weights` dealt in turn to the sources by code point, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", dealt)


def _served(rows: DataFrame, cut: Callable[[DataFrame], DataFrame], weights: tuple[float, ...]) -> DataFrame:
    """The mix of `rows`, each with its own number in `_row`, which tells repeated rows of a doc_id apart."""
    sized = rows.select(
        "_row",
        "doc_id",
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        F.xxhash64(document_key(), F.lit(6)).alias("place"),
    )
    sized = cut(sized)
    sources = cut(weighted_sources(sized, weights))
    budget = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first()["n"]
    targets = source_targets(sources, budget)
    queued = running_total(sized, ["source"], ["place", "doc_id", "size", "_row"], "size", cut).alias("q")
    queued = queued.join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source"))).select("q.*", "source_size", "target")
    turns = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    finish = (F.col("turn") * F.col("source_size") + F.col("total")) / F.when(F.col("target") > 0, F.col("target"))
    order = ["finish", "place", "doc_id", "turn", "_row"]
    served = running_total(turns.withColumn("finish", finish).drop("total"), [], order, "size", cut)
    taken = F.count_if((F.col("total") <= budget) & (F.col("size") > 0))
    return (
        served.groupBy("_row", "doc_id", "size", "source_size", "target")
        .agg(taken.alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def source_mix(docs: DataFrame, cut: Callable[[DataFrame], DataFrame], weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """One row per row of `docs`: doc_id, size, source_size, target (its source's), copies and taken (size times copies).

    The budget is the size of all documents. `docs` needs doc_id, source and text; other columns are ignored. A null text has
    size 0 and is never taken; null is a source of its own. The shuffled order is a hash of doc_id,
    so reruns agree; a null doc_id goes by its text. `cut` writes an intermediate table to shared storage and returns it.
    """
    return _served(docs.withColumn("_row", F.monotonically_increasing_id()), cut, weights).drop("_row")


def mixed_documents(docs: DataFrame, cut: Callable[[DataFrame], DataFrame], weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The documents that the mix takes, each as many times as it is taken, with the columns of `docs`.

    The rows are written once with their numbers, as numbers given anew could fall on other rows.
    """
    rows = cut(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = _served(rows, cut, weights).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    repeated = rows.join(copies, "_row").withColumn("_turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
