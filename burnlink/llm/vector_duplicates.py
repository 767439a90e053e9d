"""Near-duplicate vectors by counting collisions along many one-dimensional projections.

Every vector is projected on 4,096 random lines. On each line the vectors are sorted by position;
a vector is looked up on the 16 lines where it lies furthest out, as few others lie there. Two vectors
collide on a line if it is among the 16 of both and the other lies in the window centred on the one. Pairs with
enough collisions are verified by their exact cosine. The count needed comes from a
simulation of pairs right at the cosine threshold (`collisions_needed`): the highest that
still finds 99.8 % of them. A pair at a cosine of 0.93 collides on 8 lines on average and has to on 3. Of
unrelated pairs, 6 % collide on some line but hardly any on 3, so the count spares their verification.

A group of close vectors is compared block by block inside tasks, which return link counts and
one edge per vector, never the pairs. With many more vectors per label, raise `LINES` in proportion to
keep the lists on each line short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.llm.blocks import matrix, paired_blocks, sorted_groups
from burnlink.llm.shingles import list_column
from burnlink.operators.components import connected_components

LINES = 4096
OUTERMOST = 16
WINDOW = 0.5
RECALL = 0.998
PAIRS_AT_ONCE = 20_000


@lru_cache(maxsize=4)
def lines(dimension: int) -> np.ndarray:
    """The random lines for vectors of one dimension, as columns."""
    return np.random.default_rng(dimension).standard_normal((dimension, LINES), np.float32)


def outermost(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector, the lines where it lies furthest out and its positions there."""
    position = unit.astype(np.float32) @ lines(unit.shape[1])
    top = np.argpartition(position, -OUTERMOST, axis=1)[:, -OUTERMOST:]
    return top.astype(np.int64), np.take_along_axis(position, top, axis=1).astype(np.float64)


def collisions(line_a, at_a, line_b, at_b) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of rows: the number of lines on which they collide, and the first such line."""
    hit = (line_a[:, :, None] == line_b[:, None, :]) & (np.abs(at_a[:, :, None] - at_b[:, None, :]) <= WINDOW)
    own = hit.any(axis=2)
    return own.sum(axis=1), np.where(own, line_a, LINES).min(axis=1)


@lru_cache(maxsize=4)
def collisions_needed(dimension: int, cosine: float) -> int:
    """The highest count that at least `RECALL` of simulated pairs with exactly this cosine reach.

    Raises a ValueError if that is zero, as too many such pairs would never meet on any line.
    """
    random = np.random.default_rng(7)
    a, b = (random.standard_normal((2000, dimension)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    count, _ = collisions(*outermost(a), *outermost(b))
    needed = int(np.quantile(count, 1 - RECALL, method="lower"))
    if needed < 1:
        raise ValueError(f"Under {RECALL:.1%} of the pairs at a cosine of {cosine} collide on any line; raise OUTERMOST or WINDOW")
    return needed


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision at length 1, scaled first so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds `line` and `at`, the outermost lines and positions, to batches of usable vectors."""
    for batch in batches:
        rows = [np.asarray(v.as_py(), np.float64) for v in batch.column("vector")]
        line: list = [None] * len(rows)
        at: list = [None] * len(rows)
        for size in {len(r) for r in rows}:
            same = [i for i, r in enumerate(rows) if len(r) == size]
            for start in range(0, len(same), 1024):
                some = same[start : start + 1024]
                for i, top, position in zip(some, *outermost(unit_rows(np.stack([rows[i] for i in some])))):
                    line[i], at[i] = top, position
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, list_column(line, pa.int64()), list_column(at, pa.float64())], [*batch.schema.names, "line", "at"]
        )


def _joined(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For rows 0..n-1 with links (i, j): the smallest row that each one is connected with."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[i], least[j])
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        least = least[least]
        if np.array_equal(before, least):
            return least


def link_rows(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function: link counts and one edge for the vectors of each pair of blocks on a line."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["label", "size", "on", "low", "high"]):
            group = group.sort_by("vec_id")
            size, on = group.column("size")[0].as_py(), group.column("on")[0].as_py()
            ids, own, copies = (group.column(c).to_numpy() for c in ("vec_id", "own", "copies"))
            unit = unit_rows(matrix(group.column("vector"), size).astype(np.float64))
            line, at = matrix(group.column("line"), OUTERMOST), matrix(group.column("at"), OUTERMOST)
            here = at[np.arange(len(ids)), (line == on).argmax(axis=1)]
            low, high = (np.flatnonzero(own == group.column(c)[0].as_py()) for c in ("low", "high"))
            within = group.column("low")[0] == group.column("high")[0]
            high = high[np.argsort(here[high], kind="stable")]
            start = np.searchsorted(here[high], here[low] - WINDOW, "left")
            width = np.searchsorted(here[high], here[low] + WINDOW, "right") - start
            found = []
            step = max(1, PAIRS_AT_ONCE // max(1, len(high)))
            for k in range(0, len(low), step):
                n = width[k : k + step]
                i = np.repeat(low[k : k + step], n)
                j = high[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[k : k + step], n)]
                i, j = (i[i < j], j[i < j]) if within else (i, j)
                count, first = collisions(line[i], at[i], line[j], at[j])
                met = (count >= collisions_needed(size, cosine)) & (first == on)
                i, j = i[met], j[met]
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                found.append((i[near], j[near]))
            i, j = (np.concatenate(side) for side in zip(*found))
            if len(i):
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                some = np.flatnonzero(links)
                edge = ids[_joined(len(ids), i, j)[some]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(edge)], ["vec_id", "links", "near"]
                )

    return linked


def vector_duplicates(vectors: DataFrame, cut: Callable[[DataFrame], DataFrame], cosine: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors linked directly), component_id and kept.

    `vectors` needs vec_id, embedding and label; other columns are ignored. Only vectors of the same non-null
    label and length are compared. One that is null, empty or zero, or holds a null, NaN or infinite
    component, links with nothing and stays. Equal vectors are compared once and counted as often
    as they occur. `cut` writes an intermediate table to shared storage and returns it.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), numbers.alias("vector"))
    sound = rows.where(F.col("label").isNotNull() & usable)
    classes = sound.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    placed = cut(
        classes.select("vec_id", "label", "copies", F.size("vector").cast("long").alias("size"), "vector").mapInArrow(
            line_rows, "vec_id long, label long, copies long, size long, vector array<double>, line array<long>, at array<double>"
        )
    )
    on_lines = placed.withColumn("on", F.explode("line"))
    dealt = paired_blocks(on_lines, ["label", "size", "on"], "vec_id")
    found = cut(dealt.mapInArrow(link_rows(cosine), "vec_id long, links long, near long"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")), cut)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    per_class = (
        placed.select("vec_id", "label", "vector", "copies")
        .join(links, "vec_id", "left")
        .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("rep", "vec_id").alias("part"),
        )
    )
    return (
        rows.withColumn("label", F.when(usable, F.col("label")))
        .join(per_class, ["label", "vector"], "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("part", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
