"""Near-duplicate documents: MinHash signatures joined through a multi-index, confirmed on full sets.

1. Documents with equal shingle sets form a class, which its smallest id stands for.
2. A class's signature holds 256 MinHash values of 8 bits. Its first 32 values, with 16 bits each, are split
   into 7 chunks. By the pigeonhole principle, two signatures that differ in up to 13 of those
   32 values agree in some chunk but for one value at most, so a key for every chunk with
   each value left out in turn (32 keys) brings every such pair together.
3. The classes of each key are first joined by a tree of their nearest pairs. What this links is one component;
   then only pairs of different components are enumerated. So a
   group of thousands of near copies costs about as many pairs as it has members.
4. A pair is linked if its full shingle sets confirm it.

At a similarity of 0.80, a pair differs in 6.4 of 32 values on average, and in 3 of 100,000 cases no chunk brings it
together. The bound on all 256 values for a comparison on full sets follows from the similarity asked for
(`most_different`); under one pair in 2,000 exceeds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.llm.blocks import BLOCK_ROWS, matrix, paired_blocks, sorted_groups
from burnlink.llm.keys import document_key
from burnlink.llm.shingles import N_HASHES, list_column, min_hashes, shingle_set
from burnlink.operators.components import connected_components

CHUNKS = [list(c) for c in np.array_split(np.arange(32), 7)]
MASKED = [(c, [v for v in chunk if v != out]) for c, chunk in enumerate(CHUNKS) for out in chunk]
MAX_MISSED = 0.0005
SIGNATURE = "doc_id long, no_id boolean, n_shingles long, same_set binary, keys array<long>, signature array<long>"


def most_different(percent: int) -> int:
    """The number of the 256 values that a pair of this similarity exceeds in under `MAX_MISSED` of all cases."""
    differs = 1 - percent / 100
    exceeded, most = 1.0, -1
    while exceeded >= MAX_MISSED:
        most += 1
        exceeded -= comb(N_HASHES, most) * differs**most * (1 - differs) ** (N_HASHES - most)
    return most


def _index_keys(values: np.ndarray) -> np.ndarray:
    """A key per chunk and left-out value, over 16 bits of each remaining value."""
    lanes = values.astype(np.uint16)
    return np.array(
        [xxhash.xxh3_64_intdigest(lanes[rest].tobytes(), seed=64 * c + i) for i, (c, rest) in enumerate(MASKED)], np.uint64
    ).view(np.int64)


def signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature columns for batches of (doc_id, text, no_id); a text without words has no keys."""
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, same, keys, signatures = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            same.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            values = min_hashes(shingles) if len(shingles) else None
            keys.append(none if values is None else _index_keys(values))
            signatures.append(none if values is None else values.astype(np.uint8).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(2),
                pa.array(sizes, pa.int64()),
                pa.array(same, pa.binary()),
                list_column(keys, pa.int64()),
                list_column(signatures, pa.int64()),
            ],
            ["doc_id", "no_id", "n_shingles", "same_set", "keys", "signature"],
        )


def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle sets for batches of (doc_id, text)."""
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), list_column(sets, pa.int64())], ["doc_id", "shingles"])


def nearest_tree(signed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a shortest tree over the rows of `signed`, as two arrays of row numbers, and how many values each has apart.

    The tree grows by the row nearest to it, so two groups of near copies are joined by their most similar pair.
    """
    n = len(signed)
    ends, starts, apart = (np.zeros(n - 1, np.int64) for _ in range(3))
    least, via = np.full(n, N_HASHES + 1), np.zeros(n, np.int64)
    outside, at = np.arange(1, n), 0
    for step in range(n - 1):
        differ = np.count_nonzero(signed[outside] != signed[at], axis=1)
        closer = outside[differ < least[outside]]
        least[closer], via[closer] = differ[differ < least[outside]], at
        place = least[outside].argmin()
        at = outside[place]
        starts[step], ends[step], apart[step] = via[at], at, least[at]
        outside = np.delete(outside, place)
    return starts, ends, apart


def pairs_nearest(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function: for each key and block, the pairs of its `nearest_tree` with up to `most` values apart."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "block"]):
            ids = group.column("doc_id").to_numpy()
            starts, ends, apart = nearest_tree(matrix(group.column("signature"), 32).view(np.uint8))
            a, b = ids[starts[apart <= most]], ids[ends[apart <= most]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return nearest


def pairs_across(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function: pairs of documents of different parts with up to `most` values apart, for one pair of blocks at a time.

    A pair comes from the first key that its documents share, and from no other.
    """

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "low", "high"]):
            ids, part, own = (group.column(c).to_numpy() for c in ("doc_id", "part", "own"))
            signed = matrix(group.column("signature"), 32).view(np.uint8)
            keys, key = matrix(group.column("keys"), 32), group.column("key")[0].as_py()
            low, high = (np.flatnonzero(own == group.column(c)[0].as_py()) for c in ("low", "high"))
            for at in range(0, len(low), 64):
                rows = low[at : at + 64]
                apart = np.count_nonzero(signed[rows, None] != signed[None, high], axis=2)
                near = (apart <= most) & (part[rows, None] != part[None, high])
                i, j = np.nonzero(near)
                i, j = rows[i], high[j]
                once = keys[i, (keys[i] == keys[j]).argmax(axis=1)] == key
                if group.column("low")[0] == group.column("high")[0]:
                    once &= ids[i] < ids[j]
                a, b = ids[i[once]], ids[j[once]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return across


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least `percent` % of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
        .select("a", "b")
    )


def possibly_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """`rows` with `_possible`, which is true for each row whose `key` is in the table `ids`, and for few others.

    Each id sets one of 16 bits per id, which are broadcast. An exact join then has to shuffle the possible rows only.
    """
    place = F.pmod(F.xxhash64(key), F.lit(max(16 * ids.count(), 1))) + 1
    spot = {"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)}
    marked = ids.withColumns(spot).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marked"))
    byte = F.conv(F.hex(F.substring("_marked", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumns(spot).join(F.broadcast(marked), "_bucket", "left").withColumn("_possible", found).drop("_bucket", "_bit", "_marked")


def near_duplicates(docs: DataFrame, cut: Callable[[DataFrame], DataFrame], percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept.

    `docs` needs doc_id and text; other columns are ignored. A null or empty text has no shingles and stays
    alone; repeated rows of one doc_id come back as often as they went in. A row with a null doc_id is compared like any
    other under its `document_key`, which component_id shows if no smaller id is linked. `cut` writes
    an intermediate table to shared storage and returns it. `percent` is the least
    similarity that links; the index is made for 80 and above.
    """
    texts = docs.select(document_key().alias("doc_id"), "text")
    found = cut(docs.select(document_key().alias("doc_id"), "text", F.col("doc_id").isNull().alias("no_id")).mapInArrow(signature_rows, SIGNATURE))
    worded = found.where("n_shingles > 0")
    first = worded.groupBy("same_set").agg(F.min(F.struct("doc_id", "keys", "signature")).alias("first"))
    classes = cut(first.select("same_set", "first.*"))
    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / BLOCK_ROWS).cast("long"))
    met = cut(keyed.join(sizes, "key").select("key", "doc_id", block.alias("block")))

    wanted = cut(met.select("doc_id").distinct())
    possible = possibly_among(texts, wanted, "doc_id").where("_possible").drop("_possible")
    sets = cut(possible.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(shingle_rows, "doc_id long, shingles array<long>"))

    most = most_different(percent)
    signed = met.join(classes.select("doc_id", "signature"), "doc_id").repartition("key", "block").sortWithinPartitions("key", "block")
    nearest = cut(signed.mapInArrow(pairs_nearest(most), "a long, b long").distinct())
    links = cut(_confirmed(nearest, sets, percent))
    part = cut(connected_components(links, cut))

    labelled = met.select("key", "doc_id").join(part.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = cut(labelled.select("key", "doc_id", F.coalesce("rep", "doc_id").alias("part")))
    parts = labelled.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    mixed = labelled.join(parts.where("low < high").select("key"), "key").join(classes.drop("same_set"), "doc_id")
    across = paired_blocks(mixed, ["key"], "doc_id").mapInArrow(pairs_across(most), "a long, b long")
    further = cut(_confirmed(across, sets, percent))
    whole = connected_components(links.unionByName(further), cut)

    members = worded.select("doc_id", "no_id", "n_shingles", "same_set").join(
        classes.select("same_set", F.col("doc_id").alias("node")), "same_set"
    ).join(whole, "node", "left").select("doc_id", "no_id", "n_shingles", F.coalesce("rep", "node").alias("component_id"))
    alone = found.where("n_shingles = 0").select("doc_id", "no_id", "n_shingles", F.col("doc_id").alias("component_id"))
    kept = F.col("doc_id") == F.col("component_id")
    return members.unionByName(alone).select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_shingles", "component_id", kept.alias("kept")
    )
