"""The prefix trie of conversations: which openings they share, and how many words sharing them saves.

A turn's role and text become an id of 16 bytes, and a conversation the string of its ids. These keys are sorted over
all tasks. Each task puts its run of keys into an adaptive radix tree and reads the trie off it: only depths
at the end of a turn are trie nodes, so a branch inside an id is none, and a compressed path holds several.

Only nodes on the way to a task's first or last key can go on in another task. What a task knows of them is one row for each
of these two keys. A last task puts these rows, two per task, into a tree of the same kind and finishes them.
So an opening that a third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.llm.radix_tree import RadixTree
from burnlink.llm.words import word_count

ID_BYTES = 16
ROWS_AT_ONCE = 10_000
SUMS_NAMES = ("convs", "least", "children", "leaves", "saved")
SUMS = pa.struct([(name, pa.int64()) for name in SUMS_NAMES] + [("ends", pa.list_(pa.int64()))])
FOUND = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("path", pa.binary()), ("parent_path", pa.binary())]
    + [("task", pa.int64()), ("key", pa.binary()), ("words", pa.list_(pa.int64())), ("sums", pa.list_(SUMS))]
)
FOUND_SQL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "path binary, parent_path binary, task long, key binary, words array<long>, "
    "sums array<struct<convs:long,least:long,children:long,leaves:long,saved:long,ends:array<long>>>"
)


@dataclass(slots=True)
class Sums:
    """What is known of a trie node: its members so far, and what lies below it."""

    convs: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: array = field(default_factory=lambda: array("q"))
    digest: Any = None
    # A key below, with its words per turn, and the finished nodes that wait for their parent's conv_id.
    key: bytes = b""
    words: Any = None
    waiting: list[dict] = field(default_factory=list)

    def add(self, other: Sums) -> None:
        self.convs += other.convs
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends.extend(other.ends)
        self.waiting += other.waiting
        if other.words is not None:
            self.key, self.words = other.key, other.words

    def hash_ends(self) -> None:
        """Moves the ids of `ends` into the running digest of all of them, joined by commas."""
        if self.ends:
            joined = ",".join(map(str, self.ends))
            if self.digest is None:
                self.digest = hashlib.sha256(joined.encode())
            else:
                self.digest.update(f",{joined}".encode())
            self.ends = array("q")


def _path(key: bytes, depth: int) -> bytes:
    return hashlib.sha256(key[: depth * ID_BYTES]).digest()


class Trie:
    """Reads trie nodes off a radix tree of keys; `borders` are the keys whose nodes may go on in other tasks."""

    def __init__(self, tree: RadixTree, borders: list[bytes]) -> None:
        self.tree = tree
        self.borders = borders
        self.open: list[dict[int, Sums]] = [{} for _ in borders]

    def finish(self, known: Sums, depth: int) -> tuple[Sums, dict]:
        """The record of a node of which all is known, and what it means to its parent."""
        known.hash_ends()
        leaves = known.leaves if known.children else 1
        saved = known.saved + ((known.convs - 1) * int(known.words[depth - 1]) if depth else 0)
        record = {
            "conv_id": known.least,
            "depth": depth,
            "n_convs": known.convs,
            "n_children": known.children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "ends_sha256": (known.digest or hashlib.sha256()).hexdigest(),
        }
        for child in known.waiting:
            child["parent_conv_id"] = known.least
        return Sums(known.convs, known.least, 1, leaves, saved, key=known.key, words=known.words, waiting=[record]), record

    def nodes(self) -> Iterator[dict]:
        """The records of all finished nodes; what is known of the others stays in `open`."""
        for node, end in self.tree.bottom_up():
            known = Sums()
            for child in node:
                known.add(child.value)
                child.value = None
            start = end - len(node.path)
            for depth in range(end // ID_BYTES, -1, -1):
                if depth * ID_BYTES <= start and end:
                    break
                if depth * ID_BYTES == end and node.value is not None:
                    known.add(node.value)
                    known.digest = node.value.digest
                prefix = known.key[: depth * ID_BYTES]
                border = next((i for i, key in enumerate(self.borders) if key.startswith(prefix)), None)
                waiting = known.waiting
                if border is None:
                    known, record = self.finish(known, depth)
                    if not self.borders:
                        record["path"] = _path(known.key, depth)
                    if not depth:
                        waiting = [*waiting, record]
                else:
                    for child in waiting:
                        child["parent_path"] = _path(known.key, depth)
                    known.waiting = []
                    self.open[border][depth] = known
                    known = Sums(key=known.key, words=known.words)
                yield from waiting
            node.value = known


def _batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(records, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(some, FOUND)


def run_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finished trie nodes of a task's sorted (conv_id, key, words) rows, and a row for its first and its last key."""
    tree, first, last = RadixTree(), None, None
    for batch in batches:
        for conv_id, key, words in zip(*(batch.column(c) for c in ("conv_id", "key", "words"))):
            conv_id, key = conv_id.as_py(), key.as_py()
            node = tree.node(key)
            if node.value is None:
                node.value = Sums(least=conv_id, key=key, words=words.values.to_numpy())
            node.value.convs += 1
            node.value.ends.append(conv_id)
            first, last = first or node.value, node.value
    if first is None:
        return
    ends = list({first.key: first.words, last.key: last.words}.items())
    trie = Trie(tree, [key for key, _ in ends])
    yield from _batches(trie.nodes())
    part = TaskContext.get().partitionId()
    for place, ((key, words), known) in enumerate(zip(ends, trie.open)):
        each = [known.get(depth, Sums()) for depth in range(len(words) + 1)]
        sums = [{name: getattr(x, name) for name in SUMS_NAMES} | {"ends": x.ends.tolist()} for x in each]
        yield pa.RecordBatch.from_pylist([{"task": 2 * part + place, "key": key, "words": words, "sums": sums}], FOUND)


def joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes that lie on the way to the first or last key of any task, from one row for each such key."""
    tree = RadixTree()
    for batch in batches:
        for row in range(batch.num_rows):
            key, words, sums = (batch.column(c)[row].as_py() for c in ("key", "words", "sums"))
            for depth, told in enumerate(sums):
                node = tree.node(key[: depth * ID_BYTES])
                node.value = node.value or Sums()
                node.value.add(Sums(**told | {"ends": array("q", told["ends"])}, key=key, words=words))
                node.value.hash_ends()
    if tree.root.value is not None:
        yield from _batches(Trie(tree, []).nodes())


def conversation_keys(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its key of turn ids, and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            "turn",
            F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary")).alias("id"),
            word_count("text").alias("words"),
        ).alias("told"),
    )
    grouped = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    return grouped.select("conv_id", F.unhex(F.array_join("told.id", "")).alias("key"), F.col("told.words").alias("words"))


def prefix_trie(turns: DataFrame, cut: Callable[[DataFrame], DataFrame], without_turns: DataFrame | None = None) -> DataFrame:
    """One row per trie node, that is per distinct opening of a conversation, from the empty one (depth 0) on.

    conv_id is the smallest conversation that starts so, and parent_conv_id its parent node's (null for the root). n_convs counts
    the conversations that start so, n_children and n_leaves the next nodes and the childless ones in the subtree, and
    saved_tokens the words that needn't be stored or computed again in it. ends_sha256 is a digest of the ids that end here.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns go by number, null first, and equal
    numbers in a fixed order; repeated rows all stay. A null role or text is empty; rows without a conv_id are left
    out. `without_turns` adds conv_ids of conversations that have no turns. Without any conversation there is no
    node. A conversation's ids, not its texts, have to fit in one row. `cut` writes an intermediate table to shared storage and returns it.
    """
    keys = conversation_keys(turns)
    if without_turns is not None:
        none = without_turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(b"").alias("key"), F.array().cast("array<long>").alias("words"))
        keys = keys.unionByName(none)
    runs = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    found = cut(runs.mapInArrow(run_of_keys, FOUND_SQL))
    ends = found.where("task is not null").select("task", "key", "words", "sums").repartition(1).sortWithinPartitions("task")
    top = cut(ends.mapInArrow(joined_runs, FOUND_SQL))
    parents = top.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("up"))
    nodes = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.where("task is null")
    below = inner.where("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("up"))
    return inner.where("parent_path is null").select(nodes).unionByName(below.select(nodes)).unionByName(top.select(nodes))
