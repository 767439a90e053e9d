"""The trie of conversation openings against plain sets of members, on small invented conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from burnlink.llm.prefix_trie import prefix_trie
from burnlink.llm.radix_tree import RadixTree
from burnlink.session import reliable_checkpoint

SCHEMA = "conv_id long, turn int, role string, text string, key string, words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EMPTY = hashlib.sha256(b"").hexdigest()


def expected(rows, without_turns=()):
    told = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text, *_ in rows:
        told[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple((role, text) for _, _, role, text in sorted(turns)) for c, turns in told.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(told.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(told[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        numbers = (len(members[node]), len(children[node]), leaves[node], saved[node])
        nodes.add((members[node][0], len(node), parent, *numbers, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def found(spark, rows, without_turns=()):
    turns = spark.createDataFrame([(*row, "k", 1) for row in rows], SCHEMA).repartition(5)
    none = spark.createDataFrame([(c,) for c in without_turns], "conv_id long")
    got = [tuple(row) for row in prefix_trie(turns, reliable_checkpoint(spark), none).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_shared_openings(spark):
    """Most conversations start alike, many are equal, and some are the start of another."""
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi there", "a b c", "", "ja"])) for c in range(400) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "system", "the same opening") for c in range(1000, 1300) for t in range(c % 4)]
    rows += [(2000, t, "user", "long" if t < 120 else f"turn {t}") for t in range(300)] + [(2001, t, "user", "long") for t in range(150)]
    idle = [c for c in range(1000, 1300) if c % 4 == 0]
    assert found(spark, rows, idle) == expected(rows, idle)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "", " x\x0by "), (2, None, "", ""), (2, 0, None, " x\x0by "), (2, 0, None, " x\x0by "), (3, 5, "a", "bc"), (4, 5, "ab", "c")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, [*rows, (None, 1, "user", "no conversation")]) == expected(rows)
    assert found(spark, []) == set()
    assert found(spark, [], [9, 5]) == {(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,9").hexdigest())}
    assert found(spark, [(7, 0, "user", "one")]) == {(7, 0, None, 1, 1, 1, 0, EMPTY), (7, 1, 7, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())}


@pytest.mark.parametrize("first_bytes", [3, 16, 17, 48, 49, 256])
def test_radix_tree_keeps_every_key(first_bytes):
    """Nodes of every layout, with keys that are the start of others."""
    rng = random.Random(first_bytes)
    keys = {bytes([rng.randrange(first_bytes), *rng.choices(range(3), k=rng.randrange(6))]) for _ in range(2000)} | {b""}
    tree = RadixTree()
    for key in keys:
        assert tree.node(key).value is None
        tree.node(key).value = key
    assert all(tree.node(key).value == key for key in keys)
    ends = [(node.value, end) for node, end in tree.bottom_up() if node.value is not None]
    assert sorted(value for value, _ in ends) == sorted(keys) and all(len(value) == end for value, end in ends)
    place = {value: i for i, (value, _) in enumerate(ends)}
    assert all(place[key] < place[key[:-1]] for key in keys if key[:-1] in keys and key)
