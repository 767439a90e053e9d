"""Near-duplicate documents and vectors against brute force, on small invented rows."""

import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from burnlink.llm.near_duplicates import most_different, near_duplicates, nearest_tree, possibly_among
from burnlink.llm.shingles import shingle_set
from burnlink.llm.vector_duplicates import collisions, collisions_needed, outermost, unit_rows, vector_duplicates
from burnlink.operators.components import connected_components
from burnlink.session import reliable_checkpoint


def components(ids, links):
    """The smallest id that each id reaches over the links."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def edited(rng, words, share):
    return [w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in words]


@pytest.fixture(scope="module")
def texts():
    """A large group of copies with few edits each, smaller groups, and odd texts."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    rows = [" ".join(edited(rng, base, rng.choice([0.0, 0.01, 0.02, 0.04]))) for _ in range(60)]
    for _ in range(15):
        other = [f"v{rng.randrange(5000)}" for _ in range(rng.randrange(5, 200))]
        rows += [" ".join(other), " \n".join(other).upper(), " ".join(edited(rng, other, 0.01))]
    rows += [None, "", " \t\n", "one two", "One  two", "two one", "a b c d e", "a b c d", "x " * 3000, "x " * 2000]
    return list(enumerate(rows))


def test_documents_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in texts], "doc_id long, text string, key string, a int")
    found = {r["doc_id"]: r for r in near_duplicates(docs.repartition(5), reliable_checkpoint(spark)).collect()}
    sets = {i: set(shingle_set(t).tolist()) for i, t in texts}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 100
    expected = components(sets, links)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["kept"] == (i == expected[i]) and r["n_shingles"] == len(sets[i]) for i, r in found.items())


def test_large_group_of_near_copies_takes_few_pairs(spark):
    """Copies with two edits each, about as similar as a link asks for."""
    rng, n, rows, tables = random.Random(8), 300, [], []
    for i in range(n):
        words = [f"w{k}" for k in range(150)]
        for at in rng.sample(range(150), 2):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))

    def cut(df):
        tables.append(reliable_checkpoint(spark)(df))
        return tables[-1]

    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), cut, 80).collect()
    assert sum(r["kept"] for r in found) < 0.1 * n
    assert max(t.count() for t in tables if t.columns == ["a", "b"]) <= 10 * n


def test_nearest_tree_is_shortest():
    signed = np.random.default_rng(2).integers(0, 4, (40, 256)).astype(np.uint8)
    signed[20:] = np.where(np.arange(256) < 200, signed[20], signed[20:])
    apart = lambda a, b: int((signed[a] != signed[b]).sum())
    links, total = [], 0
    for length, a, b in sorted((apart(a, b), a, b) for a, b in combinations(range(40), 2)):
        least = components(range(40), links)
        if least[a] != least[b]:
            links.append((a, b))
            total += length
    starts, ends, lengths = nearest_tree(signed)
    assert len(set(components(range(40), list(zip(starts.tolist(), ends.tolist()))).values())) == 1
    assert lengths.sum() == total and all(apart(a, b) == n for a, b, n in zip(starts, ends, lengths))
    assert len(nearest_tree(signed[:1])[0]) == 0


def test_corpus_drops_near_copies_from_80_percent(spark):
    """Pairs that share 80 to 85 % of their shingles: the end of the second text is new."""
    rows, n = [], 300
    for i in range(n):
        words = [f"w{i}x{k}" for k in range(204)]
        new = 18 + i % 5
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-new] + [f"n{i}x{k}" for k in range(new)]))]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [2 * i for i in range(n)]
    assert most_different(85) == 58 < most_different(80)


def test_null_ids_among_copies(spark):
    """Rows without an id in a group of copies, as near copies, and as the only copies of a text."""
    a, b = (" ".join(f"{x}{k}" for k in range(200)) for x in "ab")
    rows = [(None, a), (5, a), (3, a), (4, a + " end"), (None, a + " other end"), (None, b), (None, b + " end"), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, reliable_checkpoint(spark)).collect()
    named = {r["doc_id"]: (r["component_id"], r["kept"]) for r in found if r["doc_id"] is not None}
    assert named == {3: (3, True), 4: (3, False), 5: (3, False), 9: (9, True)}
    unnamed = [r for r in found if r["doc_id"] is None]
    assert len(unnamed) == 5 and sorted(r["kept"] for r in unnamed if r["n_shingles"]) == [False, False, False, True]
    assert len(corpus_pipeline.keep_one_copy(spark, docs.where("text is not null"), "").collect()) == 2


def test_corpus_keeps_one_row_per_document(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "other " + text[::-1]), (1, text)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()) == [1, 2]


def test_shingle_sets():
    assert len(shingle_set("a b c d e f")) == 2
    assert np.array_equal(shingle_set("A  b\tC\nd e"), shingle_set("a b c d e"))
    assert len(shingle_set("É b c d e")) == 1 and not np.array_equal(shingle_set("É b c d e"), shingle_set("é b c d e"))
    assert len(shingle_set("a b")) == 1 and len(shingle_set(None)) == len(shingle_set(" ")) == 0


def test_empty_tables(spark):
    cut = reliable_checkpoint(spark)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), cut).count() == 0
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), cut).count() == 0


def test_vectors_match_brute_force(spark):
    """Groups around shared centres, exact copies, scaled copies, and vectors that can't be compared."""
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((40, 32))
    rows = []
    for i in range(600):
        vector = centres[i % 40] + rng.standard_normal(32) * rng.choice([0.02, 0.2, 0.3])
        rows.append((i, [float(np.float32(x)) for x in vector], int(i % 3)))
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], 0), (1002, [2 * x for x in rows[0][1]], 0), (1003, rows[0][1], None)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "vec_id long, embedding array<float>, label int, line string, low int")
    found = {r["vec_id"]: r for r in vector_duplicates(table, reliable_checkpoint(spark)).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 1003}
    links = [(a, b) for a, b in combinations(sound, 2) if sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.93]
    true = {(a, b) for a, b in links}
    n_links = {i: 0 for i in found}
    for a, b in true:
        n_links[a] += 1
        n_links[b] += 1
    missed = sum(n_links[i] - found[i]["n_links"] for i in found)
    assert len(found) == len(rows) and 0 <= missed <= 0.01 * 2 * len(true)
    expected = components(found, links)
    assert np.mean([found[i]["component_id"] == expected[i] for i in found]) > 0.99
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (1003, 2000, 2001, 2002, 2003, 2004, 2005))


def test_collision_count_is_calibrated():
    assert 3 <= collisions_needed(64, 0.93) <= collisions_needed(64, 0.99)


@pytest.mark.parametrize("dimension", [64, 256])
def test_count_spares_unrelated_pairs_that_meet(dimension):
    a, b = (unit_rows(side) for side in np.random.default_rng(5).standard_normal((2, 2000, dimension)))
    count, _ = collisions(*outermost(a), *outermost(b))
    assert (count > 0).sum() > 50
    assert (count >= collisions_needed(dimension, 0.93)).sum() <= 0.05 * (count > 0).sum()


def test_vectors_just_above_the_threshold_are_found(spark):
    """Pairs at a cosine of 0.93 to 0.94, each far from all others."""
    rng = np.random.default_rng(21)
    a, b = rng.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = rng.uniform(0.9301, 0.94, (3000, 1))
    b = cosine * a + np.sqrt(1 - cosine**2) * b
    rows = [(2 * i + k, v.tolist(), i % 10) for i, pair in enumerate(zip(a, b)) for k, v in enumerate(pair)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert vector_duplicates(table, reliable_checkpoint(spark)).where("n_links = 1").count() >= 0.995 * len(rows)


def test_too_few_collisions_are_an_error():
    with pytest.raises(ValueError, match="OUTERMOST"):
        collisions_needed(64, 0.5)


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_of_any_shape(spark, shape):
    rng = random.Random(3)
    edges = {
        "chain": [(i, i + 1) for i in range(150)],
        "star": [(500, i) for i in range(400)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(150)],
    }[shape]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), reliable_checkpoint(spark))
    assert {r["node"]: r["rep"] for r in found.collect()} == {n: c for n, c in components({n for e in edges for n in e}, edges).items() if n in nodes}


def test_few_rows_are_possible_besides_those_wanted(spark):
    rows = spark.range(-10_000, 40_000)
    wanted = rows.where("id % 10 = 0")
    found = {r[0] for r in possibly_among(rows, wanted, "id").where("_possible").collect()}
    assert found >= {r[0] for r in wanted.collect()} and len(found) < 10_000
    assert possibly_among(rows, wanted.where("false"), "id").where("_possible").count() == 0
