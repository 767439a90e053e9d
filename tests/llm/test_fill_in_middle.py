"""Fill-in-the-middle against plain slicing by lines, and its round trip."""

import hashlib
import random
import re

import pytest

from burnlink.llm.fill_in_middle import Units, middle_last, middle_last_digests, restored_text
from burnlink.llm.wavelet_matrix import WaveletMatrix

LINES = re.compile(r"[^\n]*\n|[^\n]+")
ODD = [None, "", "\n", "\n\n\n", "one line", "a\nb", "tail\n", "é\n🙂🙂\n日本\n", "holds <M>\nitself\n", "<P\n>\n", "x\n" * 5000, "long " * 50_000]


def random_texts(n):
    rng = random.Random(n)
    return ["".join(rng.choices("ab \n.🙂", k=rng.randrange(200))) for _ in range(n)]


def test_ranks():
    import numpy as np

    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    for end in (0, 1, 63, 64, 65, 500, 1000):
        assert [matrix.rank(s, end) for s in range(8)] == [int((symbols[:end] == s).sum()) for s in range(8)]
    assert WaveletMatrix(symbols[:0], 3).rank(2, 0) == 0


@pytest.mark.parametrize(("unit", "pattern"), [("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^\n ]*[\n ]|[^\n ]+"), ("clause", r"[^\n.]*[\n.]|[^\n.]+")])
def test_units_end_where_a_pattern_says(unit, pattern):
    for text in random_texts(150):
        pieces, units = re.findall(pattern, text), Units(text, unit)
        assert units.count == len(pieces)
        assert [units.after(k) for k in range(len(pieces) + 1)] == [len("".join(pieces[:k])) for k in range(len(pieces) + 1)]


def expected(doc_id, text):
    text = text or ""
    told = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(told[k : k + 8], 16) for k in (0, 8, 16, 24)]
    lines = LINES.findall(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents(spark):
    texts = [*ODD, *random_texts(300)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, draw string, n int")
    formatted = middle_last(docs)
    found = {row["doc_id"]: tuple(row)[1:] for row in formatted.collect()}
    assert found == {i: expected(i, t) for i, t in enumerate(texts)}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    told = {row["doc_id"]: (row["output_sha256"], row["restored_sha256"]) for row in middle_last_digests(formatted).collect()}
    assert told == {i: (digest(found[i][-1]), digest(t)) for i, t in enumerate(texts)}


def test_shares_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(i, f"a{i}\nb\n") for i in range(1000)], "doc_id long, text string")
    some = middle_last(docs, percent=30, spm_percent=0)
    assert 230 < some.where("form = 'psm'").count() < 370 and some.where("form = 'spm'").count() == 0
    assert some.select("doc_id", restored_text().alias("text")).exceptAll(docs).count() == 0
    odd = spark.createDataFrame([(None, "a\nb\nc\n"), (None, "a\nb\nc\n"), (5, "a\nb"), (5, "a\nb")], docs.schema)
    rows = [tuple(row) for row in middle_last(odd).collect()]
    assert len(rows) == 4 and len(set(rows)) == 2
    assert middle_last(docs.where("false")).count() == 0
