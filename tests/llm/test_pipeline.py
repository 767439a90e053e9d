"""The corpus pipeline and its stages on small invented documents, odd rows included."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, score int"


@pytest.fixture(scope="module")
def prose():
    """Invented English and German prose; each text differs from all others."""
    rng = random.Random(6)
    common = {"en": "the of and to in is that for".split(), "de": "der die und den von zu mit ist".split()}
    parts = {"en": ["th", "ing", "er", "on", "at"], "de": ["sch", "ung", "ich", "eit", "ü"]}

    def text(lang, n=90):
        word = lambda: rng.choice(common[lang]) if rng.random() < 0.35 else "".join(rng.choices(parts[lang], k=3))
        return " ".join(word() + rng.choice(["", "", "", "", ",", ".\n"]) for _ in range(n))

    return text


@pytest.fixture(scope="module")
def good(prose):
    return [(i, prose(lang := ("en", "de")[i % 2]), lang, ("a", "b", None)[i % 3], 1, "w", 2) for i in range(80)]


JUNK = "12 34 " * 60


def stage(spark, function, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = function(spark, docs, "")
    assert kept.columns[: len(docs.columns)] == docs.columns
    return sorted([tuple(r)[:7] for r in kept.collect()], key=str)


@pytest.mark.parametrize("function", [P.keep_quality, P.keep_known_languages])
def test_filters_judge_rows_not_ids(spark, good, function):
    odd = [(0, JUNK, "en", "a", 1, "w", 2), (None, JUNK, None, None, None, None, None), (None, good[1][1], None, None, None, None, None)]
    empty = [(200, None, "en", "a", 1, "w", 2), (201, "", None, None, None, None, None)]
    repeated = [good[2], good[2]]
    assert stage(spark, function, [*good, *odd, *empty, *repeated]) == sorted([*good, odd[2], *repeated], key=str)
    assert stage(spark, function, []) == []


@pytest.mark.parametrize("function", [P.keep_quality, P.keep_known_languages])
def test_filters_shuffle_no_texts(spark, good, function):
    plan = function(spark, spark.createDataFrame(good, SCHEMA), "")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_one_copy_of_each_group(spark, good, prose):
    """A near copy, an exact copy under another id, and two different texts under one id."""
    near = (300, good[0][1] + " more", *good[0][2:])
    exact = (301, good[1][1], *good[1][2:])
    other = (2, prose("en"), *good[2][2:])
    nulls = [(None, None, None, None, None, None, None), (None, "", None, None, None, None, None), (None, "", None, None, None, None, None)]
    kept = stage(spark, P.keep_one_copy, [*good, near, exact, other, *nulls])
    assert len(kept) == len(good) + 1 + len(nulls)
    assert other in kept and good[2] in kept and all(kept.count(row) == nulls.count(row) for row in nulls)
    assert len({near, good[0]} & set(kept)) == 1 and len({exact, good[1]} & set(kept)) == 1
    assert stage(spark, P.keep_one_copy, []) == []


def test_whole_run(spark, good, tmp_dir):
    """Bad, foreign and repeated rows go; what is left is mixed and tokenized."""
    folder = f"{tmp_dir}/tables"
    rows = [*good, (900, JUNK, "en", "a", 1, "w", 2), (901, None, None, None, None, None, None), (902, good[3][1], *good[3][2:])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    found = P.run(spark, folder).collect()
    by_text = {text for _, text, *_ in good}
    assert found and {r["text"] for r in found} <= by_text and all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in found)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert P.run(spark, f"{tmp_dir}/none").count() == 0
