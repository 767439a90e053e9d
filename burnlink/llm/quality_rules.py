"""Quality rules: basic counts, and how far a document's characters and common words are from its language.

A document becomes two histograms: its characters by class, and its common words. Each language's reference is
the mean histogram of its documents that pass the basic rules. A document is kept if its Jensen-Shannon distance
to the nearest reference is small for both. For common words, small means well below the distance of a text that has
none, such as a table or a list of terms. Short documents scatter more, so the common words count only from 100 words on.
They don't count for a document in a language that has no reference or hardly uses the listed words.

All expressions are built-in functions over single rows; the references are one small aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnlink.llm.words import word_list

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHAR_DISTANCE = 0.30
# Of the distance that a text without any common word has from a reference.
MAX_WORD_SHARE = 0.75
MIN_WORDS_FOR_COMMON = 100
MIN_REFERENCE_SHARE = 0.01
# Of a language's words, so that a text without any common word stands out.
MIN_COMMON_SHARE = 0.2
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was on are as with by at from this be or "
    "le la les de des et un une que qui dans pour est sur pas au avec du en par "
    "der die das und den von zu mit ist auf für nicht ein eine sich dem im auch es "
    "el los las y del se por con para una su al lo como más no pero sus o"
).split()
CHAR_CLASSES = [r"\p{Lu}+", r"\p{L}+", r"\s+", r"\p{Nd}+", r"[.,;:!?'\"()\-]+"]


def _shares(counts: list[Column], total: Column) -> Column:
    """A histogram over `counts` and the rest of `total`, summing to 1."""
    rest = total - reduce(lambda a, b: a + b, counts)
    return F.transform(F.array(*counts, rest), lambda n: n / F.greatest(total, F.lit(1)))


def covered_words(starts: str) -> Column:
    """The number of words that 3-word windows starting at these sorted positions cover."""
    reach = F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3))))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def text_counts(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and both histograms, with the `carried` columns.

    A word repeats if it lies in a 3-word window that occurs twice or more in the text. Windows are sorted by
    hash with their positions, so equal ones are neighbours and long texts take n log n steps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *carried, F.col("lang").cast("string").alias("lang"), text.alias("text")).withColumn("words", word_list("text"))
    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    windows = F.transform(
        starts, lambda w, k: F.struct(F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2)).alias("hash"), k.alias("at"))
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stripped = [F.col("text")]
    for pattern in CHAR_CLASSES:
        stripped.append(F.regexp_replace(stripped[-1], pattern, ""))
    common = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda word: word.isin(COMMON_WORDS))
    rows = rows.select(
        "doc_id",
        *carried,
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.sort_array(windows).alias("windows"),
        lines.alias("lines"),
        F.char_length("text").alias("chars"),
        F.array(*[F.octet_length(F.col("text")) - F.octet_length(F.replace("text", F.lit(c))) for c in SYMBOLS]).alias("symbols"),
        stripped[1].alias("no_capitals"),
        F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")).alias("common"),
    )
    same = lambda w, k: (w["hash"] == F.get("windows", k - 1)["hash"]) | (w["hash"] == F.get("windows", k + 1)["hash"])
    rest = [F.col("no_capitals")]
    for pattern in CHAR_CLASSES[1:]:
        rest.append(F.regexp_replace(rest[-1], pattern, ""))
    rows = rows.select(
        "*",
        F.sort_array(F.transform(F.filter("windows", same), lambda w: w["at"])).alias("repeats"),
        F.array(F.col("chars"), *[F.char_length(r) for r in rest]).alias("left"),
    )
    counts = [F.get("left", F.lit(k)) - F.get("left", F.lit(k + 1)) for k in range(len(CHAR_CLASSES))]
    found = [
        (F.octet_length("common") - F.octet_length(F.replace("common", F.lit(f" {w} ")))) / F.lit(len(w.encode()) + 2)
        for w in COMMON_WORDS
    ]
    return rows.select(
        "doc_id",
        *carried,
        "lang",
        "n_words",
        "word_chars",
        F.aggregate("symbols", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered_words("repeats").alias("n_repeat_words"),
        _shares(counts, F.col("chars")).alias("char_shares"),
        _shares(found, F.greatest("n_words", F.lit(0)).cast("double")).alias("word_shares"),
    )


def base_failed() -> Column:
    """True for a text of under 50 words, or with over half of its words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def language_references(counts: DataFrame) -> list[dict]:
    """Mean histograms per language, over documents that pass the basic rules.

    Only languages with at least 1 % of those documents have one, so there are 100 at most.
    """
    good = counts.where(~base_failed() & F.col("lang").isNotNull())
    mean = lambda name, size: F.array(*[F.avg(F.get(name, F.lit(k))) for k in range(size)]).alias(name)
    per_language = good.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), mean("char_shares", len(CHAR_CLASSES) + 1), mean("word_shares", len(COMMON_WORDS) + 1)
    )
    total = good.count()
    return [row.asDict() for row in per_language.where(F.col("n") >= MIN_REFERENCE_SHARE * total).orderBy("lang").collect()]


def js_distance(shares: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram column from a reference."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        term = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return term(p) + term(q)

    terms = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]), part)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def word_limit(references: list[dict]) -> float:
    """The largest word distance of a kept document: a share of the least that a text without common words can have."""

    def without_common_words(rest: float) -> float:
        far = 1 - rest + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0)
        return math.sqrt(max(far, 0) / 2)

    return MAX_WORD_SHARE * min((without_common_words(r["word_shares"][-1]) for r in references), default=1.0)


def quality_rules(docs: DataFrame, cut: Callable[[DataFrame], DataFrame], carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: its counts, base_failed, char_distance, word_distance and kept.

    `docs` needs doc_id, lang and text; of its other columns the `carried` ones come along. A null or empty text has no words and
    is rejected. A document is compared with the references of all languages, but its common
    words are judged only if `lang` is null or has a reference that uses them. word_distance is null if no reference does. Without any reference the basic rules decide. `cut` writes the counts to shared storage and returns them.
    """
    counts = cut(text_counts(docs, carried))
    references = language_references(counts)
    worded = [r for r in references if 1 - r["word_shares"][-1] >= MIN_COMMON_SHARE]
    nearest = lambda name, among: (
        F.array_min(F.array(*[js_distance(name, r[name]) for r in among])) if among else F.lit(None).cast("double")
    )
    judged = (F.col("n_words") >= MIN_WORDS_FOR_COMMON) & (F.col("lang").isNull() | F.col("lang").isin([r["lang"] for r in worded]))
    far = (F.coalesce("char_distance", F.lit(0.0)) > MAX_CHAR_DISTANCE) | (
        judged & (F.coalesce("word_distance", F.lit(0.0)) > word_limit(worded))
    )
    return (
        counts.withColumn("base_failed", base_failed())
        .withColumn("char_distance", nearest("char_shares", references))
        .withColumn("word_distance", nearest("word_shares", worded))
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .drop("char_shares", "word_shares", "lang")
    )
