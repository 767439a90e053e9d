"""Personal data: addresses and numbers by pattern, and the words that give them away by information theory.

Every e-mail address, IP address, card and phone number found is an entity to protect. A word near one may reveal it even after the
entity is gone, as a rare surname does. Over the whole corpus, a word's disclosure of an entity is the information
that it gives about it, log(p(word, entity) / (p(word) p(entity))), as a share of all there is to know, -log p(entity): 1 if
the word never occurs without the entity, 0 if it tells nothing. In a document that holds the entity, words above a
first threshold are replaced by a general term, and those above a second one removed.

Words must be near an entity in several surroundings, told apart by the outermost words on both sides, so copies of one text
prove nothing. Documents without entities stay as they are. All expressions are built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnlink.llm.spans import with_spans

LOCAL, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Possessive repeats and looks at the character before keep long runs from being read again from each of their characters.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text with a match of each kind holds; searching for it is cheaper than matching.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = [*PATTERNS, "term"]

NEAR_WORDS = 5
MIN_SURROUNDINGS = 5
GENERALISE_FROM = 0.9
REMOVE_FROM = 0.99
GENERAL_TERM = "[TERM]"
NO_LETTERS = r"[^\p{L}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    return F.char_length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _near_words(text: Column) -> Column:
    """The words of a piece of text, in lower case; strings with digits or an @ are none."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\S*[@0-9]\S*", " "), NO_LETTERS), lambda word: word != "")


def _mention(kind: str, span: Column) -> Column:
    """What a span names, whichever way it is written, and the words on either side of it, nearest first."""
    name = F.lower(span["value"]) if kind in ("email", "ip") else _digits(span["value"])
    before = F.slice(F.reverse(_near_words(span["before"])), 1, NEAR_WORDS)
    after = F.slice(_near_words(span["after"]), 1, NEAR_WORDS)
    return F.struct(F.concat(F.lit(f"{kind} "), name).alias("entity"), before.alias("before"), after.alias("after"))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """`docs` (with a text that isn't null) and per kind its valid spans."""
    signed = lambda kind, p: F.when(F.contains(F.col("text"), F.lit(SIGNS[kind])), F.lit(p)) if kind in SIGNS else F.lit(p)
    rows = with_spans(docs, "text", {kind: signed(kind, p) for kind, p in PATTERNS.items()})
    return rows.withColumns({kind: F.filter(kind, lambda s: _valid(kind, s["value"])) for kind in PATTERNS})


def _placed(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"]))


def _joined(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def disclosing_words(found: DataFrame) -> DataFrame:
    """Pairs (entity, word) with their disclosure, from rows of (row, text, mentions).

    Copies of a surrounding count once; everything else counts over all documents.
    """
    documents = found.count()
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    entities = mentions.select("row", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    around = F.xxhash64(F.try_element_at("before", F.lit(-1)), F.try_element_at("after", F.lit(-1))).alias("around")
    words = mentions.select("row", "entity", around, F.explode(F.concat("before", "after")).alias("word"))
    once = words.groupBy("row", "entity", "word").agg(F.min("around").alias("around"))
    near = once.groupBy("entity", "word", "around").agg(F.count(F.lit(1)).alias("n")).groupBy("entity", "word")
    pairs = near.agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("surroundings")).where(F.col("surroundings") >= MIN_SURROUNDINGS)
    vocabulary = found.select(F.explode(F.array_distinct(F.split(F.lower("text"), NO_LETTERS))).alias("word"))
    vocabulary = vocabulary.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    told = F.log(F.lit(documents) * F.col("n_both") / (F.col("n_word") * F.col("n_entity")))
    share = F.try_divide(told, F.log(F.lit(documents) / F.col("n_entity")))
    scored = pairs.join(vocabulary, "word").join(entities, "entity").select("entity", "word", share.alias("disclosure"))
    return scored.where(F.col("disclosure") >= GENERALISE_FROM)


def _term_pattern(words: str) -> Column:
    """Matches any of the words, in any case, but no part of a longer word or of an address."""
    return F.concat(F.lit(r"(?iu)(?<!\p{L}|@[^\s@]{0,99})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L}|[^\s@]{0,99}@)"))


def _sanitised(rows: DataFrame) -> DataFrame:
    """Adds the text with its valid entities named by kind, and with disclosing words generalised or removed."""
    rows = rows.withColumn("sanitised", F.col("text"))
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all("sanitised", F.lit(pattern), F.lit(0))
        named = F.transform(matches, lambda m: F.when(_valid(kind, m), f"[{kind.upper()}]").otherwise(m))
        parts = F.zip_with(F.split("sanitised", pattern, -1), named, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
        rows = rows.withColumn("sanitised", F.when(F.col(f"n_{kind}") > 0, F.array_join(parts, "")).otherwise(F.col("sanitised")))
    for words, general in (("removed", ""), ("generalised", GENERAL_TERM)):
        changed = F.regexp_replace(F.col("sanitised"), _term_pattern(words), F.lit(general))
        rows = rows.withColumn("sanitised", F.when(F.size(words) > 0, changed).otherwise(F.col("sanitised")))
    return rows


def personal_data(docs: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans and the sanitised text.

    Spans are kind:start:end, by start, joined by commas; positions count characters. base_spans holds what the patterns
    find, spans also the disclosing words, of kind `term`.

    `docs` needs doc_id and text; other columns are ignored. A null text is empty and has no spans. Repeated rows and
    null ids stay as they are. `cut` writes an intermediate table to shared storage and returns it.
    """
    rows = pattern_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    mentions = [F.transform(kind, lambda span: _mention(kind, span)) for kind in PATTERNS]
    found = cut(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text",
            *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
            F.sort_array(F.concat(*map(_placed, PATTERNS))).alias("base"),
            F.concat(*mentions).alias("mentions"),
        )
    )
    held = found.select("row", F.explode(F.array_distinct("mentions.entity")).alias("entity"))
    told = held.join(cut(disclosing_words(found)), "entity").groupBy("row", "word").agg(F.max("disclosure").alias("disclosure"))
    removed = F.col("disclosure") >= REMOVE_FROM
    listed = lambda chosen, name: F.collect_list(F.when(chosen, F.col("word"))).alias(name)
    words = told.groupBy("row").agg(listed(F.lit(True), "words"), listed(removed, "removed"), listed(~removed, "generalised"))

    none = F.array().cast("array<string>")
    named = found.where(F.size("base") > 0).join(words, "row", "left").withColumns({c: F.coalesce(c, none) for c in words.columns[1:]})
    named = with_spans(named, "text", {"term": F.when(F.size("words") > 0, _term_pattern("words"))})
    named = _sanitised(named).withColumn("all", F.sort_array(F.concat("base", _placed("term"))))
    clean = found.where(F.size("base") == 0).withColumn("sanitised", F.col("text")).withColumn("all", F.col("base"))
    columns = ["doc_id", *[f"n_{kind}" for kind in PATTERNS], "base", "all", "sanitised"]
    both = named.select(columns).unionByName(clean.select(columns))
    return both.select(*columns[:-3], _joined(F.col("base")).alias("base_spans"), _joined(F.col("all")).alias("spans"), "sanitised")


def span_digests(found: DataFrame) -> DataFrame:
    """The counts and spans, with a digest in place of the pattern spans and without texts."""
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *[f"n_{kind}" for kind in PATTERNS], digest, "spans")
