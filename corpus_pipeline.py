"""Prepare a corpus for training: filter, remove near copies, mix the sources, and tokenize.

Each stage is a function of (spark, docs, tables_dir). It gets the documents that the stage before it kept, and returns those
that it keeps with the same columns; the last one adds token columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnlink.llm import bpe, language_id, near_duplicates, quality_rules, source_mix
from burnlink.llm.queries import table
from burnlink.session import reliable_checkpoint

# Least cosine with a language's prototype; a text below it is in none of the known languages.
MIN_LANGUAGE_SCORE = 0.2
# Least similarity of near copies, in percent.
NEAR_COPY_PERCENT = 80


def _row(docs: DataFrame) -> Column:
    """All columns of `docs` but the text as one struct, which an operator carries along without minding their names."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")


def _back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents from rows of (_row, text)."""
    return rows.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, null and empty texts among them.

    Each row is judged by itself, whatever others have its doc_id, and carries its text along, so none is shuffled.
    """
    rows = docs.select("doc_id", "lang", "text", _row(docs), F.col("text").alias("_text"))
    judged = quality_rules.quality_rules(rows, reliable_checkpoint(spark), ["_row", "_text"])
    return _back(judged.where("kept").select("_row", F.col("_text").alias("text")), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters or in no known language, null and empty texts among them. Each row is judged by itself."""
    judged = language_id.document_languages(docs.select("doc_id", "lang", "text", _row(docs)), ["text", "_row"])
    return _back(judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies.

    Rows are told apart by numbers of their own, so different texts under one doc_id both stay, as do all null and
    empty texts. Only rows that may be among the dropped ones are joined with them; the others stay where they are.
    """
    cut = reliable_checkpoint(spark)
    rows = cut(docs.withColumn("_number", F.monotonically_increasing_id()))
    compared = rows.select(F.col("_number").alias("doc_id"), "text")
    judged = near_duplicates.near_duplicates(compared, cut, NEAR_COPY_PERCENT)
    dropped = cut(judged.where("not kept").select(F.col("doc_id").alias("_number")))
    rows = near_duplicates.possibly_among(rows, dropped, "_number")
    kept = rows.where("_possible").join(dropped, "_number", "left_anti")
    return rows.where("not _possible").unionByName(kept).drop("_number", "_possible")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents by the sources' weights; a document that the mix repeats has as many rows.

    Null is a source of its own. A text without words is never taken.
    """
    return source_mix.mixed_documents(docs, reliable_checkpoint(spark))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each text and digests that prove the round trip; a null text has no tokens."""
    return bpe.tokenized(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("source mix", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written to shared storage before the next."""
    cut = reliable_checkpoint(spark)
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir))
    return docs
