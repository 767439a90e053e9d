"""The operators applied to whole tables: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burnlink.llm import bpe, fill_in_middle, language_id, license_scan, main_text, near_duplicates, personal_data, quality_rules, source_mix, toxicity, vector_duplicates
from burnlink.session import reliable_checkpoint
from burnlink.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document's text names or quotes."""
    return license_scan.license_scan(table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.main_text(table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the quality verdict of each document."""
    return quality_rules.quality_rules(table(spark, tables_dir, "documents"), reliable_checkpoint(spark))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    found = language_id.document_languages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mix = source_mix.source_mix(table(spark, tables_dir, "documents"), reliable_checkpoint(spark))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from three quarters of the labels."""
    scored = toxicity.document_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), reliable_checkpoint(spark))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its token ids and of what they decode to."""
    return bpe.token_digests(table(spark, tables_dir, "documents"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return vector_duplicates.vector_duplicates(table(spark, tables_dir, "embeddings"), reliable_checkpoint(spark))


def documents_middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document cut at two line ends with its middle last, as digests of the output and of the text restored from it."""
    return fill_in_middle.middle_last_digests(fill_in_middle.middle_last(table(spark, tables_dir, "documents")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or words that give it away."""
    return personal_data.span_digests(personal_data.personal_data(table(spark, tables_dir, "documents"), reliable_checkpoint(spark)))
