"""Which rows models learn from: a held-out quarter by id, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """About `limit` of the rows at most (for each value of `per`, if given), chosen by a hash of doc_id.

    The counts come to the caller, one for each value of `per`, so the rows are chosen where they are read.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1_000_000)) / F.lit(1_000_000)
    if not per:
        return rows.where(place * F.lit(rows.count()) < limit)
    counts = [x for row in rows.groupBy(per).count().where(F.col(per).isNotNull()).collect() for x in row]
    return rows.where(place * F.try_element_at(F.create_map(*map(F.lit, counts)), F.col(per)) < limit) if counts else rows.where("false")
