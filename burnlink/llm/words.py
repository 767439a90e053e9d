"""Column expressions that split texts into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_list(text: str) -> Column:
    """The words of a text column, runs of anything but ASCII white space; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda word: word != "")


def word_count(text: str) -> Column:
    """The number of words of a text column."""
    gaps = F.size(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE))
    outer = F.coalesce(F.col(text).rlike(r"^[\x20\x09-\x0D]"), F.lit(False)).cast("int") + F.coalesce(
        F.col(text).rlike(r"[\x20\x09-\x0D]\z"), F.lit(False)
    ).cast("int")
    return F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(F.greatest(gaps - outer, F.lit(0))).cast("long")
