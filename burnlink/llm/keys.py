"""Keys for documents whose id may be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """doc_id or, where it is null, a number from 2^62 up made from the text, so that equal texts share it."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return F.coalesce("doc_id", made)
