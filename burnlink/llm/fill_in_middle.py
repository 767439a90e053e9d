"""Fill-in-the-middle: a text is cut at two unit boundaries, and its middle moves to the end.

A unit is a line, a clause or a word with what ends it. A wavelet matrix over the classes of a text's characters
counts each class before any position. The counts of the classes that end a unit add up to the
number of boundaries there, and a bisection on that number finds where a cut lies.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnlink.llm.keys import document_key
from burnlink.llm.wavelet_matrix import WaveletMatrix

OTHER, LINE_BREAK, SPACE, STOP = range(4)
# The character classes that end a unit of each kind.
UNITS = {"line": (LINE_BREAK,), "clause": (LINE_BREAK, STOP), "word": (LINE_BREAK, SPACE)}
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
ANY_MARK = "<[PSM]>"
FORMATTED = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
    + [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each code point below 2^16; those above are in no class that ends a unit."""
    classes = np.zeros(1 << 16, np.uint8)
    classes[[ord(c) for c in " \t\r\v\f"]] = SPACE
    classes[[ord(c) for c in ".,;:!?。、！？"]] = STOP
    classes[ord("\n")] = LINE_BREAK
    return classes


class Units:
    """The unit boundaries of a text."""

    def __init__(self, text: str, unit: str = "line") -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = np.where(points < 1 << 16, character_classes()[points & 0xFFFF], np.uint8(OTHER))
        self.matrix = WaveletMatrix(classes, 2)
        self.ends = UNITS[unit]
        self.length = len(points)
        self.count = self.ended(self.length) + int(self.length > 0 and classes[-1] not in self.ends)

    def ended(self, at: int) -> int:
        """How many units end within the first `at` characters."""
        return sum(self.matrix.rank(symbol, at) for symbol in self.ends)

    def after(self, units: int) -> int:
        """The position behind the first `units` units."""
        return self.length if units == self.count else bisect_left(range(self.length + 1), units, key=self.ended)


def fill_in_middle(text: str, draws: list[int], unit: str, percent: int, spm_percent: int) -> dict:
    """A text's form and output; of four draws, two place the cuts, one chooses whether to cut, and one the order of the parts."""
    units = Units(text, unit)
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= percent:
        return {"n": units.count, "form": "plain", "output": text}
    cuts = sorted(units.after(draw % (units.count + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
    form, first = ("spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}") if draws[3] % 100 < spm_percent else ("psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}")
    return {"n": units.count, "form": form, "prefix_chars": len(prefix), "middle_chars": len(middle), "output": f"{first}{MIDDLE}{middle}"}


def _formatted(*how) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, found = batch.slice(start, 256), []
                for doc_id, text, draw in zip(*(part.column(c) for c in ("doc_id", "text", "draw"))):
                    draws = [int(draw.as_py()[k : k + 8], 16) for k in range(0, 32, 8)]
                    found.append({"doc_id": doc_id.as_py()} | fill_in_middle(text.as_py() or "", draws, *how))
                yield pa.RecordBatch.from_pylist(found, FORMATTED)

    return rows


def middle_last(docs: DataFrame, seed: int = 7, unit: str = "line", percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars, middle_chars and output.

    Of all documents `percent` % are cut. Their form is `psm` (prefix, suffix, middle) or, for `spm_percent` % of them, `spm`
    (suffix, prefix, middle), with a mark before each part. The others are `plain`: their output is the text, and both lengths are null.
    So are empty texts and those that hold a mark themselves. Cuts are drawn from a digest of `seed` and doc_id, so reruns agree
    and repeated rows are cut alike; a null doc_id goes by its text.

    `docs` needs doc_id and text; other columns are ignored. A null text is empty.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), document_key().cast("string")).cast("binary"), 256)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", draw.alias("draw"))
    return rows.mapInArrow(
        _formatted(unit, percent, spm_percent), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    parts = F.split(output, ANY_MARK)
    ordered = lambda *places: F.concat(*[F.get(parts, F.lit(k)) for k in places])
    return F.when(F.col(form) == "psm", ordered(1, 3, 2)).when(F.col(form) == "spm", ordered(2, 3, 1)).otherwise(F.col(output))


def middle_last_digests(formatted: DataFrame) -> DataFrame:
    """Each output and the text restored from it as digests, beside the lengths."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    lengths = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    return formatted.select(*lengths, digest(F.col("output")).alias("output_sha256"), digest(restored_text()).alias("restored_sha256"))
