"""Where a pattern matches in a text: character positions from built-in functions, in nearly linear time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256
# How much text around a match comes with it, in characters.
NEARBY = 200


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, n: total + n)


def with_spans(rows: DataFrame, text: str, patterns: dict[str, Column]) -> DataFrame:
    """`rows` with one more column per pattern: its leftmost matches in `text` that don't overlap.

    Each is a struct of start, end (exclusive), value, and the text before and after it up to the next match. Matches and
    gaps alternate, so positions are running sums of their lengths. These are summed by chunks, which
    keeps a text with very many matches from taking steps by the square of their number. A null pattern matches nothing.
    """
    col = lambda part, name: F.col(f"_{part}_{name}")
    matches = {f"_found_{k}": F.coalesce(F.regexp_extract_all(text, p, F.lit(0)), F.array().cast("array<string>")) for k, p in patterns.items()}
    rows = rows.withColumns(matches)
    rows = rows.withColumns({f"_gaps_{k}": F.when(F.size(col("found", k)) > 0, F.split(text, p, -1)) for k, p in patterns.items()})
    length = lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("long")
    gaps = lambda k: F.slice(col("gaps", k), 1, F.size(col("found", k)))
    rows = rows.withColumns({f"_sizes_{k}": F.coalesce(F.zip_with(gaps(k), col("found", k), length), F.array().cast("array<long>")) for k in patterns})
    numbers = lambda k: F.sequence(F.lit(0), F.floor((F.size(col("sizes", k)) - 1) / CHUNK).cast("int"))
    chunk = lambda k, c: _total(F.slice(col("sizes", k), c * CHUNK + 1, CHUNK))
    rows = rows.withColumns({f"_chunks_{k}": F.when(F.size(col("sizes", k)) > CHUNK, F.transform(numbers(k), lambda c: chunk(k, c))) for k in patterns})
    before = lambda k: F.transform(col("chunks", k), lambda n, c: _total(F.slice(col("chunks", k), 1, c)))
    rows = rows.withColumns({f"_before_{k}": F.when(col("chunks", k).isNotNull(), before(k)) for k in patterns})

    def span(k: str, value: Column, at: Column) -> Column:
        within = _total(F.slice(col("sizes", k), at - at % CHUNK + 1, at % CHUNK + 1))
        end = within + F.when(col("before", k).isNotNull(), F.get(col("before", k), (at / CHUNK).cast("int"))).otherwise(0)
        return F.struct(
            (end - F.char_length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.right(F.get(col("gaps", k), at), F.lit(NEARBY)).alias("before"),
            F.left(F.get(col("gaps", k), at + 1), F.lit(NEARBY)).alias("after"),
        )

    rows = rows.withColumns({k: F.transform(col("found", k), lambda value, at: span(k, value, at)) for k in patterns})
    return rows.drop(*[f"_{part}_{k}" for part in ("found", "gaps", "sizes", "chunks", "before") for k in patterns])
