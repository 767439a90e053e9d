"""Compare all members of a group with each other in blocks of bounded size, spread over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def paired_blocks(rows: DataFrame, group: list[str], member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`rows` dealt so that any two members of a group meet in exactly one pair of blocks.

    A group is cut into blocks of about `block_rows` rows by a hash of `member`. Each row goes to every
    pair of blocks (low, high) that its `own` block is in; small groups have the one pair (0, 0). Rows come
    sorted by group and pair, so `sorted_groups` reads them pair by pair and a task never
    holds more than two blocks. Groups of one row are left out.
    """
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("long")
    sizes = rows.groupBy(*group).agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    dealt = rows.join(sizes.drop("members"), group).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    keys = [*group, "low", "high"]
    return dealt.drop("blocks", "other").repartition(*keys).sortWithinPartitions(*keys)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per run of rows with equal integer `keys`, from batches sorted by them."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        if not table.num_rows:
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        starts = [0, *(np.flatnonzero(changed) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(starts[-1])
    if held is not None:
        yield held


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column whose rows all hold `width` numbers, as a matrix."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
