"""Joins of the large fact table with a dimension, safe when one key holds a large share of rows.

A dimension is broadcast only when its measured size is under the session's
broadcast limit.  Beyond it, the keys holding at least `min_share` of the fact
rows (at most 1 / min_share of them, so the hot-key list has a proven bound)
are salted: their fact rows are spread over `buckets` sub-keys by a
deterministic hash of the row, and their dimension rows are copied once per
sub-key.  Cold keys join as usual.  Results are exact either way; the hash
keeps a retried task's rows in the same buckets.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's automatic broadcast threshold in bytes (-1 when broadcasting is off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not m:
        return -1
    n = int(m.group(1))
    return n if n < 0 else n * _UNITS.get(m.group(2) or "b", 1)


def measured_bytes(df: DataFrame) -> int:
    """Size of a (dimension) DataFrame: its exact row count times the schema's row width.

    Counting runs one job over the dimension; unlike Catalyst's estimate
    for joins without statistics, it is a bound that can be trusted.
    """
    width = 8 + sum(_width(f.dataType) for f in df.schema.fields)
    return df.count() * width


def _width(t) -> int:
    """Bytes per value assumed for a column type (Spark's default sizes; 20 for text)."""
    from pyspark.sql import types as T

    if isinstance(t, (T.StringType, T.BinaryType)):
        return 20
    if isinstance(t, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(t, T.ShortType):
        return 2
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(t, T.StructType):
        return sum(_width(f.dataType) for f in t.fields)
    if isinstance(t, (T.ArrayType, T.MapType)):
        return 100
    return 8


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def hot_keys(fact: DataFrame, key, min_share: float) -> DataFrame:
    """Keys with at least `min_share` of the fact rows; there can be at most 1 / min_share of them."""
    keys = _keys(key)
    total = fact.select(F.count(F.lit(1))).scalar()
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(min_share) * total)
        .select(*keys)
    )


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key,
    how: str = "inner",
    min_share: float = 0.01,
    buckets: int = 64,
    hot: DataFrame = None,
) -> DataFrame:
    """`fact` joined to `dim` on `key` (a column or list): broadcast when `dim` is provably small, else
    with hot keys salted.

    `hot`, when given, is a small table of keys to salt known from elsewhere (e.g. a dimension); then
    no size measurement or counting pass over `fact` runs and the salted join is used directly.
    """
    keys = _keys(key)
    if hot is None:
        spark = fact.sparkSession
        limit = broadcast_limit(spark)
        if limit >= 0 and measured_bytes(dim) <= limit:
            return fact.join(F.broadcast(dim), keys, how)
        hot = hot_keys(fact, keys, min_share)
    # The hot table may name a prefix of the join key (e.g. a pipeline for pipeline-month keys).
    hot_on = [k for k in keys if k in hot.columns]
    hot = F.broadcast(hot.select(*hot_on).distinct().withColumn("_hot", F.lit(True)))
    salted_fact = fact.join(hot, hot_on, "left").withColumn(
        "_salt",
        F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*fact.columns), F.lit(buckets))).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_dim = dim.join(hot, hot_on, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_fact.join(salted_dim, keys + ["_salt"], how).drop("_salt")
