"""Pull source tables from a relational warehouse over JDBC, in parallel key ranges, into Parquet.

Each table is read with Spark's partitioned JDBC reader: the key column's
bounds are fetched with one small aggregate query pushed to the database,
then `num_partitions` range queries run concurrently, one per task.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from burnlink import schemas

# Column used to split each source table into ranges; nominations go by day, as one role may hold a large share of them.
PARTITION_KEYS = {
    "nominations": "gas_day",
    "location_roles": "location_role_id",
    "roles": "role_id",
    "locations": "location_id",
    "location_plants": "location_id",
    "plants": "plant_id",
    "pipeline_attributes": "pipeline_id",
}


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """(min, max) of `column`, computed inside the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).collect()[0]
    return row["lo"], row["hi"]


def day_ranges(column: str, first: dt.date, last: dt.date, n: int) -> list[str]:
    """At most `n` conditions that split the days from `first` to `last` evenly; NULL days go with the first."""
    days = (last - first).days + 1
    n = max(1, min(n, days))
    starts = [first + dt.timedelta(days=days * k // n) for k in range(n + 1)]
    found = [f"{column} >= DATE '{a}' AND {column} < DATE '{b}'" for a, b in zip(starts, starts[1:])]
    return [f"({found[0]}) OR {column} IS NULL", *found[1:]]


def read_partitioned(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int, properties: dict,
    bounds: Optional[tuple] = None,
) -> DataFrame:
    """The table as a DataFrame read by `num_partitions` concurrent range queries on `column`."""
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    if isinstance(lo, dt.date):
        return spark.read.jdbc(url, table, predicates=day_ranges(column, lo, hi, num_partitions), properties=properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions), properties=properties,
    )


def extract_source_tables(
    spark: SparkSession, url: str, out_dir: str, properties: dict, num_partitions: int = 64,
    tables=None, source_names: Optional[dict] = None,
) -> dict:
    """Copy each source table to ``<out_dir>/<name>.parquet`` with its declared column types.

    `source_names` maps our table names to the warehouse's, when they differ.
    Returns the written paths by table.
    """
    written = {}
    for name in tables or PARTITION_KEYS:
        src = (source_names or {}).get(name, name)
        df = read_partitioned(spark, url, src, PARTITION_KEYS[name], num_partitions, properties)
        cols = [df[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields if f.name in df.columns]
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.select(*cols).write.mode("errorifexists").parquet(path)
        written[name] = path
    return written
