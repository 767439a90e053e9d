"""The JDBC extract's plan: bounds from one pushed-down aggregate, then a partitioned range read.

No database runs in the tests, so a stand-in for `spark.read.jdbc` records the calls and serves
invented rows; the rest of the extract (typing and the Parquet write) runs on the real session.
"""

import datetime as dt
import os

from burnlink.sources import jdbc


class _Reader:
    def __init__(self, spark, tables, calls):
        self.spark, self.tables, self.calls = spark, tables, calls

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions))
        if table.startswith("(SELECT MIN("):
            name = table.split(" FROM ")[1].split(")")[0]
            col = table.split("MIN(")[1].split(")")[0]
            vals = [r[col] for r in self.tables[name].collect()]
            return self.spark.createDataFrame([(int(min(vals)), int(max(vals)))], "lo long, hi long")
        return self.tables[table]


class _Session:
    def __init__(self, spark, tables, calls):
        self._spark = spark
        self.read = _Reader(spark, tables, calls)


def test_extract_reads_key_ranges_in_parallel_and_writes_typed_parquet(spark, tmp_dir):
    # Invented warehouse rows; the warehouse returns integers as DECIMAL and the extract casts them back.
    from decimal import Decimal as D

    tables = {
        "plants": spark.createDataFrame([(D(1), D(1001), "A"), (D(7), D(1007), None)], "plant_id decimal(20,0), plant_code decimal(20,0), name string"),
        "location_plants": spark.createDataFrame([(D(10), D(1)), (D(11), D(7))], "location_id decimal(20,0), plant_id decimal(20,0)"),
    }
    calls = []
    # The URL and connection options are made up; nothing connects to them.
    written = jdbc.extract_source_tables(
        _Session(spark, tables, calls), "jdbc:example://warehouse", tmp_dir, {"user": "reader"},
        num_partitions=16, tables=["plants", "location_plants"],
    )
    reads = [c for c in calls if not c["table"].startswith("(SELECT")]
    assert [(c["table"], c["column"], c["lower"], c["upper"], c["parts"]) for c in reads] == [
        ("plants", "plant_id", 1, 8, 16),
        ("location_plants", "location_id", 10, 12, 16),
    ]
    plants = spark.read.parquet(written["plants"])
    assert dict((f.name, f.dataType.simpleString()) for f in plants.schema.fields) == {
        "plant_id": "bigint", "plant_code": "bigint", "name": "string"}
    assert sorted(r["plant_code"] for r in plants.collect()) == [1001, 1007]
    assert os.path.basename(written["location_plants"]) == "location_plants.parquet"


def test_days_are_split_without_gap_or_overlap():
    first, last = dt.date(2018, 1, 30), dt.date(2018, 2, 2)
    assert jdbc.day_ranges("d", first, last, 2) == [
        "(d >= DATE '2018-01-30' AND d < DATE '2018-02-01') OR d IS NULL",
        "d >= DATE '2018-02-01' AND d < DATE '2018-02-03'",
    ]
    assert len(jdbc.day_ranges("d", first, last, 64)) == 4
