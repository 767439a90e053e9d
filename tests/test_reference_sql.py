"""Every query with reference SQL returns the same rows as DuckDB on the shared table folders."""

import os

import pytest

from burnlink.plans import queries as Q
from burnlink.plans.oracles import ORACLE_SQL

from compare import diff_rows, duck_connection, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    return {f: duck_connection(os.path.join(data_root, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, duck, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if folder not in duck:
        pytest.skip(f"no {folder} folder")
    df = getattr(Q, name)(spark, tables_dir)
    assert diff_rows(spark_rows(df), duck_rows(duck[folder], ORACLE_SQL[name], df.columns)) == []
