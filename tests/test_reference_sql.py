"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import duckdb
import pytest

from scholarmesh import jobs
from scholarmesh.plans.sql import reference_sql
from scholarmesh.sources.tables import TABLE_NAMES
from tests.helpers import rows_of_python, rows_of_spark

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snapshot(request, data_dir):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if request.param == "odd" \
        and not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, snapshot, name):
    folder, con = snapshot
    got = getattr(jobs, name)(spark, folder)
    cur = con.execute(SQL[name])
    columns = [d[0] for d in cur.description]
    assert columns == got.columns
    assert rows_of_spark(got) == rows_of_python(cur.fetchall())
