"""Every job that has a SQL statement returns the same rows as DuckDB running it."""

import pytest

from tillcast import jobs
from tillcast.plans import sqltext

from .compare import duck, rows_equal


def check(spark, folder, name):
    job = getattr(jobs, name)
    got = job(spark, folder)
    con = duck(folder)
    res = con.execute(sqltext.statement(name))
    want = res.fetchall()
    cols = [d[0] for d in res.description]
    assert got.columns == cols
    ok, why = rows_equal(got.collect(), want)
    assert ok, why


@pytest.mark.parametrize("name", sqltext.names())
def test_matches_sql(spark, sf_mid, name):
    check(spark, sf_mid, name)


@pytest.mark.parametrize("name", sqltext.names())
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The same on a small copy of the tables with nulls, repeated rows and repeated keys."""
    check(spark, odd_dir, name)
