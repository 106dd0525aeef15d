"""Every job with reference SQL against DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from orbitlake import catalog, sql

TABLES = ("neo_feed", "feed_responses", "neo_lookups", "extract_runs", "column_specs")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for scale in ("sf0.001", "sf0.01"):
        con = duckdb.connect()
        base = os.path.join(data_root, scale)
        for t in TABLES:
            con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
        cons[scale] = con
    return cons


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, duck, name, scale):
    got = getattr(catalog, f"{name}_job")(spark, os.path.join(data_root, scale))
    con = duck[scale]
    want = con.execute(sql.load(name)).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols
    assert rows_of(got.collect()) == rows_of(want)
