"""Audits against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from orbitlake import catalog
from orbitlake.plans import audits

TABLES = ("neo_feed", "feed_responses", "neo_lookups", "extract_runs", "column_specs")

CASES = {
    "landing_delays": (catalog.landing_delays_job, audits.LANDING_DELAYS_SQL),
    "feed_page_audit": (catalog.feed_page_audit_job, audits.FEED_PAGE_AUDIT_SQL),
    "window_coverage": (catalog.window_coverage_job, audits.WINDOW_COVERAGE_SQL),
    "id_text_anomalies": (catalog.id_text_anomalies_job, audits.ID_TEXT_ANOMALIES_SQL),
}


def normalized(rows):
    return sorted((tuple(None if v != v else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_audit_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    got = job(spark, base)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols
    assert normalized(got.collect()) == normalized(want)
