"""Merges on a condition against plain loops over small made-up rows."""

import datetime as dt
import random

import pytest

from orbitlake.operators.merge import Condition, insert_in_order, insert_new, merge_insert_new, merge_upsert, upsert
from orbitlake.sources.tables import read_latest, scan_table

SCHEMA = "run int, id string, t timestamp_ntz, v int"
NEAR = Condition("src.id = tgt.id AND abs(timestampdiff(MICROSECOND, tgt.t, src.t)) <= 120000000", "t", 120)
START = dt.datetime(2024, 3, 31, 0, 59, 0)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def close(a, b):
    return a[1] is not None and a[1] == b[1] and None not in (a[2], b[2]) and abs((a[2] - b[2]).total_seconds()) <= 120


def test_batches_in_order_equal_a_loop(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 6), rng.choice(["a", "a", "a", "b", None]), at(rng.choice([None, *range(0, 1500, 40)])), i) for i in range(300)]
    # a chain: the second is kept out, so the third goes in; then both bounds
    rows += [(1, "c", at(0), 900), (2, "c", at(100), 901), (3, "c", at(200), 902), (4, "d", at(0), 903), (5, "d", at(120), 904)]
    rows += [(5, "d", at(120.000001), 905), (5, "d", at(-120), 906)]
    stored = []
    for run in range(1, 7):
        stored += [r for r in rows if r[0] == run and not any(close(r, s) for s in stored if s[0] < run)]
    got = insert_in_order(spark.createDataFrame(rows, SCHEMA), NEAR, "run").collect()
    assert sorted(r.v for r in got) == sorted(r[3] for r in stored)
    assert {901, 904, 906}.isdisjoint(r.v for r in got) and {902, 905} <= {r.v for r in got}


@pytest.mark.parametrize("on", [NEAR, Condition(NEAR.sql)])
def test_insert_and_upsert_on_a_condition(spark, tmp_path, on):
    old = spark.createDataFrame([(1, "a", at(0), 1), (1, "a", at(500), 2), (1, None, at(0), 3), (1, "b", at(0), 4)], SCHEMA)
    new = spark.createDataFrame([(2, "a", at(60), 5), (2, None, at(0), 6), (2, "b", at(300), 7)], SCHEMA)
    assert sorted(r.v for r in insert_new(old, new, on).collect()) == [6, 7]
    assert sorted(r.v for r in upsert(old, new, on).collect()) == [2, 3, 4, 5, 6, 7]
    for rows in (old, new):
        merge_insert_new(spark, rows, str(tmp_path / "facts"), on)
    assert sorted(r.v for r in scan_table(spark, str(tmp_path / "facts"), SCHEMA).collect()) == [1, 2, 3, 4, 6, 7]
    for label, rows in (("1", old), ("2", new)):
        merge_upsert(spark, rows, str(tmp_path / "objects"), on, label)
    assert sorted(r.v for r in read_latest(spark, str(tmp_path / "objects"), SCHEMA).collect()) == [2, 3, 4, 5, 6, 7]


def test_upsert_fails_when_two_source_rows_match_one(spark):
    old = spark.createDataFrame([(1, "a", at(0), 1)], SCHEMA)
    new = spark.createDataFrame([(2, "a", at(60), 5), (2, "a", at(-60), 6)], SCHEMA)
    with pytest.raises(Exception, match="several source rows"):
        upsert(old, new, NEAR).collect()
