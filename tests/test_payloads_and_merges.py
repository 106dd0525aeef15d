import datetime as dt

import pytest

from orbitlake.operators.merge import insert_new, merge_insert_new, merge_upsert, upsert
from orbitlake.plans.stages import build_dimension
from orbitlake.sources.payloads import parse_documents
from orbitlake.sources.tables import read_latest, scan_table

T0 = dt.datetime(2024, 9, 23, 8, 0)

# Lookup answers made up for the test: a good document, an HTML gateway page,
# a truncated body, a JSON error body with status 200 and a 404.
GOOD = (
    '{"neo_reference_id": "1001", "name": "Alpha", "absolute_magnitude_h": "18.0",'
    ' "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.5, "estimated_diameter_max": 1.5}},'
    ' "close_approach_data": [{"orbiting_body": "Earth"}, {"orbiting_body": "Mars"}, {"orbiting_body": "Earth"}]}'
)
ANSWERS = [
    (1, 1, "1001", T0, 200, "application/json", GOOD),
    (2, 1, "1002", T0, 502, "text/html", "<html>Bad Gateway</html>"),
    (3, 1, "1003", T0, 200, "application/json", GOOD[:40]),
    (4, 1, "1004", T0, 200, "application/json", '{"error": {"code": "X"}}'),
    (5, 1, "1005", T0, 404, "application/json", '{"error": "not found"}'),
    (6, 1, "1001", T0 + dt.timedelta(hours=1), 200, "application/json", GOOD.replace("Alpha", "Alpha2")),
]
SCHEMA = (
    "lookup_id bigint, run_id bigint, requested_id string, fetched_at timestamp_ntz, "
    "http_status int, content_type string, body string"
)


def test_reasons_and_partition_of_answers(spark):
    parsed = parse_documents(spark.createDataFrame(ANSWERS, SCHEMA))
    reasons = {r.lookup_id: r.reason for r in parsed.select("lookup_id", "reason").collect()}
    assert reasons == {1: None, 2: "status", 3: "not_json", 4: "missing_field", 5: "status", 6: None}
    dims = build_dimension(parsed.where("reason is null")).collect()
    assert len(dims) == 1
    assert dims[0].name == "Alpha2"  # latest answer wins
    assert dims[0].absolute_magnitude_h == "18.0"  # quoted number keeps its digits
    assert dims[0].estimated_diameter__kilometers__estimated_diameter_max == "1.5"
    assert dims[0].approaches_to_earth == 2


TARGET = [(1, "a"), (2, "b"), (2, "b2"), (None, "tn")]
SOURCE = [(2, "B"), (3, "c"), (3, "c2"), (None, "sn")]


def test_insert_only_merge_keeps_source_repeats_and_null_keys(spark):
    t = spark.createDataFrame(TARGET, "k int, v string")
    s = spark.createDataFrame(SOURCE, "k int, v string")
    merged = t.unionByName(insert_new(t, s, ["k"]))
    assert sorted(merged.collect(), key=str) == sorted(
        [(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (3, "c2"), (None, "sn"), (None, "tn")], key=str
    )


def test_upsert_replaces_matched_rows(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "tn")], "k int, v string")
    s = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c2"), (None, "sn")], "k int, v string")
    got = sorted(upsert(t, s, ["k"]).collect(), key=str)
    assert got == sorted([(1, "a"), (2, "B"), (3, "c"), (3, "c2"), (None, "sn"), (None, "tn")], key=str)


def test_upsert_fails_when_several_source_rows_match_one_target_row(spark):
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    s = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(Exception):
        upsert(t, s, ["k"]).collect()


def test_stored_merges_bootstrap_and_replay(spark, tmp_path):
    s = spark.createDataFrame([(1, "a", 2024), (None, "n", 2024)], "k int, v string, year int")
    path = str(tmp_path / "facts")
    merge_insert_new(spark, s, path, ["k"], ["year"])
    assert sorted(scan_table(spark, path, s.schema).collect(), key=str) == sorted(s.collect(), key=str)
    merge_insert_new(spark, s, path, ["k"], ["year"])
    # replaying inserts only the null-key row again
    assert scan_table(spark, path, s.schema).count() == 3
    root = str(tmp_path / "objects")
    merge_upsert(spark, s.select("k", "v"), root, ["k"], "0001")
    merge_upsert(spark, spark.createDataFrame([(1, "z")], "k int, v string"), root, ["k"], "0002")
    merge_upsert(spark, spark.createDataFrame([(1, "z")], "k int, v string"), root, ["k"], "0002")
    got = sorted(read_latest(spark, root, "k int, v string").collect(), key=str)
    assert got == sorted([(1, "z"), (None, "n")], key=str)
