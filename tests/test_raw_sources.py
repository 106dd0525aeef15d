"""Raw feed answers, live lookups within a run and upkeep of whole layers, on small made-up input."""

import datetime as dt
import json
from collections import Counter

import pytest
from test_golden_runs import FEED_SCHEMA, LOOKUPS, landed

from orbitlake.operators.maintenance import compact_layers, find_tables
from orbitlake.plans import cycle
from orbitlake.plans.history import replay_history
from orbitlake.sources.live import fetch_by_key
from orbitlake.sources.tables import data_files, scan_table, version_path, write_table
from orbitlake.stored_jobs import raw_feed_load

DAY = dt.date(2024, 3, 31)


def item(number, *times):
    approaches = [{"epoch_date_close_approach": t, "orbiting_body": "Earth", "miss_distance": {"kilometers": "1.50"}} for t in times]
    return {"neo_reference_id": number, "name": "{é]", "close_approach_data": approaches}


def load(spark, bodies, status=200):
    kind = spark.createDataFrame([], FEED_SCHEMA).schema["close_approach_data"].dataType
    rows = [(i, DAY, status, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return raw_feed_load(spark.createDataFrame(rows, "response_id long, run_date date, http_status int, body string"), kind)


def test_both_forms_of_a_feed_answer_mean_the_same(spark):
    objects = [item("7 ", 0, 86_400_000), item("8"), {"neo_reference_id": "9", "close_approach_data": None}, item(None, 5), item("7 ", 0)]
    forms = [{"near_earth_objects": {"2024-03-31": objects[:2], "2024-04-01": objects[2:]}}, {"links": 1, "near_earth_objects": objects}]
    rows = load(spark, [*forms, {"near_earth_objects": {}}, {"near_earth_objects": []}, {"other": 1}]).collect()
    found = {i: Counter(tuple(r)[1:] for r in rows if r.response_id == i) for i in range(5)}
    assert found[0] == found[1] and sum(found[0].values()) == 4 and not found[2] + found[3] + found[4]
    assert Counter((r.neo_reference_id, r.year, r.week) for r in rows if r.response_id == 0) == {("7 ", 1970, 1): 3, (None, 1970, 1): 1}
    assert {r.extraction_date for r in rows} == {DAY} and {r.miss_distance__kilometers for r in rows} == {"1.50"}


@pytest.mark.parametrize("body", ["<html>busy</html>", '{"near_earth_objects": [{"neo_ref', "", '{"near_earth_objects": 5}'])
def test_a_broken_answer_fails_unless_its_status_says_so(spark, body):
    with pytest.raises(Exception, match="does not list objects"):
        load(spark, [{"near_earth_objects": []}, body]).collect()
    assert load(spark, [body], status=503).count() == 0


def test_a_cycle_asks_a_live_service_once(spark, landed, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()
    answers = {row[2]: row[4:] for row in LOOKUPS if row[1] == 1}

    def fetch(key):
        # made-up service that leaves a file for each question
        with open(asked / key, "a") as f:
            f.write("x")
        return answers[key]

    layout = cycle.Layout(str(tmp_path / "state"))
    service = lambda keys: fetch_by_key(keys, fetch, partitions=2)
    with pytest.raises(cycle.CycleStopped):
        cycle.incremental_run(spark, landed, layout, dt.date(2024, 9, 23), stop_after="bronze_objects", service=service)
    cycle.incremental_run(spark, landed, layout, dt.date(2024, 9, 23), service=service)
    assert {f.name: f.read_text() for f in asked.iterdir()} == {"1001": "x", "1002": "x", "1003": "x"}
    gold = replay_history(landed, 1, materialize=False).gold
    stored = scan_table(spark, layout.gold, gold.schema)
    assert stored.exceptAll(gold).count() == 0 and stored.count() == gold.count() == 2
    rejected = spark.read.parquet(layout.lookup_quarantine).collect()
    assert [(r.requested_id, r.reason) for r in rejected] == [("1003", "status")]


def test_layers_are_found_and_compacted(spark, tmp_path):
    layer = str(tmp_path / "bronze")
    rows = spark.createDataFrame([(i, f"0{i % 3}", None if i % 5 else "a b/ü", [i]) for i in range(60)], "i int, code string, part string, list array<int>")
    write_table(rows, f"{layer}/facts", "overwrite", ["code", "part"], max_records_per_file=2)
    for label in ("001", "002"):
        write_table(rows.where(f"i < {label}").repartition(3), version_path(f"{layer}/objects", label))
    write_table(rows.coalesce(1), f"{layer}/broken")
    for file in data_files(spark, f"{layer}/broken"):  # made-up damage
        path = file.removeprefix("file:")
        with open(path, "r+b") as f:
            f.truncate(100)
    tables = {t.name: t for t in find_tables(spark, layer)}
    assert tables["facts"].partition_by == ("code", "part") and tables["objects"].version == "002"
    report = {r.table_name: tuple(r)[2:] for r in compact_layers(spark, [layer], str(tmp_path / "new")).collect()}
    assert report["broken"] == ("failed", None, None, None)
    status, count, before, after = report["facts"]
    assert (status, count) == ("compacted", 60) and after == 6 < before
    assert report["objects"][:2] == ("compacted", 2)
    new = scan_table(spark, str(tmp_path / "new" / "bronze" / "facts"), rows.schema)
    assert Counter(map(str, new.collect())) == Counter(map(str, rows.collect()))
