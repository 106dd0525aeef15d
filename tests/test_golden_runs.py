"""Two runs end to end on small landed tables built here.

The rows are made up for the test: run 1 lists objects 1001-1003 (the
lookup of 1003 answers with an HTML gateway page), run 2 lists 1002 again
on the shared overlap day with a new velocity, 1004 late on that day, and
1001 again with new attributes.
"""

import datetime as dt
import os
from dataclasses import replace

import pytest

from orbitlake.plans import cycle
from orbitlake.plans.history import replay_history
from orbitlake.sources.landed import Landed
from orbitlake.sources.tables import scan_table

D = dt.date
TS = dt.datetime

FEED_SCHEMA = (
    "entry_id bigint, response_id bigint, feed_date string, neo_reference_id string, name string, "
    "nasa_jpl_url string, absolute_magnitude_h double, is_potentially_hazardous_asteroid boolean, "
    "close_approach_data array<struct<close_approach_date:string, close_approach_date_full:string, "
    "epoch_date_close_approach:bigint, relative_velocity:struct<kilometers_per_second:string, "
    "kilometers_per_hour:string, miles_per_hour:string>, miss_distance:struct<astronomical:string, "
    "lunar:string, kilometers:string, miles:string>, orbiting_body:string>>, landed_at timestamp_ntz"
)


def approach(ms, kph, km):
    return [(None, None, ms, (None, kph, None), (None, None, km, None), "Earth")]


def entry(eid, rid, day, oid, ms, kph, km):
    return (eid, rid, day, oid, None, None, None, None, approach(ms, kph, km), TS(2024, 10, 1))


FEED = [
    entry(1, 11, "2024-09-23", "1001", 1727073000000, "36000.5", "750000.25"),
    entry(2, 11, "2024-09-30", "1002", 1727654400000, "18000.0", "2000000.0"),
    entry(3, 11, "2024-09-30", "1003", 1727740799999, "9000.0", "500000.0"),
    entry(4, 12, "2024-09-30", "1002", 1727654400000, "99999.0", "2000000.0"),
    entry(5, 12, "2024-09-30", "1004", 1727697600000, "45000.0", "300000.0"),
    entry(6, 12, "2024-10-01", "1001", 1727770530000, "37000.0", "800000.0"),
]

RESPONSES = [
    (11, 1, "2024-09-23", "2024-09-30", 1, 1, TS(2024, 9, 23, 8), TS(2024, 9, 23, 8, 1), 200, 3, None),
    (12, 2, "2024-09-30", "2024-10-07", 1, 1, TS(2024, 9, 30, 8), TS(2024, 9, 30, 8, 1), 200, 3, None),
]
RESPONSES_SCHEMA = (
    "response_id bigint, run_id bigint, start_date string, end_date string, page int, page_count int, "
    "requested_at timestamp_ntz, landed_at timestamp_ntz, http_status int, element_count int, error_body string"
)

RUNS = [
    (1, "close_approach_data", D(2024, 9, 23), D(2024, 9, 23), D(2024, 9, 30), TS(2024, 9, 23, 8), TS(2024, 9, 23, 9), "succeeded"),
    (2, "close_approach_data", D(2024, 9, 30), D(2024, 9, 30), D(2024, 10, 7), TS(2024, 9, 30, 8), TS(2024, 9, 30, 9), "succeeded"),
]
RUNS_SCHEMA = (
    "run_id bigint, dataset string, run_date date, window_start date, window_end date, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, status string"
)


def doc(oid, name, h, lo, hi, bodies):
    approaches = ", ".join('{"orbiting_body": "%s"}' % b for b in bodies)
    return (
        '{"neo_reference_id": "%s", "name": "%s", "nasa_jpl_url": "https://example.org/%s", '
        '"is_potentially_hazardous_asteroid": false, "absolute_magnitude_h": %s, '
        '"estimated_diameter": {"kilometers": {"estimated_diameter_min": %s, "estimated_diameter_max": %s}}, '
        '"close_approach_data": [%s]}' % (oid, name, oid, h, lo, hi, approaches)
    )


LOOKUPS = [
    (101, 1, "1001", TS(2024, 9, 23, 8, 5), 200, "application/json", doc("1001", "Alpha", "18.0", "0.5", "1.5", ["Earth", "Mars", "Earth"])),
    (102, 1, "1002", TS(2024, 9, 23, 8, 5), 200, "application/json", doc("1002", "Beta", "20.0", "0.25", "0.5", ["Earth"])),
    (103, 1, "1003", TS(2024, 9, 23, 8, 5), 502, "text/html; charset=utf-8", "<html>Bad Gateway</html>"),
    (104, 2, "1001", TS(2024, 9, 30, 8, 5), 200, "application/json", doc("1001", "Alpha", "15.5", "1.0", "3.0", ["Earth", "Earth", "Earth"])),
    (105, 2, "1002", TS(2024, 9, 30, 8, 5), 200, "application/json", doc("1002", "Beta", "20.0", "0.25", "0.5", ["Earth"])),
    (106, 2, "1004", TS(2024, 9, 30, 8, 5), 200, "application/json", doc("1004", "Gamma", "22.5", "0.0625", "0.1875", [])),
]
LOOKUPS_SCHEMA = (
    "lookup_id bigint, run_id bigint, requested_id string, fetched_at timestamp_ntz, http_status int, "
    "content_type string, body string"
)

EXPECTED = [
    (1001, "Alpha", 18.0, 1.0, 0.111481, 2, 36000.5, 750000.25, D(2024, 9, 23), "06:30:00", 1, 2024, 9, 5),
    (1002, "Beta", 20.0, 0.375, 0.125643, 1, 18000.0, 2000000.0, D(2024, 9, 30), "00:00:00", 2, 2024, 9, 6),
    (1004, "Gamma", 22.5, 0.125, 0.113078, 0, 45000.0, 300000.0, D(2024, 9, 30), "12:00:00", 1, 2024, 9, 6),
    (1001, "Alpha", 15.5, 2.0, 0.278702, 3, 37000.0, 800000.0, D(2024, 10, 1), "08:15:30", 1, 2024, 10, 1),
]


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    specs = spark.read.parquet(os.path.join(small_dir, "column_specs.parquet"))
    return Landed(
        feed=spark.createDataFrame(FEED, FEED_SCHEMA),
        responses=spark.createDataFrame(RESPONSES, RESPONSES_SCHEMA),
        lookups=spark.createDataFrame(LOOKUPS, LOOKUPS_SCHEMA),
        runs=spark.createDataFrame(RUNS, RUNS_SCHEMA),
        specs=specs,
    )


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_replay_gives_the_golden_gold(landed):
    h = replay_history(landed, materialize=False)
    assert rounded(h.gold.collect()) == rounded(EXPECTED)
    assert h.bronze_fact.count() == 5 and h.silver_fact.count() == 5
    assert h.silver_objects.count() == 3
    assert h.lookup_quarantine.count() == 1


def test_stored_cycles_give_the_golden_gold(spark, landed, tmp_path):
    layout = cycle.Layout(str(tmp_path / "state"))
    cursor = cycle.incremental_run(spark, landed, layout, D(2024, 9, 23))
    assert [r.window_end for r in cursor.collect()] == [D(2024, 9, 30)]
    first = scan_table(spark, layout.gold, replay_history(landed, 1, materialize=False).gold.schema)
    assert first.count() == 2
    cursor = cycle.incremental_run(spark, landed, layout, D(2024, 9, 30))
    assert sorted(r.window_end for r in cursor.collect()) == [D(2024, 9, 30), D(2024, 10, 7)]
    gold = scan_table(spark, layout.gold, first.schema)
    assert rounded(gold.collect()) == rounded(EXPECTED)


def test_two_runs_of_one_date_keep_both(spark, landed, tmp_path):
    day = D(2024, 9, 23)
    both = replace(landed, runs=spark.createDataFrame([(*r[:2], day, *r[3:]) for r in RUNS], RUNS_SCHEMA))
    layout = cycle.Layout(str(tmp_path / "state"))
    for _ in range(3):  # the third finds nothing left to do
        cursor = cycle.incremental_run(spark, both, layout, day)
    assert sorted(r.window_end for r in cursor.collect()) == [D(2024, 9, 30), D(2024, 10, 7)]
    h = replay_history(both, materialize=False)
    gold = rounded(scan_table(spark, layout.gold, h.gold.schema).collect())
    # the later run counts all facts stamped with the date: 1002, 1003 and 1004 on the shared day
    want = [(*r[:10], 3, *r[11:]) if r[0] == 1004 else r for r in EXPECTED]
    assert gold == rounded(want) == rounded(h.gold.collect())
    assert scan_table(spark, layout.bronze_fact, h.bronze_fact.schema).count() == 5


def test_blank_cursor_starts_at_a_given_date(spark, landed, tmp_path):
    late = replace(landed, runs=spark.createDataFrame([(*RUNS[0][:2], D(2024, 9, 25), *RUNS[0][3:])], RUNS_SCHEMA))
    layout = cycle.Layout(str(tmp_path / "state"))
    with pytest.raises(ValueError, match="no succeeded run"):
        cycle.incremental_run(spark, late, layout, D(2024, 9, 25))
    cursor = cycle.incremental_run(spark, late, layout, D(2024, 9, 25), first_date=D(2024, 9, 23))
    assert [r.window_end for r in cursor.collect()] == [D(2024, 9, 30)]
