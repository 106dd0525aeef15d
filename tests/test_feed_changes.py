"""Late pages, withdrawn approaches, object versions and table comparison against plain loops."""

import datetime as dt
import itertools
import json
import random
from collections import Counter, defaultdict

import pytest
from plain_history import PlainHistory, clean, day, moment
from pyspark.sql import functions as F

from orbitlake import catalog, stored_jobs
from orbitlake.operators.compare import changed_keys
from orbitlake.plans import feed_changes, objects
from orbitlake.sources.landed import Landed
from orbitlake.sources.tables import scan_table


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return Landed.load(spark, small_dir)


def test_late_pages_form_one_batch(spark, landed):
    late = feed_changes.late_pages(landed)
    in_time = feed_changes.without_pages(landed, late)
    plain = PlainHistory(in_time)
    only_late = feed_changes.without_pages(landed, landed.responses.join(late, "response_id", "left_anti").select("response_id"))
    facts = []  # the first run that lists an approach counts
    for _, rows in itertools.groupby(PlainHistory(only_late).listed, key=lambda r: r.run):
        facts += PlainHistory.fresh(plain.bronze + facts, list(rows), lambda r: (r.ms, r.id))
    batch = PlainHistory.fresh(plain.silver, [c for r in facts if (c := clean(r))], lambda r: (r.ms, r.id))
    count = Counter(day(r) for r in batch if r.id is not None)
    gold = PlainHistory.fresh(plain.gold, [r for r in batch if r.id in plain.objects], lambda r: (day(r), r.id))
    want = Counter((r.id, day(r), r.kph, r.km, count[day(r)]) for r in gold)

    layout = stored_jobs.full_history(spark, in_time, "test")
    got = feed_changes.load_late_pages(spark, landed, layout).collect()
    assert want and want == Counter((r.neo_reference_id, r.approach_date, r.relative_velocity, r.miss_distance, r.count_per_date) for r in got)
    stored = lambda: [scan_table(spark, p).count() for p in (layout.bronze_fact, layout.silver_fact, layout.gold)]
    after = [len(plain.bronze) + len(facts), len(plain.silver) + len(batch), len(plain.gold) + len(gold)]
    assert stored() == after
    assert feed_changes.load_late_pages(spark, landed, layout).count() == 0 and stored() == after


def test_withdrawn_approaches_leave_both_layers(spark, landed):
    plain = PlainHistory(landed)
    last = {}
    for r in plain.listed:
        if r.ms is not None and (c := clean(r._replace(kph=None, km=None))) and c.id is not None:
            last[c.id, day(r)] = max(r.run, last.get((c.id, day(r)), 0))
    gone = {}
    for (i, date), run in last.items():
        later = [r.run_id for r in plain.runs if r.run_id > run and r.window_start <= date <= r.window_end]
        if later:
            gone[i, date] = (run, min(later))
    removed = [r for r in plain.gold if (r.id, day(r)) in gone]
    want = Counter((r.id, day(r), r.kph, r.km, *gone[r.id, day(r)]) for r in removed)
    layout = stored_jobs.full_history(spark, landed, "test")
    got = feed_changes.withdraw_approaches(spark, landed, layout).collect()
    assert want and want == Counter(
        (r.neo_reference_id, r.approach_date, r.relative_velocity, r.miss_distance, r.last_listed_run, r.withdrawn_by) for r in got
    )
    silver = Counter((r.neo_reference_id, r.approach_datetime) for r in scan_table(spark, layout.silver_fact).collect())
    assert silver == Counter((r.id, moment(r.ms)) for r in plain.silver if (r.id, day(r)) not in gone)
    assert scan_table(spark, layout.gold).count() == len(plain.gold) - len(removed)
    assert feed_changes.withdraw_approaches(spark, landed, layout).count() == 0


def test_a_week_that_loses_all_its_rows_is_emptied(spark, landed, tmp_path):
    rows = [(1, dt.date(2024, 1, 2), 2024, 1, 1, 1), (2, dt.date(2024, 1, 9), 2024, 1, 2, 1), (1, dt.date(2024, 1, 9), 2024, 1, 2, 1)]
    table = spark.createDataFrame(rows, "neo_reference_id int, approach_date date, year int, month int, week int, run_id long")
    table.write.partitionBy("year", "month", "week").parquet(str(tmp_path / "t"))
    stored, gone = scan_table(spark, str(tmp_path / "t"), table.schema), table.where("neo_reference_id = 1")
    feed_changes._remove(spark, stored, gone, F.col("approach_date"), str(tmp_path / "t"))
    assert [tuple(r) for r in scan_table(spark, str(tmp_path / "t"), table.schema).collect()] == [rows[1]]


def test_versions_of_objects(spark, landed, small_dir, tmp_path):
    runs = [r.run_id for r in catalog.succeeded_runs(landed)]
    history = objects.extend_object_history(spark, landed, str(tmp_path / "all"), runs[-1])
    whole = {tuple(r) for r in history.collect()}
    assert {tuple(r) for r in stored_jobs.object_history_job(spark, small_dir).collect()} == whole
    for run in (runs[3], runs[3], runs[40], runs[7], runs[-1], runs[-1]):
        steps = objects.extend_object_history(spark, landed, str(tmp_path / "steps"), run)
    assert {tuple(r) for r in steps.collect()} == whole
    current = history.where("valid_to_run is null").drop("version", "valid_from_run", "valid_to_run")
    latest = catalog.dimension_latest_job(spark, small_dir).select(*current.columns)
    assert Counter(map(tuple, current.collect())) == Counter(map(tuple, latest.collect()))


def test_values_that_return_form_a_new_version(spark):
    seen = [(1, 1, "a"), (1, 2, "a"), (1, 5, "b"), (1, 6, "a"), (2, 3, None), (2, 4, None), (2, 9, " ")]
    rows = objects.versions_of(spark.createDataFrame(seen, "neo_reference_id int, run_id long, name string")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        (1, 1, 1, 5, "a"), (1, 2, 5, 6, "b"), (1, 3, 6, None, "a"), (2, 1, 3, 9, None), (2, 2, 9, None, " "),
    ]


def test_outlook_equals_plain_python(spark, landed, small_dir):
    ok = {r.run_id for r in catalog.succeeded_runs(landed)}
    latest = {}
    for d in sorted((d for d in landed.lookups.collect() if d.run_id in ok and d.http_status == 200), key=lambda d: (d.run_id, d.fetched_at, d.lookup_id)):
        try:
            body = json.loads(d.body)
            if body["neo_reference_id"] is not None and body["close_approach_data"] is not None:
                latest[int(body["neo_reference_id"])] = body
        except (ValueError, KeyError, TypeError):
            continue
    today = max(r.run_date for r in catalog.succeeded_runs(landed))
    want = {}
    for i, body in latest.items():
        dates = {dt.date.fromisoformat(a["close_approach_date"]) for a in body["close_approach_data"] if a.get("orbiting_body") == "Earth"}
        past, ahead = [d for d in dates if d <= today], [d for d in dates if d > today]
        want[i] = (body.get("name"), max(past, default=None), min(ahead, default=None), len(ahead))
    got = stored_jobs.object_outlook_job(spark, small_dir).collect()
    assert {r.neo_reference_id: (r.name, r.last_approach, r.next_approach, r.approaches_ahead) for r in got} == want


def test_comparison_equals_plain_multisets(spark):
    rng = random.Random(5)
    schema = "k int, a string, b double, d date"
    row = lambda: (rng.choice([None, *range(12)]), rng.choice([None, "x", "x "]), rng.choice([None, 0.0, -0.0, 0.1]), rng.choice([None, dt.date(2024, 1, 1)]))
    old = [row() for _ in range(60)]
    new = [*old[:45], *[row() for _ in range(8)], (50, "x", 1.0, None)]
    old += [(60, "x", 1.0, None), (61, "x", 1.0, None), (61, "y", 2.0, None)]
    new += [(61, "x", 2.0, None), (61, "y", 1.0, None)]
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (old, new), strict=True):
        for k, *values in rows:
            side[k][tuple(values)] += 1
    want = {}
    for k in {*sides[0], *sides[1]}:
        a, b = sides[0][k], sides[1][k]
        if a != b:
            column = lambda side, i: Counter(v[i] for v in side.elements())
            names = [n for i, n in enumerate("abd") if column(a, i) != column(b, i)]
            want[k] = ("changed", a.total(), b.total(), names) if a and b else ("added" if b else "removed", a.total(), b.total(), None)
    tables = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    assert {r.k: tuple(r)[1:] for r in changed_keys(*tables, ["k"]).collect()} == want
    assert want[61][3] == [] and want[50][0] == "added" and want[60][0] == "removed"
    assert changed_keys(tables[0], tables[0], ["k"]).count() == 0
