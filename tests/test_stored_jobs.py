"""Jobs on stored layers against the same layers computed run by run."""

import datetime as dt
from collections import Counter

import pytest
from plain_history import PlainHistory, clean, day, moment

from orbitlake import stored_jobs
from orbitlake.plans import upkeep
from orbitlake.sources.landed import Landed
from orbitlake.sources.tables import scan_table


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return Landed.load(spark, small_dir)


@pytest.fixture(scope="module")
def plain(landed):
    return PlainHistory(landed)


@pytest.fixture
def layout(spark, landed):
    return stored_jobs.full_history(spark, landed, "test")


def gold_key(r):
    return (r.neo_reference_id, r.approach_date, r.approach_time, r.relative_velocity, r.miss_distance, r.count_per_date)


def plain_key(plain, r):
    when = moment(r.ms)
    return (r.id, day(r), when and when.strftime("%H:%M:%S"), r.kph, r.km, plain.count[r.stamp, day(r)])


def test_fate_of_every_batch_row(spark, small_dir, plain):
    got = {r.run_date: tuple(r)[1:] for r in stored_jobs.gold_batch_counts_job(spark, small_dir).collect()}
    assert got == plain.fate
    assert all(rows == inserted + orphans + repeats for _, rows, inserted, orphans, repeats in got.values())
    assert sum(r[3] for r in got.values()) > 0


def test_closest_approaches_keep_ties(spark, small_dir, plain):
    got = Counter((r.year, r.month, r.week, r.place, r.neo_reference_id, r.miss_distance) for r in stored_jobs.closest_approaches_job(spark, small_dir).collect())
    weeks = {}
    for r in plain.gold:
        if r.km is not None and r.ms is not None:
            d = day(r)
            week = (d.day + d.replace(day=1).weekday() + 6) // 7
            weeks.setdefault((d.year, d.month, week), []).append(r)
    want = Counter()
    for week, rows in weeks.items():
        for r in rows:
            place = 1 + sum(o.km < r.km for o in rows)
            if place <= 10:
                want[(*week, place, r.id, r.km)] += 1
    assert got == want


def test_remeasured_approaches_take_their_newest_values(spark, landed, plain, layout):
    newest = {}
    for r in sorted((c for r in plain.listed if (c := clean(r))), key=lambda r: (r.run, r.entry, r.place)):
        values = newest.setdefault((r.id, r.ms), {})
        values.update({k: getattr(r, k) for k in ("kph", "km") if getattr(r, k) is not None})
    want = Counter()
    for r in plain.silver:
        new = newest[r.id, r.ms] if None not in (r.id, r.ms) else {}
        kph, km = new.get("kph", r.kph), new.get("km", r.km)
        if (kph, km) != (r.kph, r.km):
            want[r.id, moment(r.ms), r.stamp, r.kph, kph, r.km, km] += 1
    before = scan_table(spark, layout.silver_fact).count()
    assert Counter(map(tuple, upkeep.apply_remeasurements(spark, landed, layout).collect())) == want and want
    assert scan_table(spark, layout.silver_fact).count() == before
    assert upkeep.apply_remeasurements(spark, landed, layout).count() == 0


def test_orphans_come_to_gold_once_their_object_is_known(spark, landed, plain, layout):
    held = {(day(r), r.id) for r in plain.gold}
    orphans = [r for r in plain.silver if plain.objects.get(r.id, 0) > r.run and ((day(r), r.id) not in held or r.ms is None)]
    earliest = {}
    for r in orphans:
        earliest.setdefault((day(r), r.id), r.stamp)
    want = Counter(plain_key(plain, r) for r in orphans if r.ms is None or earliest[day(r), r.id] == r.stamp)
    assert Counter(map(gold_key, upkeep.recover_orphans(spark, landed, layout).collect())) == want and want
    assert scan_table(spark, layout.gold).count() == len(plain.gold) + sum(want.values())
    assert upkeep.recover_orphans(spark, landed, layout).count() == 0


def test_gold_rebuilt_from_bronze(spark, landed, plain, layout):
    known = [r for r in plain.silver if r.id in plain.objects]
    first = {}
    for r in known:
        first.setdefault((day(r), r.id), r.stamp)
    want = Counter(plain_key(plain, r) for r in known if r.ms is None or first[day(r), r.id] == r.stamp)
    old = scan_table(spark, layout.gold)
    for label in ("2", "3"):
        gold = upkeep.rebuild_from_bronze(spark, landed.specs, layout, upkeep.generation(layout.root, label))
        assert Counter(map(gold_key, gold.collect())) == want
    assert old.count() == len(plain.gold) < sum(want.values())
    with pytest.raises(ValueError, match="finished generation"):
        upkeep.rebuild_from_bronze(spark, landed.specs, layout, upkeep.generation(layout.root, "3"))
