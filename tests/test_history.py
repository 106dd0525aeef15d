"""The set-based history against stored cycles run one by one (brute force)."""

import pyspark.sql.functions as F
import pytest

from orbitlake.plans import cycle
from orbitlake.plans.history import replay_history
from orbitlake.sources.landed import Landed
from orbitlake.sources.tables import read_latest, scan_table

RUNS = 3


def same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return Landed.load(spark, small_dir)


@pytest.fixture(scope="module")
def first_runs(landed):
    return landed.runs.where("status = 'succeeded'").orderBy("run_id").limit(RUNS).collect()


def test_cycles_equal_replay_and_replay_adds_nothing(spark, landed, first_runs, tmp_path):
    layout = cycle.Layout(str(tmp_path / "state"))
    for r in first_runs:
        cycle.incremental_run(spark, landed, layout, r.run_date)
    h = replay_history(landed, first_runs[-1].run_id)
    same(scan_table(spark, layout.gold, h.gold.schema), h.gold)
    same(scan_table(spark, layout.bronze_fact, h.bronze_fact.schema), h.bronze_fact)
    same(scan_table(spark, layout.silver_fact, h.silver_fact.schema), h.silver_fact)
    same(read_latest(spark, layout.silver_objects, h.silver_objects.schema), h.silver_objects)
    # replaying the last run changes nothing, null ids included
    cycle.incremental_run(spark, landed, layout, first_runs[-1].run_date)
    same(scan_table(spark, layout.bronze_fact, h.bronze_fact.schema), h.bronze_fact)
    same(scan_table(spark, layout.gold, h.gold.schema), h.gold)
    assert cycle.read_cursor(spark, layout).count() == RUNS


@pytest.mark.parametrize("stop_after", ["bronze_objects", "bronze_fact", "silver_fact", "gold"])
def test_restart_after_stop_equals_one_cycle(spark, landed, first_runs, tmp_path, stop_after):
    layout = cycle.Layout(str(tmp_path / "state"))
    prev, target = first_runs[0], first_runs[1]
    cycle.write_history(spark, replay_history(landed, prev.run_id), layout, prev.run_id)
    with pytest.raises(cycle.CycleStopped):
        cycle.incremental_run(spark, landed, layout, target.run_date, stop_after=stop_after)
    assert cycle.read_cursor(spark, layout).count() == 1
    cycle.incremental_run(spark, landed, layout, target.run_date)
    h = replay_history(landed, target.run_id)
    same(scan_table(spark, layout.gold, h.gold.schema), h.gold)
    same(scan_table(spark, layout.silver_fact, h.silver_fact.schema), h.silver_fact)
    same(scan_table(spark, layout.bronze_fact, h.bronze_fact.schema), h.bronze_fact)
    assert cycle.read_cursor(spark, layout).count() == 2
