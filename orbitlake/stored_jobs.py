"""Named jobs on stored layers: catching up, correcting, rebuilding and reporting.

As in :mod:`orbitlake.catalog`, each takes ``(spark, base_dir)`` and stores its
tables under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.catalog import all_facts, previous_and_last, seeded_layout, succeeded_runs
from orbitlake.operators.compare import changed_keys
from orbitlake.operators.merge import Condition, insert_in_order
from orbitlake.plans import audits, cycle, feed_changes, objects, upkeep
from orbitlake.plans.catch_up import apply_runs, catch_up
from orbitlake.plans.history import replay_history
from orbitlake.plans.stages import GOLD_KEYS, OBJECT_COLUMNS, ORIGIN, build_fact
from orbitlake.session import scratch_dir
from orbitlake.sources.landed import Landed, raw_feed_entries
from orbitlake.sources.live import Service
from orbitlake.sources.tables import read_latest, scan_table, version_path, write_table

#: An approach listed again with a time revised by two minutes at most.
REVISED_TIME = Condition(
    "src.neo_reference_id = tgt.neo_reference_id"
    " AND abs(timestampdiff(MICROSECOND, tgt.approach_datetime, src.approach_datetime)) <= 120000000",
    near="approach_datetime",
    within=120,
)


def merge_on_condition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All runs' facts merged in order, without approaches listed again with a slightly revised time."""
    facts = all_facts(Landed.load(spark, base_dir)).select(
        "run_id", "neo_reference_id", "approach_datetime", "relative_velocity__kilometers_per_hour",
        "miss_distance__kilometers", "extraction_date",
    )
    return insert_in_order(facts, REVISED_TIME, "run_id")


def raw_feed_load(answers: DataFrame, approach_type) -> DataFrame:
    """Flat approach rows of raw feed answers (``response_id``, ``run_date``, ``http_status``, ``body``)."""
    facts = build_fact(raw_feed_entries(answers, approach_type), carry=["response_id"])
    return facts.select("response_id", *[c for c in facts.columns if c != "response_id"])


def bronze_load_live(spark: SparkSession, landed: Landed, service: Service) -> DataFrame:
    """The bronze objects after the latest run asked ``service`` for its objects."""
    prev, last = previous_and_last(landed)
    layout = cycle.Layout(scratch_dir(spark, "bronze_load_live"))
    if prev is not None:
        stored = replay_history(landed, prev.run_id, materialize=False).bronze_objects
        write_table(stored, version_path(layout.bronze_objects, cycle.run_label(prev.run_id)), "overwrite")
    cycle.load_live_objects(spark, landed, layout, last.run_id, service)
    stored = read_latest(spark, layout.bronze_objects, cycle.bronze_object_schema(landed))
    return stored.select(*OBJECT_COLUMNS, (F.col("run_id") == F.lit(last.run_id)).alias("fetched_now"))


def half_way(spark: SparkSession, landed: Landed, name: str) -> tuple[cycle.Layout, int]:
    """Stored tables after the first half of the succeeded runs, and the last of these."""
    runs = succeeded_runs(landed)
    done = runs[: len(runs) // 2]
    last = done[-1] if done else None
    return seeded_layout(spark, landed, last, name), last.run_id if last else -1


def catch_up_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The windows missed since the first half of the runs, applied to the stored tables."""
    landed = Landed.load(spark, base_dir)
    layout, _ = half_way(spark, landed, "catch_up_run")
    first = landed.runs.agg(F.min("window_start")).first()[0]
    return catch_up(spark, landed, layout, first)


def history_backfill_from_base_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows that the second half of the runs adds to the stored tables of the first half."""
    landed = Landed.load(spark, base_dir)
    layout, last = half_way(spark, landed, "history_backfill_from_base")
    apply_runs(spark, landed, layout, succeeded_runs(landed)[-1].run_id)
    gold = replay_history(landed, upto_run_id=-1, materialize=False).gold_rows
    return scan_table(spark, layout.gold, gold.schema).where(F.col("run_id") > F.lit(last)).drop(*ORIGIN)


def full_history(spark: SparkSession, landed: Landed, name: str) -> cycle.Layout:
    """All layers as every succeeded run in turn leaves them."""
    runs = succeeded_runs(landed)
    return seeded_layout(spark, landed, runs[-1] if runs else None, name)


def apply_remeasurements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored approaches whose velocity or distance a later run listed anew, before and after."""
    landed = Landed.load(spark, base_dir)
    return upkeep.apply_remeasurements(spark, landed, full_history(spark, landed, "apply_remeasurements"))


def recover_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approaches added to gold because their object has become known since."""
    landed = Landed.load(spark, base_dir)
    return upkeep.recover_orphans(spark, landed, full_history(spark, landed, "recover_orphans"))


def rebuild_from_bronze_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rebuilt from the stored bronze tables beside the old layers."""
    landed = Landed.load(spark, base_dir)
    layout = full_history(spark, landed, "rebuild_from_bronze")
    return upkeep.rebuild_from_bronze(spark, landed.specs, layout, upkeep.generation(layout.root, "2"))


def gold_batch_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows inserted into gold, dropped as orphans and dropped as repeats, by batch."""
    landed = Landed.load(spark, base_dir)
    history = replay_history(landed)
    return audits.gold_batch_counts(history.silver_fact, history.object_versions, landed.runs)


def closest_approaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten closest approaches of each week of the month."""
    history = replay_history(Landed.load(spark, base_dir))
    return audits.closest_approaches(history.gold, history.silver_objects)


def compare_generations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose gold rows differ between the stored table and one rebuilt from bronze."""
    landed = Landed.load(spark, base_dir)
    layout = full_history(spark, landed, "compare_generations")
    rebuilt = upkeep.rebuild_from_bronze(spark, landed.specs, layout, upkeep.generation(layout.root, "2"))
    return changed_keys(scan_table(spark, layout.gold, rebuilt.schema), rebuilt, GOLD_KEYS)


def load_late_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows from feed pages that landed after their run, added to tables stored without them."""
    landed = Landed.load(spark, base_dir)
    in_time = feed_changes.without_pages(landed, feed_changes.late_pages(landed))
    return feed_changes.load_late_pages(spark, landed, full_history(spark, in_time, "load_late_pages"))


def withdraw_approaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows removed because a later run no longer lists their approach."""
    landed = Landed.load(spark, base_dir)
    return feed_changes.withdraw_approaches(spark, landed, full_history(spark, landed, "withdraw_approaches"))


def object_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each object: the latest run added to the stored history of those before."""
    landed = Landed.load(spark, base_dir)
    root = scratch_dir(spark, "object_history")
    before, last = previous_and_last(landed)
    if before is not None:
        objects.extend_object_history(spark, landed, root, before.run_id)
    return objects.extend_object_history(spark, landed, root, last.run_id)


def object_outlook_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last and next approach to Earth of every object, seen from the date of the latest run."""
    landed = Landed.load(spark, base_dir)
    today = max(run.run_date for run in succeeded_runs(landed))
    return objects.object_outlook(landed, today)
