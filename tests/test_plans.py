"""Plan checks: filters reach the scan and the jobs stay on the JVM."""


import pytest
from pyspark.sql import functions as F

from orbitlake import catalog
from orbitlake.plans.cycle import append_missing
from orbitlake.plans.history import SLICES, keep_first_batch, replay_history, with_object_as_of
from orbitlake.plans.stages import build_fact
from orbitlake.sources.landed import Landed, run_entries
from orbitlake.sources.tables import data_files, scan_batch, scan_table, write_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_is_pushed_to_the_scan(spark, small_dir, tmp_path):
    landed = Landed.load(spark, small_dir)
    facts = build_fact(run_entries(landed.feed, landed.responses, landed.runs))
    path = str(tmp_path / "facts")
    write_table(facts, path, "overwrite", ["year", "month", "week"])
    plan = plan_text(scan_batch(scan_table(spark, path, facts.schema), "2024-01-01"))
    assert "PushedFilters: [IsNotNull(extraction_date), EqualTo(extraction_date" in plan


@pytest.mark.parametrize(
    "name",
    ["window_approaches", "conform_table", "dimension_latest", "inner_join", "run_health", "overlap_repeats"],
)
def test_no_python_worker_in_batch_jobs(spark, small_dir, name):
    plan = plan_text(getattr(catalog, f"{name}_job")(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_a_replay_shuffles_the_feed_once(spark, data_root):
    landed = Landed.load(spark, f"{data_root}/sf0.1")
    rows = replay_history(landed, materialize=False).bronze_rows
    plan = plan_text(rows)
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_replayed_partitions_come_from_few_tasks(spark):
    # every key is in all four batches, every tenth row has none
    rows = spark.range(4000).select(
        (F.col("id") % 1000 % 8).alias("part"),
        F.when(F.col("id") % 10 > 0, F.col("id") % 1000).alias("key"),
        F.floor(F.col("id") / 1000).alias("batch"),
    )
    rows = rows.withColumn("part", F.when(F.col("key").isNotNull(), F.col("part")))
    first = keep_first_batch(rows, ["key"], "batch", ["part"])
    assert first.columns == rows.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, keep_first_batch(rows, ["key"], "batch").collect()))
    tasks = first.withColumn("task", F.spark_partition_id()).groupBy("part").agg(F.count_distinct("task"))
    assert first.count() == 900 + 400 and all(n <= SLICES for _, n in tasks.collect())


def test_lookup_answers_are_stored_as_they_are_parsed(spark, data_root):
    landed = Landed.load(spark, f"{data_root}/sf0.1")
    assert "Exchange hashpartitioning" not in plan_text(replay_history(landed, materialize=False).lookup_quarantine)


def test_facts_meet_the_latest_version_of_their_object(spark):
    facts = spark.createDataFrame([(1, 2), (1, 5), (1, 5), (1, 9), (2, 1), (3, 9), (None, 9)], "id int, run int")
    versions = spark.createDataFrame([(1, "c", 6), (1, "a", 3), (1, None, 5), (2, "b", 2), (None, "n", 1)], "id int, name string, v int")
    found = with_object_as_of(facts, versions, "id", "run", "v")
    assert found.columns == ["id", "run", "name"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 5, None), (1, 5, None), (1, 9, "c")]
    spread = found.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(with_object_as_of(facts, versions, "id", "run", "v"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", spread)
    assert plan.count("Exchange hashpartitioning") == 2


def test_gathered_rows_are_appended_from_their_tasks(spark, tmp_path):
    path = str(tmp_path / "facts")
    rows = spark.range(0, 40, 1, 4).selectExpr(
        "id AS entry_id", "0 AS element_position", "id div 20 AS run_id", "2024 AS year", "1 AS month", "2 AS week"
    )
    first, second = rows.where("run_id = 0"), rows.where("run_id = 1")
    append_missing(spark, first, path, 0, gathered=True)
    append_missing(spark, second.where("entry_id < 35"), path, 1, gathered=True)
    assert len(data_files(spark, path)) == 4
    append_missing(spark, second, path, 1, gathered=True)  # the attempt before stopped halfway
    assert sorted(r.entry_id for r in scan_table(spark, path, rows.schema).collect()) == list(range(40))
