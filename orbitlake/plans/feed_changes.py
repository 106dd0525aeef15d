"""What later listings change in stored layers: pages that land late, approaches no longer listed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.functions.dates import date_part
from orbitlake.operators.columns import cast_value, spark_type_for
from orbitlake.operators.merge import insert_new
from orbitlake.plans import cycle
from orbitlake.plans.history import keep_first_batch
from orbitlake.plans.specs import FACT_TABLE, GOLD_TABLE, load_spec, rename_preset
from orbitlake.plans.stages import (
    FACT_KEYS,
    GOLD_KEYS,
    OBJECT_KEY,
    ORIGIN,
    PARTITIONS,
    STAMP,
    build_run_facts,
    conform_checked,
    enrich,
)
from orbitlake.session import materialize
from orbitlake.sources.landed import Landed, run_entries
from orbitlake.sources.tables import read_latest, replace_partitions, scan_table, table_exists, write_table

ELEMENT = ORIGIN[1:]


def late_pages(landed: Landed) -> DataFrame:
    """Good pages of succeeded runs that landed after their run had finished (``response_id``)."""
    ended = landed.runs.where(F.col("status") == "succeeded").select("run_id", "finished_at")
    pages = landed.responses.where(F.col("http_status") == 200).join(ended, "run_id")
    return pages.where(F.col("landed_at") > F.col("finished_at")).select("response_id")


def without_pages(landed: Landed, pages: DataFrame) -> Landed:
    """The landed tables as if ``pages`` had never arrived."""
    return replace(landed, responses=landed.responses.join(pages, "response_id", "left_anti"))


def _append_batch(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Insert ``rows`` whose key no other stored row holds; returns them, those stored by a stopped attempt too."""
    rows = materialize(rows, "batch")
    stored = scan_table(spark, path, rows.schema)
    others = insert_new(rows, stored, ELEMENT, null_safe=True)
    new = materialize(insert_new(others, rows, keys, PARTITIONS), "new")
    write_table(insert_new(stored, new, ELEMENT, null_safe=True), path, "append", PARTITIONS, sort_by=["run_id"])
    return new


def load_late_pages(spark: SparkSession, landed: Landed, layout: cycle.Layout) -> DataFrame:
    """Take late pages through bronze, silver and gold as one batch; the gold rows it inserts.

    The batch is stamped with the day after the latest run.  Of several runs the
    first one that lists an approach counts, as in a load on time.  The ids of
    the pages are recorded last: a load that stopped is repeated and adds what
    is missing, while a recorded page is never read again.
    """
    loaded = layout.path("state", "late_pages")
    pages = late_pages(landed)
    if table_exists(spark, loaded):
        pages = pages.join(scan_table(spark, loaded), "response_id", "left_anti")
    pages = materialize(pages, "late")
    latest = landed.runs.agg(F.max("run_date")).first()[0] or dt.date.min
    responses = landed.responses.join(pages, "response_id", "left_semi")
    facts = build_run_facts(run_entries(landed.feed, responses, landed.runs))
    facts = facts.withColumn(STAMP, F.lit(latest + dt.timedelta(days=1)))
    bronze = _append_batch(spark, keep_first_batch(facts, FACT_KEYS, "run_id"), layout.bronze_fact, FACT_KEYS)

    checked = conform_checked(bronze, load_spec(landed.specs, FACT_TABLE), rename_preset(FACT_TABLE), keep=ORIGIN)
    rejected = checked.where(F.col("problem").isNotNull())
    aside = f"{layout.fact_quarantine}/late"
    if table_exists(spark, aside):
        rejected = materialize(insert_new(scan_table(spark, aside), rejected, ELEMENT, null_safe=True), "rejected")
    write_table(rejected, aside, "append")
    good = checked.where(F.col("problem").isNull()).drop("problem")
    silver = _append_batch(spark, good, layout.silver_fact, FACT_KEYS)

    objects = read_latest(spark, layout.silver_objects, cycle.silver_schemas(landed)[1])
    rows = enrich(silver, objects, load_spec(landed.specs, GOLD_TABLE), keep=ORIGIN)
    gold = _append_batch(spark, rows, layout.gold, GOLD_KEYS)
    write_table(pages, loaded, "append")
    return gold.drop(*ORIGIN)


def withdrawn_approaches(landed: Landed) -> DataFrame:
    """Approaches that a later run left out although its window covers their date.

    Per object and date: the last run that listed it and the first later one
    that didn't.  Runs are looked up by date, so an approach meets only the few
    whose window holds it.
    """
    spec = {s.name: s.type for s in load_spec(landed.specs, FACT_TABLE)}
    listed = build_run_facts(run_entries(landed.feed, landed.responses, landed.runs)).select(
        cast_value(F.col(OBJECT_KEY), spark_type_for(spec[OBJECT_KEY]), strict=False).alias(OBJECT_KEY),
        date_part("approach_datetime").alias("approach_date"),
        "run_id",
    )
    last = listed.dropna().groupBy(OBJECT_KEY, "approach_date").agg(F.max("run_id").alias("last_listed_run"))
    runs = landed.runs.where((F.col("status") == "succeeded") & (F.col("window_start") <= F.col("window_end")))
    dates = runs.select("run_id", F.explode(F.sequence("window_start", "window_end")).alias("approach_date"))
    covering = dates.groupBy("approach_date").agg(F.collect_set("run_id").alias("runs"))
    later = F.array_min(F.filter("runs", lambda r: r > F.col("last_listed_run")))
    return last.join(covering, "approach_date").withColumn("withdrawn_by", later).drop("runs").dropna()


def _remove(spark: SparkSession, table: DataFrame, gone: DataFrame, date, path: str) -> None:
    """Write the partitions of ``table`` that hold rows of ``gone`` anew without them."""
    keyed = table.withColumn("__date", date)
    keys = gone.select(OBJECT_KEY, F.col("approach_date").alias("__date"))
    on = [OBJECT_KEY, "__date"]
    touched = keyed.join(keys, on, "left_semi").select(*PARTITIONS).distinct()
    touched = materialize(touched, "touched")
    left = keyed.join(touched, list(PARTITIONS), "left_semi").join(keys, on, "left_anti").select(*table.columns)
    left = materialize(left, "left")
    replace_partitions(left, path, PARTITIONS, sort_by=["run_id"])
    # a week that lost all its rows is not among those just replaced; there are few
    for week in touched.join(left, list(PARTITIONS), "left_anti").collect():
        folder = "/".join(f"{p}={week[p]}" for p in PARTITIONS)
        left.limit(0).drop(*PARTITIONS).write.mode("overwrite").parquet(f"{path}/{folder}")


def withdraw_approaches(spark: SparkSession, landed: Landed, layout: cycle.Layout) -> DataFrame:
    """Remove withdrawn approaches from the stored silver fact and gold; the gold rows removed.

    The list of them comes from the landed feed alone, so a removal that stopped
    halfway is finished by the next one.
    """
    gone = materialize(withdrawn_approaches(landed), "withdrawn")
    gold, silver = scan_table(spark, layout.gold), scan_table(spark, layout.silver_fact)
    removed = gold.join(gone, [OBJECT_KEY, "approach_date"]).select(
        OBJECT_KEY, "name", "approach_date", "approach_time", "relative_velocity", "miss_distance",
        "last_listed_run", "withdrawn_by",
    )
    removed = materialize(removed, "removed")
    _remove(spark, silver, gone, date_part("approach_datetime"), layout.silver_fact)
    _remove(spark, gold, gone, F.col("approach_date"), layout.gold)
    return removed
