"""Later changes to stored layers: new measures, objects known late, rebuilt layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.operators.columns import quote
from orbitlake.operators.merge import insert_new
from orbitlake.plans import cycle
from orbitlake.plans.history import keep_first_batch
from orbitlake.plans.specs import FACT_TABLE, GOLD_TABLE, OBJECT_TABLE, load_spec, rename_preset
from orbitlake.plans.stages import (
    FACT_KEYS,
    GOLD_KEYS,
    OBJECT_KEY,
    ORIGIN,
    PARTITIONS,
    STAMP,
    build_run_facts,
    conform_checked,
    gold_columns,
    object_side,
    one_object_per_id,
    with_count_per_date,
    with_date_parts,
)
from orbitlake.session import materialize
from orbitlake.sources.landed import Landed, run_entries
from orbitlake.sources.tables import (
    latest_version,
    read_latest,
    replace_partitions,
    scan_table,
    table_exists,
    version_path,
    write_table,
)

MEASURES = ("relative_velocity", "miss_distance")


def apply_remeasurements(spark: SparkSession, landed: Landed, layout: cycle.Layout) -> DataFrame:
    """Give stored approaches the measures of their newest listing; the changed rows.

    The silver fact keeps an approach as it was first listed.  Each measure is
    taken from the newest listing, over all succeeded runs, in which it isn't
    null: the highest run, then entry, then place in its approach list.  Only
    partitions with a changed row are written again, from a finished copy.
    Listings that don't convert don't count.
    """
    silver = scan_table(spark, layout.silver_fact)
    listed = build_run_facts(run_entries(landed.feed, landed.responses, landed.runs))
    checked = conform_checked(listed, load_spec(landed.specs, FACT_TABLE), rename_preset(FACT_TABLE), keep=ORIGIN)
    newest = checked.where(F.col("problem").isNull()).groupBy(*FACT_KEYS).agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.struct(*ORIGIN))).alias(f"new_{m}") for m in MEASURES]
    )
    # null keys match nothing, so such rows stay as they are
    matched = silver.join(newest, list(FACT_KEYS))
    new = {m: F.coalesce(f"new_{m}", m) for m in MEASURES}
    changes = ~F.lit(True)
    for m in MEASURES:
        changes = changes | ~F.col(m).eqNullSafe(new[m])
    changed = materialize(
        matched.where(changes).select(
            *FACT_KEYS[::-1], STAMP, *[c for m in MEASURES for c in (F.col(m).alias(f"old_{m}"), new[m].alias(f"new_{m}"))],
            *PARTITIONS, *ORIGIN,
        ),
        "remeasured",
    )
    touched = silver.join(changed.select(*PARTITIONS).distinct(), list(PARTITIONS), "left_semi")
    by_origin = changed.select(*ORIGIN, F.lit(True).alias("__new"), *[f"new_{m}" for m in MEASURES])
    corrected = touched.join(by_origin, list(ORIGIN), "left").select(
        *[
            F.when(F.col("__new"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in MEASURES else quote(c)
            for c in silver.columns
        ]
    )
    replace_partitions(materialize(corrected, "corrected"), layout.silver_fact, PARTITIONS, sort_by=["run_id"])
    return changed.drop(*PARTITIONS, *ORIGIN)


def recover_orphans(spark: SparkSession, landed: Landed, layout: cycle.Layout) -> DataFrame:
    """Insert approaches into gold whose object was unknown in their time; the new rows.

    Object values are those of now.  ``count_per_date`` is that of the
    approach's own batch, over all its rows.  A date and id that gold holds
    stays as it is; of several batches the earliest one supplies both.
    """
    silver = with_date_parts(scan_table(spark, layout.silver_fact))
    spec = load_spec(landed.specs, GOLD_TABLE)
    gold = scan_table(spark, layout.gold)
    objects = read_latest(spark, layout.silver_objects, cycle.silver_schemas(landed)[1])
    counts = silver.groupBy(STAMP, "approach_date").agg(F.count(OBJECT_KEY).alias("count_per_date"))
    # a row without a date has no key in gold, but the landed element it comes from
    missing = insert_new(gold.where("approach_date is null"), silver, ["entry_id", "element_position"])
    missing = insert_new(gold, missing, GOLD_KEYS)
    same_date = F.col("m.approach_date").eqNullSafe(F.col("c.approach_date")) & (F.col(f"m.{STAMP}") == F.col(f"c.{STAMP}"))
    batch = missing.alias("m").join(counts.alias("c"), same_date).select("m.*", "c.count_per_date")
    joined = batch.join(object_side(objects, batch, spec), OBJECT_KEY)
    rows = keep_first_batch(gold_columns(joined, spec, keep=[*ORIGIN, STAMP]), GOLD_KEYS, STAMP).drop(STAMP)
    rows = materialize(rows, "recovered")
    write_table(rows, layout.gold, "append", PARTITIONS, sort_by=["run_id"])
    return rows.drop(*ORIGIN)


def generation(root: str, label: str) -> cycle.Layout:
    """Layers rebuilt side by side with those under ``root``."""
    return cycle.Layout(f"{root.rstrip('/')}/generations/{label}")


def rebuild_from_bronze(spark: SparkSession, specs: DataFrame, bronze: cycle.Layout, target: cycle.Layout) -> DataFrame:
    """New silver and gold tables from stored bronze alone; returns gold.

    Every batch (extraction date, earliest first) meets the latest values of
    each object.  The tables go to ``target``, whose gold is written last: until
    it is finished, and after that too, the old tables stay readable.
    """
    if table_exists(spark, target.gold):
        raise ValueError(f"{target.root} holds a finished generation")
    label = latest_version(spark, bronze.bronze_objects)
    objects = one_object_per_id(
        scan_table(spark, version_path(bronze.bronze_objects, label)), load_spec(specs, OBJECT_TABLE)
    )
    write_table(objects, version_path(target.silver_objects, label), "overwrite")
    facts = scan_table(spark, bronze.bronze_fact)
    checked = conform_checked(facts, load_spec(specs, FACT_TABLE), rename_preset(FACT_TABLE), keep=ORIGIN)
    write_table(checked.where(F.col("problem").isNotNull()), f"{target.fact_quarantine}/run={label}", "overwrite")
    good = checked.where(F.col("problem").isNull()).drop("problem")
    silver = keep_first_batch(good, FACT_KEYS, STAMP, PARTITIONS)
    write_table(silver, target.silver_fact, "overwrite", PARTITIONS, rebalance=False, sort_by=["run_id"])

    spec = load_spec(specs, GOLD_TABLE)
    dated = with_date_parts(scan_table(spark, target.silver_fact, good.schema))
    batch = with_count_per_date(dated, batch=[STAMP], store=True)
    stored = scan_table(spark, version_path(target.silver_objects, label), objects.schema)
    joined = batch.join(object_side(stored, batch, spec), OBJECT_KEY)
    gold = keep_first_batch(gold_columns(joined, spec, keep=[*ORIGIN, STAMP]), GOLD_KEYS, STAMP, PARTITIONS).drop(STAMP)
    write_table(gold, target.gold, "overwrite", PARTITIONS, rebalance=False, sort_by=["run_id"])
    return scan_table(spark, target.gold, gold.schema).drop(*ORIGIN)
