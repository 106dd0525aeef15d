"""Objects over time: every version of their values, and their approaches around a date.

A *sighting* is an accepted lookup answer of a succeeded run, with its values
converted.  Answers whose id does not convert are left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitlake.operators.columns import conform_columns
from orbitlake.plans.specs import OBJECT_TABLE, load_spec, rename_preset
from orbitlake.plans.stages import OBJECT_KEY, object_rows
from orbitlake.sources.landed import Landed
from orbitlake.sources.payloads import EARTH, accepted_documents
from orbitlake.sources.tables import latest_version, scan_table, version_path, write_table

#: A later answer counts more: by run, then time, then number.
SEEN = ("run_id", "fetched_at", "lookup_id")


def sightings(landed: Landed, runs: DataFrame | None = None) -> DataFrame:
    """Converted object rows of every accepted answer, with ``SEEN`` and the document as ``doc``."""
    runs = landed.runs if runs is None else runs
    ok = runs.where(F.col("status") == "succeeded").select("run_id")
    flat = object_rows(accepted_documents(landed.lookups.join(ok, "run_id", "left_semi")), [*SEEN, "doc"])
    spec = load_spec(landed.specs, OBJECT_TABLE)
    rows = flat.select(*conform_columns(flat, spec, rename_preset(OBJECT_TABLE)), *SEEN, "doc")
    return rows.where(F.col(OBJECT_KEY).isNotNull())


def latest_sighting(rows: DataFrame, values: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """The ``values`` of each object's latest answer (per ``group``)."""
    keys = [*group, OBJECT_KEY]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*SEEN)).alias("__v"))
    return latest.select(*keys, "__v.*")


def object_outlook(landed: Landed, today: dt.date) -> DataFrame:
    """Each object's last approach to Earth up to ``today``, its next one, and how many dates lie ahead.

    The dates come from the approach list of the object's latest document.
    Dates that don't exist or aren't written ``YYYY-MM-DD`` don't count.
    """
    near_earth = F.filter("doc.close_approach_data", lambda a: a["orbiting_body"] == EARTH)
    written = F.transform(near_earth, lambda a: a["close_approach_date"])
    real = F.filter(written, lambda d: (F.length(d) == 10) & d.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    dates = F.array_compact(F.array_distinct(F.transform(real, lambda d: d.try_cast("date"))))
    values = ["name", "is_potentially_hazardous_asteroid", "dates"]
    latest = latest_sighting(sightings(landed).withColumn("dates", dates), values)
    ahead = F.filter("dates", lambda d: d > F.lit(today))
    return latest.select(
        OBJECT_KEY, *values[:2],
        F.array_max(F.filter("dates", lambda d: d <= F.lit(today))).alias("last_approach"),
        F.array_min(ahead).alias("next_approach"),
        F.coalesce(F.size(ahead), F.lit(0)).alias("approaches_ahead"),
    )


def versions_of(seen: DataFrame) -> DataFrame:
    """Number the stretches of runs (``run_id``) in which an object's values stayed the same.

    ``seen`` has one row per run and object at most, so an object's window is
    no longer than the run log.
    """
    values = [c for c in seen.columns if c not in (OBJECT_KEY, "run_id")]
    by_run = Window.partitionBy(OBJECT_KEY).orderBy("run_id")
    now = F.struct(*values)
    firsts = seen.withColumn("__same", now.eqNullSafe(F.lag(now).over(by_run))).where(~F.col("__same"))
    return firsts.select(
        OBJECT_KEY,
        F.row_number().over(by_run).alias("version"),
        F.col("run_id").alias("valid_from_run"),
        F.lead("run_id").over(by_run).alias("valid_to_run"),
        *values,
    )


def extend_object_history(spark: SparkSession, landed: Landed, root: str, upto_run: int) -> DataFrame:
    """Add the succeeded runs up to ``upto_run`` to the history stored under ``root``; returns it.

    Runs that the stored history covers aren't read again, so adding one twice
    changes nothing.  The history is stored anew for each ``upto_run``, and a
    write that stopped halfway is never read.  A stored version stands for the
    run in which it began: numbering those together with the new sightings gives
    what all runs at once would.
    """
    stored = latest_version(spark, root)
    done = -1 if stored is None else int(stored)
    if done < upto_run:
        runs = landed.runs.where(F.col("run_id").between(F.lit(done + 1), F.lit(upto_run)))
        rows = sightings(landed, runs)
        values = [c for c in rows.columns if c not in (OBJECT_KEY, *SEEN, "doc")]
        seen = latest_sighting(rows, values, ["run_id"])
        if stored is not None:
            old = scan_table(spark, version_path(root, stored)).withColumnRenamed("valid_from_run", "run_id")
            seen = old.select(*seen.columns).unionByName(seen)
        stored = f"{upto_run:012d}"
        write_table(versions_of(seen), version_path(root, stored), "overwrite")
    return scan_table(spark, version_path(root, stored))
