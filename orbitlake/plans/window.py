"""One run's window, taken alone: approaches with their objects and measures.

This is the gold stage computed without stored state: the run's facts are
built and cleaned as silver does, the objects are the latest accepted
document of each id up to the run, and the two are joined and enriched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.operators.columns import conform_table
from orbitlake.plans.specs import FACT_TABLE, GOLD_TABLE, OBJECT_TABLE, load_spec, rename_preset
from orbitlake.plans.stages import (
    OBJECT_COLUMNS,
    build_fact,
    conform_checked,
    enrich,
    object_rows,
)
from orbitlake.sources.landed import Landed, run_entries
from orbitlake.sources.payloads import accepted_documents


def objects_as_of(lookups: DataFrame, max_run_id: int | None = None) -> DataFrame:
    """Latest accepted document per id over runs up to ``max_run_id``.

    Latest run first, then latest ``fetched_at``, then larger ``lookup_id``;
    a grouped ``max_by`` that combines map-side.
    """
    src = lookups if max_run_id is None else lookups.where(F.col("run_id") <= F.lit(max_run_id))
    flat = object_rows(accepted_documents(src), ["run_id", "fetched_at", "lookup_id"])
    latest = flat.groupBy("neo_reference_id").agg(
        F.max_by(
            F.struct(*[c for c in OBJECT_COLUMNS if c != "neo_reference_id"]),
            F.struct("run_id", "fetched_at", "lookup_id"),
        ).alias("__doc")
    )
    return latest.select("neo_reference_id", "__doc.*")


def clean_objects(objects: DataFrame, specs: DataFrame) -> DataFrame:
    """Conform flat object rows to the object spec (lenient conversion)."""
    spec = load_spec(specs, OBJECT_TABLE)
    return conform_table(objects, spec, rename_preset(OBJECT_TABLE), strict=False)


def clean_facts(facts: DataFrame, specs: DataFrame) -> DataFrame:
    """Conform flat fact rows to the fact spec, dropping rows that fail conversion."""
    spec = load_spec(specs, FACT_TABLE)
    checked = conform_checked(facts, spec, rename_preset(FACT_TABLE))
    return checked.where(F.col("problem").isNull()).drop("problem")


def window_approaches(landed: Landed, run_id: int) -> DataFrame:
    """Each approach of run ``run_id``'s window with its object and measures.

    Columns follow the gold spec: object attributes, mean diameter, albedo,
    velocity, distance, approach date and time, the number of approaches
    listed that day in the batch, and the calendar partition columns.
    """
    entries = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=run_id)
    batch = clean_facts(build_fact(entries), landed.specs)
    objects = clean_objects(objects_as_of(landed.lookups, run_id), landed.specs)
    return enrich(batch, objects, load_spec(landed.specs, GOLD_TABLE))
