"""The pure (storage-free) parts of the bronze, silver and gold stages.

* ``build_fact``       feed entries -> one flat approach row per element,
                       with calendar partition columns and the batch stamp
* ``build_dimension``  accepted lookup documents -> one object row per id
* ``conform_checked``  spec-driven cleaning that marks rows failing conversion
* ``enrich``           measures, per-date counts and the fact-object join

Storage-facing stages (merges, versions, cursor) are in ``plans.cycle``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.dates import (
    date_part,
    epoch_ms_to_timestamp,
    month_of,
    time_part,
    week_of_month,
    year_of,
)
from orbitlake.functions.measures import albedo, midpoint
from orbitlake.operators.columns import (
    SpecColumn,
    cast_value,
    conform_columns,
    quote,
    rename_pattern,
    renamed,
    spark_type_for,
    spec_path_to_column,
)
from orbitlake.operators.nested import explode_records
from orbitlake.operators.relational import count_per_group
from orbitlake.sources.payloads import document_columns

FACT_KEYS = ("approach_datetime", "neo_reference_id")
GOLD_KEYS = ("approach_date", "neo_reference_id")
OBJECT_KEY = "neo_reference_id"
PARTITIONS = ("year", "month", "week")
STAMP = "extraction_date"
#: On stored rows, the run that inserted them and the landed element they come
#: from.  Readers name the columns they want, so these stay out of results.
ORIGIN = ("run_id", "entry_id", "element_position")
ORIGIN_SCHEMA = "run_id bigint, entry_id bigint, element_position int"
DATASET = "close_approach_data"

OBJECT_COLUMNS = [
    "neo_reference_id",
    "name",
    "nasa_jpl_url",
    "is_potentially_hazardous_asteroid",
    "absolute_magnitude_h",
    "estimated_diameter__kilometers__estimated_diameter_min",
    "estimated_diameter__kilometers__estimated_diameter_max",
    "estimated_diameter__meters__estimated_diameter_min",
    "estimated_diameter__meters__estimated_diameter_max",
    "approaches_to_earth",
]


def with_calendar(df: DataFrame, ts: str = "approach_datetime") -> DataFrame:
    """Add year, month and Monday-based week of month of ``ts``."""
    return df.withColumns(
        {"year": year_of(ts), "month": month_of(ts), "week": week_of_month(ts)}
    )


def build_fact(
    entries: DataFrame,
    carry: Sequence[str] = (),
    stamp_from: str = "run_date",
    position: str | None = None,
) -> DataFrame:
    """Feed entries to flat approach rows of one or more runs.

    One row per element of ``close_approach_data`` (an empty or null list
    gives no row), the element's fields named by path, the entry's id text
    as given, ``approach_datetime`` from epoch milliseconds (zoneless),
    year, month and week of month, and ``extraction_date`` taken from the
    run's date column ``stamp_from``.  ``carry`` columns follow at the end.
    """
    meta = ["neo_reference_id", stamp_from, *[c for c in carry if c != stamp_from]]
    flat = explode_records(entries, "close_approach_data", meta, position=position)
    leaves = [c for c in flat.columns if c not in meta and c != position]
    out = flat.select(
        "neo_reference_id",
        *[quote(c) for c in leaves],
        epoch_ms_to_timestamp("epoch_date_close_approach").alias("approach_datetime"),
        F.col(stamp_from).cast("date").alias(STAMP),
        *[quote(c) for c in carry if c != stamp_from],
        *([position] if position else []),
    )
    out = with_calendar(out)
    first = ["neo_reference_id", *leaves, "approach_datetime", *PARTITIONS, STAMP]
    rest = [c for c in out.columns if c not in first]
    return out.select(*[quote(c) for c in first + rest])


def build_run_facts(entries: DataFrame) -> DataFrame:
    """:func:`build_fact` with the ``ORIGIN`` of each row."""
    return build_fact(entries, carry=ORIGIN[:2], position=ORIGIN[2])


def in_batch_of(facts: DataFrame, run) -> DataFrame:
    """Facts that a run of their date enriches: rows without an approach time only in their own run.

    Such rows have no key by which a second run of the date could know them.
    """
    return facts.where(F.col("approach_datetime").isNotNull() | (F.col("run_id") == run))


def object_rows(accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat object columns of each accepted document, plus ``keep`` columns."""
    return accepted.select(*keep, *document_columns("doc"))


def build_dimension(
    accepted: DataFrame, group: Sequence[str] = (), latest: Sequence[str] = ("fetched_at", "lookup_id")
) -> DataFrame:
    """One flat object row per document id (per ``group``), latest answer wins.

    The latest ``fetched_at`` wins, ties by larger ``lookup_id``, unless
    ``latest`` names other columns.  Chosen
    with ``max_by`` in a grouped aggregate, which combines map-side, so an
    id answered many times never gathers its answers in one task.
    """
    flat = object_rows(accepted, [*group, *latest])
    newest = flat.groupBy(*group, "neo_reference_id").agg(
        F.max_by(
            F.struct(*[quote(c) for c in OBJECT_COLUMNS if c != "neo_reference_id"]),
            F.struct(*latest),
        ).alias("__doc")
    )
    return newest.select(*group, "neo_reference_id", "__doc.*")


def conform_checked(
    df: DataFrame, spec: Sequence[SpecColumn], preset: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform ``df`` to ``spec`` leniently and add ``problem``.

    ``problem`` names the first spec column whose non-null value does not
    convert (empty text, not a number, out of range), or is null when the
    row converts.  Callers keep the clean rows and quarantine the others.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    rx = rename_pattern(preset, ".")
    checks = []
    for s in sorted(spec, key=lambda s: s.position):
        src = spec_path_to_column(s.name)
        if src not in fields:
            raise ValueError(f"spec column {s.name!r} not in table")
        c = F.col(quote(src))
        bad = c.isNotNull() & cast_value(c, spark_type_for(s.type, fields[src]), strict=False).isNull()
        checks.append(F.when(bad, F.lit(f"{renamed(s.name, rx)}: not_convertible")))
    problem = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    return df.select(
        *conform_columns(df, spec, preset, strict=False),
        problem.alias("problem"),
        *[quote(k) for k in keep],
    )


def one_object_per_id(
    objects: DataFrame, spec: Sequence[SpecColumn], group: Sequence[str] = (), latest: Sequence[str] = ()
) -> DataFrame:
    """Object rows conformed to ``spec``, one per integer id (and ``group``).

    ``objects`` are keyed by id text and carry ``run_id``.  Where several texts
    convert to one integer, the row of the latest run counts, then that of the
    text sorting last, then the greatest by the ``latest`` columns.  A text that does not convert gives no key, so its row
    stays in ``objects`` only.
    """
    rows = objects.select(
        *group, *conform_columns(objects, spec, "last"), F.struct("run_id", F.col(OBJECT_KEY), *latest).alias("__latest")
    ).where(F.col(OBJECT_KEY).isNotNull())
    keys = [*group, OBJECT_KEY]
    values = [c for c in rows.columns if c not in (*keys, "__latest")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "__latest").alias("__v"))
    return latest.select(*keys, "__v.*").select(*rows.drop("__latest").columns)


def with_date_parts(facts: DataFrame) -> DataFrame:
    """Add ``approach_date`` and ``approach_time`` (HH:mm:ss) of the approach."""
    return facts.withColumns(
        {
            "approach_date": date_part("approach_datetime"),
            "approach_time": time_part("approach_datetime"),
        }
    )


def with_count_per_date(facts: DataFrame, batch: Sequence[str] = (), store: bool = False) -> DataFrame:
    """Add ``count_per_date``: facts with a non-null id on the same approach date.

    ``batch`` columns scope the count (one batch per run when several are
    processed together).  Counted before any join, repeats included.
    ``store`` writes the counts first, for facts too many to be shuffled to them.
    """
    if not batch:
        return count_per_group(facts, "approach_date", OBJECT_KEY, "count_per_date", store)
    key = F.struct(*[quote(b) for b in batch], F.col("approach_date"))
    return count_per_group(facts, key, OBJECT_KEY, "count_per_date", store)


def with_measures(objects: DataFrame) -> DataFrame:
    """Add mean diameter (float32 inputs, double sum) and albedo to cleaned objects."""
    dims = objects.withColumn(
        "estimated_diameter_avg", midpoint("estimated_diameter_min", "estimated_diameter_max")
    )
    return dims.withColumn("albedo", albedo("estimated_diameter_avg", "absolute_magnitude_h"))


def gold_columns(joined: DataFrame, gold_spec: Sequence[SpecColumn], keep: Sequence[str] = ()) -> DataFrame:
    """Gold spec columns, typed and in position order, plus ``keep`` columns."""
    return joined.select(
        *conform_columns(joined, gold_spec, "last", strict=True), *[quote(k) for k in keep]
    )


def object_side(
    objects: DataFrame, facts: DataFrame, gold_spec: Sequence[SpecColumn], keep: Sequence[str] = ()
) -> DataFrame:
    """The object columns gold needs, with measures, keyed by id (plus ``keep``)."""
    dims = with_measures(objects)
    wanted = {s.name for s in gold_spec}
    cols = [
        c for c in dims.columns
        if c == OBJECT_KEY or c in keep or (c in wanted and c not in facts.columns)
    ]
    return dims.select(*cols)


def enrich(
    batch: DataFrame, objects: DataFrame, gold_spec: Sequence[SpecColumn], keep: Sequence[str] = ()
) -> DataFrame:
    """Measures, per-date counts and the join of a silver batch with objects.

    ``count_per_date`` counts the batch rows with a non-null id on each
    approach date before the join, so it includes facts that find no
    object.  The join is inner on the integer id: null or unknown ids drop.
    Output columns and types follow ``gold_spec`` in position order, with the
    ``keep`` columns of the batch at the end.
    """
    facts = with_count_per_date(with_date_parts(batch))
    joined = facts.join(object_side(objects, facts, gold_spec), OBJECT_KEY, "inner")
    return gold_columns(joined, gold_spec, keep)
