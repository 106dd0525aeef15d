"""One incremental cycle against stored tables: bronze, silver, gold, cursor.

Table layout under a state root:

* ``bronze/close_approach_data``   facts, partitioned by year/month/week
* ``bronze/asteroid_data/v=<run>``  objects, one version per run
* ``silver/...``                   the same two tables, cleaned
* ``gold/near_earth_approaches``   enriched facts, partitioned
* ``state/cursor``                 finished windows (dataset, window, run date)
* ``quarantine/lookups``, ``quarantine/facts``  rejected rows, by run
* ``landed/lookups``  answers of a service asked during a run, by run

The run is the unit of every write, so each is safe to repeat and several runs
may share a date.  Stored facts and gold rows carry the run that inserted them
and the landed element they come from: a run inserts the rows whose key no other
run holds and which it hasn't stored itself, even if only part of an earlier
attempt arrived.  Object upserts write the run's own version from the previous
one, and the cursor row is appended only when absent.  A cycle stopped at any
point and run again ends in the state of one uninterrupted cycle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.operators.columns import conform_table
from orbitlake.operators.merge import insert_new, merge_upsert
from orbitlake.plans.history import History
from orbitlake.plans.specs import FACT_TABLE, GOLD_TABLE, OBJECT_TABLE, load_spec, rename_preset
from orbitlake.plans.stages import (
    DATASET,
    FACT_KEYS,
    GOLD_KEYS,
    OBJECT_KEY,
    ORIGIN,
    ORIGIN_SCHEMA,
    PARTITIONS,
    build_dimension,
    build_fact,
    build_run_facts,
    conform_checked,
    enrich,
    in_batch_of,
    one_object_per_id,
)
from orbitlake.session import materialize
from orbitlake.sources.landed import Landed, lookup_keys, run_entries
from orbitlake.sources.live import Service, land_answers
from orbitlake.sources.payloads import parse_documents
from orbitlake.sources.tables import (
    read_latest,
    scan_batch,
    scan_table,
    table_exists,
    version_path,
    write_table,
)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("run_date", T.DateType()),
    ]
)

WINDOW_DAYS = 7


class CycleStopped(RuntimeError):
    """Raised to simulate a cycle stopped right after one table write."""


@dataclass(frozen=True)
class Layout:
    """Paths of the stored tables under one state root."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_fact(self) -> str:
        return self.path("bronze", FACT_TABLE)

    @property
    def facts(self) -> tuple[str, str]:
        """The bronze and the silver fact table."""
        return self.bronze_fact, self.silver_fact

    @property
    def bronze_objects(self) -> str:
        return self.path("bronze", OBJECT_TABLE)

    @property
    def silver_fact(self) -> str:
        return self.path("silver", FACT_TABLE)

    @property
    def silver_objects(self) -> str:
        return self.path("silver", OBJECT_TABLE)

    @property
    def gold(self) -> str:
        return self.path("gold", GOLD_TABLE)

    @property
    def cursor(self) -> str:
        return self.path("state", "cursor")

    @property
    def lookup_quarantine(self) -> str:
        return self.path("quarantine", "lookups")

    @property
    def live_answers(self) -> str:
        return self.path("landed", "lookups")

    @property
    def fact_quarantine(self) -> str:
        return self.path("quarantine", "facts")

    def tables(self) -> dict[tuple[str, str], str]:
        """(layer, table) -> folder of every table the cycle writes."""
        return {
            ("bronze", FACT_TABLE): self.bronze_fact,
            ("bronze", OBJECT_TABLE): self.bronze_objects,
            ("silver", FACT_TABLE): self.silver_fact,
            ("silver", OBJECT_TABLE): self.silver_objects,
            ("gold", GOLD_TABLE): self.gold,
        }


def run_label(run_id: int) -> str:
    """Name of a run's folders; sorts like the run ids."""
    return f"{run_id:012d}"


def _checkpoint(stop_after: str | None, name: str) -> None:
    if stop_after == name:
        raise CycleStopped(f"stopped after writing {name}")


def append_run(spark: SparkSession, rows: DataFrame, path: str, keys, run_id: int) -> None:
    """Insert a run's rows, except those whose key another run holds and those stored already.

    ``rows`` have the ``ORIGIN`` columns and are computed once.
    """
    if not table_exists(spark, path):
        write_table(rows, path, "overwrite", PARTITIONS, sort_by=["run_id"])
        return
    rows = materialize(rows, "batch")
    stored = scan_table(spark, path, rows.schema)
    new = insert_new(stored.where(F.col("run_id") != F.lit(run_id)), rows, keys, PARTITIONS)
    append_missing(spark, new, path, run_id)


def append_missing(spark: SparkSession, rows: DataFrame, path: str, first_run: int, gathered: bool = False) -> None:
    """Append the rows that no run from ``first_run`` on has stored yet.

    A first write that stopped halfway left no finished table: it starts again.
    ``gathered`` rows come with those of a partition in few tasks.  They are written from
    there, unless an earlier attempt has stored some of them.
    """
    mode = "append" if table_exists(spark, path) else "overwrite"
    if mode == "append":
        stored = scan_table(spark, path, rows.schema).where(F.col("run_id") >= F.lit(first_run))
        if not gathered or stored.limit(1).count():
            rows, gathered = insert_new(stored, rows, ORIGIN, null_safe=True), False
    write_table(rows, path, mode, PARTITIONS, rebalance=not gathered, sort_by=["run_id"])


def write_quarantine(spark: SparkSession, rows: DataFrame, path: str, run_id: int) -> None:
    """Rejected rows of one run, replacing what an earlier attempt wrote."""
    write_table(rows, f"{path}/run={run_label(run_id)}", "overwrite")


# ----------------------------------------------------------------- cursor


def read_cursor(spark: SparkSession, layout: Layout) -> DataFrame:
    if not table_exists(spark, layout.cursor):
        return spark.createDataFrame([], CURSOR_SCHEMA)
    return scan_table(spark, layout.cursor, CURSOR_SCHEMA)


def next_window(cursor: DataFrame, run_date, dataset: str = DATASET, days: int = WINDOW_DAYS) -> DataFrame:
    """Next window per dataset: start at the latest window end, or ``run_date``.

    One row per dataset in the cursor plus ``dataset`` when absent; the
    window spans ``days`` + 1 dates and the next starts on its last date.
    """
    latest = cursor.groupBy("dataset").agg(F.max("window_end").alias("last_end"))
    wanted = cursor.sparkSession.createDataFrame([(dataset,)], "dataset string")
    rows = latest.join(wanted, "dataset", "full")
    start = F.coalesce(F.col("last_end"), F.lit(run_date).cast("date"))
    return rows.select(
        "dataset", start.alias("window_start"), F.date_add(start, days).alias("window_end")
    )


def advance_cursor(cursor: DataFrame, finished: DataFrame) -> DataFrame:
    """Cursor rows plus the finished windows not yet recorded (others untouched)."""
    keys = ["dataset", "window_start", "window_end", "run_date"]
    new = finished.select(*keys).distinct()
    return cursor.unionByName(insert_new(cursor, new, keys, null_safe=True))


# ----------------------------------------------------------------- stages


def find_run(landed: Landed, run_date, window_start) -> Row | None:
    """The succeeded run with ``run_date`` for the window from ``window_start``, if there is one."""
    q = landed.runs.where((F.col("status") == "succeeded") & (F.col("run_date") == F.lit(run_date).cast("date")))
    q = q.where(F.col("window_start") == F.lit(window_start).cast("date"))
    rows = q.select("run_id", "run_date", "window_start", "window_end").collect()
    if len(rows) > 1:
        raise ValueError(f"expected one succeeded run for {run_date} from {window_start}, found {len(rows)}")
    return rows[0] if rows else None


def check_pages(landed: Landed, run_id: int) -> None:
    """Fail when a page of the run's window never landed with status 200."""
    r = landed.responses.where(F.col("run_id") == F.lit(run_id))
    missing = (
        r.groupBy("page")
        .agg(F.bool_or(F.col("http_status") == 200).alias("ok"), F.max("page_count").alias("n"))
        .agg(
            F.count(F.when(~F.col("ok"), 1)).alias("failed"),
            F.max("n").alias("n"),
            F.count_distinct(F.when(F.col("ok"), F.col("page"))).alias("ok_pages"),
        )
        .first()
    )
    if missing is None or missing.n is None or missing.failed or missing.ok_pages < missing.n:
        raise RuntimeError(f"feed pages of run {run_id} did not all land; window not advanced")


def load_objects(
    spark: SparkSession, layout: Layout, run_id: int, lookups: DataFrame, latest: Sequence[str] = ("fetched_at", "lookup_id")
) -> None:
    """Upsert a run's accepted lookup answers into the bronze objects; set the others aside with a reason."""
    answers = parse_documents(lookups)
    write_quarantine(
        spark,
        answers.where(F.col("reason").isNotNull()).select("lookup_id", "run_id", "requested_id", "http_status", "reason"),
        layout.lookup_quarantine,
        run_id,
    )
    objects = build_dimension(answers.where(F.col("reason").isNull()), latest=latest)
    objects = materialize(objects.withColumn("run_id", F.lit(run_id).cast("bigint")), "objects")
    merge_upsert(spark, objects, layout.bronze_objects, [OBJECT_KEY], run_label(run_id))


def load_live_objects(spark: SparkSession, landed: Landed, layout: Layout, run_id: int, service: Service) -> None:
    """Ask a service for the objects of a run's new facts and load the answers.

    Each distinct id text is asked for once.  The answers are stored before
    they are parsed, so neither a recomputed plan nor a rerun asks again.  If
    several documents carry one id, that of the requested text sorting last counts.
    """
    path = f"{layout.live_answers}/run={run_label(run_id)}"
    if not table_exists(spark, path):
        entries = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=run_id)
        land_answers(service(lookup_keys(entries)), path, run_id)
    stored = scan_table(spark, path).withColumn("lookup_id", F.lit(None).cast("bigint"))
    load_objects(spark, layout, run_id, stored, latest=["requested_id"])


def bronze_load(
    spark: SparkSession,
    landed: Landed,
    layout: Layout,
    run: Row,
    stop_after: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Load a run's facts (insert-only) and objects (upsert) into bronze.

    Objects come from the landed lookup answers, or from ``service`` if given.
    """
    check_pages(landed, run.run_id)
    entries = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=run.run_id)
    facts = build_run_facts(entries)
    if service is None:
        load_objects(spark, layout, run.run_id, landed.lookups.where(F.col("run_id") == F.lit(run.run_id)))
    else:
        load_live_objects(spark, landed, layout, run.run_id, service)
    _checkpoint(stop_after, "bronze_objects")
    append_run(spark, facts, layout.bronze_fact, FACT_KEYS, run.run_id)
    _checkpoint(stop_after, "bronze_fact")
    return scan_table(spark, layout.bronze_fact, facts.schema).drop(*ORIGIN)


def silver_clean(
    spark: SparkSession, landed: Landed, layout: Layout, run: Row, stop_after: str | None = None
) -> DataFrame:
    """Clean the current bronze batch and the whole object table into silver."""
    fact_spec = load_spec(landed.specs, FACT_TABLE)
    object_spec = load_spec(landed.specs, OBJECT_TABLE)
    bronze_schema = build_run_facts(entries_shape(landed)).schema
    batch = scan_batch(scan_table(spark, layout.bronze_fact, bronze_schema), run.run_date)
    batch = batch.where(F.col("run_id") == F.lit(run.run_id))  # earlier runs of the date are cleaned already
    checked = conform_checked(batch, fact_spec, rename_preset(FACT_TABLE), keep=ORIGIN)
    write_quarantine(spark, checked.where(F.col("problem").isNotNull()), layout.fact_quarantine, run.run_id)
    good = checked.where(F.col("problem").isNull()).drop("problem")
    label = run_label(run.run_id)
    bronze_objects = read_latest(spark, layout.bronze_objects, bronze_object_schema(landed), upto=label)
    cleaned = materialize(one_object_per_id(bronze_objects, object_spec), "objects")
    merge_upsert(spark, cleaned, layout.silver_objects, [OBJECT_KEY], label)
    _checkpoint(stop_after, "silver_objects")
    append_run(spark, good, layout.silver_fact, FACT_KEYS, run.run_id)
    _checkpoint(stop_after, "silver_fact")
    return scan_table(spark, layout.silver_fact, good.schema).drop(*ORIGIN)


def gold_enrich(
    spark: SparkSession, landed: Landed, layout: Layout, run: Row, stop_after: str | None = None
) -> DataFrame:
    """Enrich the current silver batch, join the objects, insert new rows into gold."""
    fact_schema, object_schema = silver_schemas(landed)
    stored = T.StructType(fact_schema.fields + T._parse_datatype_string(ORIGIN_SCHEMA).fields)
    batch = scan_batch(scan_table(spark, layout.silver_fact, stored), run.run_date)
    batch = batch.where(F.col("run_id") <= F.lit(run.run_id))
    batch = in_batch_of(batch, F.lit(run.run_id)).withColumn("run_id", F.lit(run.run_id).cast("bigint"))
    objects = read_latest(spark, layout.silver_objects, object_schema, upto=run_label(run.run_id))
    rows = enrich(batch, objects, load_spec(landed.specs, GOLD_TABLE), keep=ORIGIN)
    append_run(spark, rows, layout.gold, GOLD_KEYS, run.run_id)
    _checkpoint(stop_after, "gold")
    return scan_table(spark, layout.gold, rows.schema).drop(*ORIGIN)


def entries_shape(landed: Landed) -> DataFrame:
    """A frame with the columns of a run's entries, to learn schemas from without a job."""
    run = {"run_id": F.lit(None).cast("bigint"), "run_date": F.lit(None).cast("date")}
    return landed.feed.limit(0).withColumns(run)


def bronze_object_schema(landed: Landed) -> T.StructType:
    """Schema of the bronze object table: its columns and the run that wrote each row."""
    return build_dimension(parse_documents(landed.lookups.limit(0))).schema.add("run_id", T.LongType())


def silver_schemas(landed: Landed) -> tuple[T.StructType, T.StructType]:
    """Schemas of the silver fact and object tables, from the specs."""
    empty_facts = build_fact(entries_shape(landed))
    facts = conform_table(empty_facts, load_spec(landed.specs, FACT_TABLE), rename_preset(FACT_TABLE))
    empty_objects = build_dimension(parse_documents(landed.lookups.limit(0)))
    objects = conform_table(empty_objects, load_spec(landed.specs, OBJECT_TABLE), rename_preset(OBJECT_TABLE))
    return facts.schema, objects.schema


def incremental_run(
    spark: SparkSession,
    landed: Landed,
    layout: Layout,
    run_date,
    stop_after: str | None = None,
    first_date: dt.date | None = None,
    service: Service | None = None,
) -> DataFrame:
    """One full cycle for ``run_date``; returns the cursor after it.

    The window comes from the cursor: it starts at the latest window end, or
    at ``first_date`` (the run date by default) when the cursor is blank.  The
    succeeded run with that date and window supplies the data.  The cursor
    advances only after bronze, silver and gold succeed.  A date whose runs
    are all finished changes nothing; a second run of a date takes the next window.
    With ``service`` the run's objects are looked up there instead of in the landed answers.
    """
    cursor = read_cursor(spark, layout)
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    state = cursor.where(F.col("dataset") == DATASET).agg(
        F.max("window_end").alias("last_end"), F.count_if(F.col("run_date") == F.lit(day)).alias("finished")
    ).first()
    start = state.last_end or first_date or day
    run = find_run(landed, day, start)
    if run is None:
        if state.finished:
            return cursor
        raise ValueError(f"no succeeded run for {day} from {start}")
    bronze_load(spark, landed, layout, run, stop_after, service)
    silver_clean(spark, landed, layout, run, stop_after)
    gold_enrich(spark, landed, layout, run, stop_after)
    finished = spark.createDataFrame(
        [(DATASET, run.window_start, run.window_end, run.run_date)], CURSOR_SCHEMA
    )
    new_rows = insert_new(cursor, finished, list(CURSOR_SCHEMA.names), null_safe=True)
    write_table(new_rows, layout.cursor, "append" if table_exists(spark, layout.cursor) else "overwrite")
    _checkpoint(stop_after, "cursor")
    return read_cursor(spark, layout)


def write_objects(spark: SparkSession, history: History, layout: Layout, label: str) -> None:
    """Store the objects of a computed history; the silver ones are cleaned from the stored bronze ones."""
    path = version_path(layout.bronze_objects, label)
    write_table(history.bronze_objects, path, "overwrite")
    stored = scan_table(spark, path, history.bronze_objects.schema)
    write_table(one_object_per_id(stored, history.object_spec), version_path(layout.silver_objects, label), "overwrite")


def write_history(spark: SparkSession, history: History, layout: Layout, run_id: int) -> None:
    """Store a computed history in the cycle's layout, as left by the run ``run_id``.

    A replay from empty tables leaves the rows of a partition in few tasks, so they are written from there.
    """
    label = run_label(run_id)
    for rows, path in (
        (history.bronze_rows, layout.bronze_fact),
        (history.silver_rows, layout.silver_fact),
        (history.gold_rows, layout.gold),
    ):
        if path not in history.stored:
            write_table(rows, path, "overwrite", PARTITIONS, rebalance=False, sort_by=["run_id"])
    write_objects(spark, history, layout, label)
    write_quarantine(spark, history.lookup_quarantine, layout.lookup_quarantine, run_id)
    write_quarantine(spark, history.fact_quarantine, layout.fact_quarantine, run_id)
    write_table(history.cursor, layout.cursor, "overwrite")
