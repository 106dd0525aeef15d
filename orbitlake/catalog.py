"""Named jobs over a folder of landed tables.

Each function takes ``(spark, base_dir)``, reads the landed tables under
``base_dir`` and returns a DataFrame; jobs that need stored tables write
them under a fresh folder of the session's checkpoint root.  Jobs with a
run parameter take it from the run log (a small control table): the first
succeeded run for single-run jobs, the latest one where a job merges a run
into everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orbitlake.functions.dates import (
    date_part,
    epoch_ms_to_timestamp,
    month_of,
    time_part,
    week_of_month,
    year_of,
)
from orbitlake.functions.measures import albedo, count_matching, midpoint
from orbitlake.operators import layout as lay
from orbitlake.operators.columns import (
    cast_columns,
    cast_value,
    conform_columns,
    conform_table,
    insert_column,
    keep_columns,
    project_by_position,
    rename_by_pattern,
)
from orbitlake.operators.merge import merge_insert_new, merge_upsert
from orbitlake.operators.nested import explode_records, flatten_structs, pick_fields
from orbitlake.operators.relational import count_per_group, inner_join
from orbitlake.plans import audits, cycle
from orbitlake.plans.history import keep_first_batch, replay_history
from orbitlake.plans.specs import FACT_TABLE, GOLD_TABLE, OBJECT_TABLE, load_spec, rename_preset
from orbitlake.plans.specs import schema_spec_check as check_specs
from orbitlake.plans.stages import ORIGIN
from orbitlake.plans.stages import build_dimension as dimension_of
from orbitlake.plans.stages import build_fact as fact_of
from orbitlake.plans.stages import object_rows
from orbitlake.plans.window import window_approaches as window_approaches_of
from orbitlake.session import scratch_dir
from orbitlake.sources import landed as src
from orbitlake.sources.landed import Landed, run_entries
from orbitlake.sources.payloads import (
    DOCUMENT_FIELDS,
    EARTH,
    accepted_documents,
    skip_bad_payloads,
)
from orbitlake.sources.payloads import lookup_quarantine as quarantine_of
from orbitlake.sources.tables import (
    count_files,
    read_latest,
    rows_per_file,
    scan_batch,
    scan_table,
    write_table,
)
from orbitlake.streaming import drivers as streams


# ---------------------------------------------------------------- helpers


def succeeded_runs(landed: Landed) -> list[Row]:
    """Succeeded runs in run order (the run log is a small control table)."""
    return (
        landed.runs.where(F.col("status") == "succeeded")
        .select("run_id", "run_date", "window_start", "window_end")
        .orderBy("run_id")
        .collect()
    )


def first_run(landed: Landed) -> Row:
    runs = succeeded_runs(landed)
    if not runs:
        raise ValueError("no succeeded run in the run log")
    return runs[0]


def last_run(landed: Landed) -> Row:
    runs = succeeded_runs(landed)
    if not runs:
        raise ValueError("no succeeded run in the run log")
    return runs[-1]


def records(landed: Landed) -> DataFrame:
    """One flat row per approach element of every feed row."""
    return explode_records(landed.feed, "close_approach_data", ["entry_id", "neo_reference_id"])


def all_facts(landed: Landed, carry=("run_id",)) -> DataFrame:
    """build_fact of every succeeded run, duplicates kept."""
    return fact_of(run_entries(landed.feed, landed.responses, landed.runs), carry=carry)


def accepted(landed: Landed) -> DataFrame:
    return accepted_documents(landed.lookups)


def with_approach_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "approach_datetime", epoch_ms_to_timestamp("epoch_date_close_approach")
    )


# ------------------------------------------------------- nested and fields


def count_matching_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earth approaches in each accepted lookup document's approach list."""
    a = accepted(Landed.load(spark, base_dir))
    return a.select(
        "lookup_id",
        count_matching(F.col("doc.close_approach_data"), "orbiting_body", EARTH)
        .cast("int")
        .alias("approaches_to_earth"),
    )


def flatten_structs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every nested leaf of each accepted document as a top-level column."""
    a = accepted(Landed.load(spark, base_dir))
    return flatten_structs(a.select("lookup_id", "doc.*"))


def explode_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat row per approach element of each feed entry."""
    return records(Landed.load(spark, base_dir))


def pick_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitelisted top-level fields of each accepted document."""
    a = accepted(Landed.load(spark, base_dir))
    out = pick_fields(a, "doc", DOCUMENT_FIELDS, keep=["lookup_id"])
    doc_type = {f.name: f.dataType for f in a.schema["doc"].dataType.fields}
    return out.select(
        "lookup_id",
        *[F.col(f).cast(doc_type[f]).alias(f) if f != "estimated_diameter" else F.col(f) for f in DOCUMENT_FIELDS],
    )


# -------------------------------------------------------------- columns


PATH_COLUMNS = ["relative_velocity__kilometers_per_hour", "miss_distance__kilometers"]


def renamed_records(landed: Landed) -> DataFrame:
    r = records(landed).select("entry_id", "neo_reference_id", *PATH_COLUMNS)
    return rename_by_pattern(r, PATH_COLUMNS, preset="first")


def keep_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with only the listed columns that exist, in table order."""
    feed = Landed.load(spark, base_dir).feed
    return keep_columns(feed, ["landed_at", "neo_reference_id", "no_such_column", "entry_id"])


def rename_by_pattern_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approach velocity and distance columns renamed to their first path part."""
    return renamed_records(Landed.load(spark, base_dir))


def cast_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, velocity and distance text cast leniently to int and doubles."""
    r = renamed_records(Landed.load(spark, base_dir))
    c = cast_columns(
        r, ["neo_reference_id", "relative_velocity", "miss_distance"], ["int", "double", "double"], strict=False
    )
    return c.select("entry_id", "neo_reference_id", "relative_velocity", "miss_distance")


def conformed_facts(landed: Landed) -> DataFrame:
    spec = load_spec(landed.specs, FACT_TABLE)
    return conform_table(all_facts(landed, carry=()), spec, rename_preset(FACT_TABLE), strict=False)


def conform_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All succeeded runs' facts conformed to the declared fact spec."""
    return conformed_facts(Landed.load(spark, base_dir))


def project_by_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed facts projected in the gold spec's position order."""
    landed = Landed.load(spark, base_dir)
    return project_by_position(conformed_facts(landed), load_spec(landed.specs, GOLD_TABLE))


def insert_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed responses with the first run's date inserted after run_id."""
    landed = Landed.load(spark, base_dir)
    d = first_run(landed).run_date
    return insert_column(landed.responses, 2, "batch_date", F.lit(d).cast("date"))


def schema_spec_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity of each declared spec: positions, renamed names, types."""
    return check_specs(Landed.load(spark, base_dir).specs)


# ------------------------------------------------------ dates and measures


def epoch_ms_to_timestamp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approach epoch milliseconds as zoneless timestamps."""
    r = with_approach_time(records(Landed.load(spark, base_dir)))
    return r.select("entry_id", "epoch_date_close_approach", "approach_datetime")


def year_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year and month of each approach time."""
    r = with_approach_time(records(Landed.load(spark, base_dir)))
    return r.select(
        "entry_id", "approach_datetime",
        year_of("approach_datetime").alias("year"), month_of("approach_datetime").alias("month"),
    )


def week_of_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday-based week of month of each approach."""
    r = with_approach_time(records(Landed.load(spark, base_dir)))
    return r.select("entry_id", "approach_datetime", week_of_month("approach_datetime").alias("week"))


def date_part_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar date of each approach."""
    r = with_approach_time(records(Landed.load(spark, base_dir)))
    return r.select("entry_id", "approach_datetime", date_part("approach_datetime").alias("approach_date"))


def time_part_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time of day of each approach as HH:mm:ss."""
    r = with_approach_time(records(Landed.load(spark, base_dir)))
    return r.select("entry_id", "approach_datetime", time_part("approach_datetime").alias("approach_time"))


def stamp_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first run's window entries stamped with the run's date."""
    landed = Landed.load(spark, base_dir)
    r = first_run(landed)
    e = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=r.run_id)
    return e.select("entry_id", "neo_reference_id", F.col("run_date").cast("date").alias("extraction_date"))


def midpoint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean estimated diameter (km) of each accepted document."""
    a = accepted(Landed.load(spark, base_dir))
    km = F.col("doc.estimated_diameter.kilometers")
    return a.select(
        "lookup_id",
        midpoint(cast_value(km.getField("estimated_diameter_min"), "float", strict=False),
                 cast_value(km.getField("estimated_diameter_max"), "float", strict=False)).alias("estimated_diameter_avg"),
    )


def albedo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albedo of each accepted document from mean diameter and magnitude."""
    a = accepted(Landed.load(spark, base_dir))
    km = F.col("doc.estimated_diameter.kilometers")
    d = midpoint(cast_value(km.getField("estimated_diameter_min"), "float", strict=False),
                 cast_value(km.getField("estimated_diameter_max"), "float", strict=False))
    h = cast_value(F.col("doc.absolute_magnitude_h"), "float", strict=False)
    return a.select("lookup_id", albedo(d, h).alias("albedo"))


# --------------------------------------------------- joins and group counts


def dimension_latest_of(landed: Landed) -> DataFrame:
    """Cleaned objects after all succeeded runs, one row per integer id.

    Each id takes the values of its latest accepted document: latest run,
    then latest ``fetched_at``, then larger ``lookup_id``; a grouped
    ``max_by`` that combines map-side.
    """
    ok = landed.runs.where(F.col("status") == "succeeded").select("run_id")
    docs = accepted_documents(landed.lookups.join(ok, "run_id", "left_semi"))
    flat = object_rows(docs, ["run_id", "fetched_at", "lookup_id"])
    spec = load_spec(landed.specs, OBJECT_TABLE)
    cleaned = flat.select(
        *conform_columns(flat, spec, rename_preset(OBJECT_TABLE)), "run_id", "fetched_at", "lookup_id"
    ).where(F.col("neo_reference_id").isNotNull())
    values = [s for s in cleaned.columns if s not in ("neo_reference_id", "run_id", "fetched_at", "lookup_id")]
    return (
        cleaned.groupBy("neo_reference_id")
        .agg(F.max_by(F.struct(*values), F.struct("run_id", "fetched_at", "lookup_id")).alias("__v"))
        .select("neo_reference_id", "__v.*")
    )


def dimension_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned object table after all runs."""
    return dimension_latest_of(Landed.load(spark, base_dir))


def inner_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest objects joined with every conformed fact on the object id."""
    landed = Landed.load(spark, base_dir)
    return inner_join(
        dimension_latest_of(landed),
        conformed_facts(landed),
        "neo_reference_id",
        select=["neo_reference_id", "name", "approach_datetime", "relative_velocity", "miss_distance"],
    )


def count_per_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each conformed fact with the number of facts with an id on its date."""
    facts = conformed_facts(Landed.load(spark, base_dir))
    out = count_per_group(facts, date_part("approach_datetime"), "neo_reference_id", "count_per_date")
    return out.select("neo_reference_id", "approach_datetime", "count_per_date")


def partition_file_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per year, month and week partition of the conformed facts."""
    facts = conformed_facts(Landed.load(spark, base_dir))
    return facts.groupBy("year", "month", "week").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------- sources


def window_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed entries of the first succeeded run's window."""
    landed = Landed.load(spark, base_dir)
    return src.window_extract(landed.feed, landed.responses, landed.runs, first_run(landed).run_id)


def lookup_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object ids the first succeeded run must look up."""
    landed = Landed.load(spark, base_dir)
    r = first_run(landed)
    e = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=r.run_id)
    return src.lookup_keys(e)


def keyed_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lookup answers for the first succeeded run's keys."""
    landed = Landed.load(spark, base_dir)
    r = first_run(landed)
    e = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=r.run_id)
    return src.keyed_lookup(landed.lookups, src.lookup_keys(e), r.run_id)


def skip_bad_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lookup answers with the document's object id."""
    lookups = Landed.load(spark, base_dir).lookups
    a = skip_bad_payloads(lookups, scratch_dir(spark, "lookup_quarantine"))
    return a.select(
        "lookup_id", "run_id", "requested_id", "fetched_at",
        F.col("doc.neo_reference_id").alias("neo_reference_id"),
    )


def lookup_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lookup answers with their first reason."""
    return quarantine_of(Landed.load(spark, base_dir).lookups)


def build_fact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat approach rows of the first succeeded run, stamped with its date."""
    landed = Landed.load(spark, base_dir)
    r = first_run(landed)
    e = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=r.run_id)
    return fact_of(e)


def build_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat object row per id from the first succeeded run's lookups."""
    landed = Landed.load(spark, base_dir)
    r = first_run(landed)
    return dimension_of(accepted_documents(landed.lookups.where(F.col("run_id") == r.run_id)))


def window_approaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: the first succeeded run's approaches with objects and measures."""
    landed = Landed.load(spark, base_dir)
    return window_approaches_of(landed, first_run(landed).run_id)


# ------------------------------------------------------------ audits


def landing_delays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed pages that landed more than an hour after the request."""
    return audits.landing_delays(Landed.load(spark, base_dir).responses)


def feed_page_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against landed entry counts of each status-200 page."""
    landed = Landed.load(spark, base_dir)
    return audits.feed_page_audit(landed.responses, landed.feed)


def id_text_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object id texts in the feed that are not clean 32-bit integers."""
    return audits.id_text_anomalies(Landed.load(spark, base_dir).feed)


def fact_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approach elements whose id or measures cannot be cleaned, with reasons."""
    return audits.fact_validation(records(Landed.load(spark, base_dir)))


def run_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages, entries, lookups and rejections per extraction run."""
    landed = Landed.load(spark, base_dir)
    return audits.run_health(
        landed.runs, landed.responses, landed.feed, landed.lookups, quarantine_of(landed.lookups)
    )


def window_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per window and whether one landed every page."""
    landed = Landed.load(spark, base_dir)
    return audits.window_coverage(landed.runs, landed.responses)


def approx_distinct_objects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct objects listed per extraction window."""
    landed = Landed.load(spark, base_dir)
    return audits.approx_distinct_objects(landed.feed, landed.responses, landed.runs)


def late_approaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approach elements dated before their succeeded run's window."""
    landed = Landed.load(spark, base_dir)
    pages = src.run_pages(landed.responses, landed.runs, ("succeeded",))
    entries = landed.feed.join(pages, "response_id")
    facts = explode_records(
        entries, "close_approach_data", ["entry_id", "run_id", "neo_reference_id", "window_start"]
    )
    return audits.late_approaches(facts)


def overlap_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approaches listed by several succeeded runs and whether velocity changed."""
    return audits.overlap_repeats(all_facts(Landed.load(spark, base_dir)))


def source_key_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge keys repeated within one succeeded run's facts."""
    return audits.source_key_repeats(all_facts(Landed.load(spark, base_dir)))


def object_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of object attributes between consecutive succeeded runs."""
    landed = Landed.load(spark, base_dir)
    ok = landed.runs.where(F.col("status") == "succeeded").select("run_id")
    lookups = landed.lookups.join(ok, "run_id", "left_semi")
    return audits.object_changes(dimension_of(accepted_documents(lookups), group=["run_id"]))


def catch_up_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows to run from the first window start up to the latest run date."""
    return audits.catch_up_windows(Landed.load(spark, base_dir).runs)


# ------------------------------------------------------ stored tables

FEED_SLICE = ["entry_id", "response_id", "feed_date", "neo_reference_id", "landed_at"]


def write_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows written with overwrite, append and ignore, then read back.

    Every row comes back exactly twice; a final write in ``error`` mode
    fails and changes nothing.
    """
    feed = Landed.load(spark, base_dir).feed.select(*FEED_SLICE)
    path = scratch_dir(spark, "write_table")
    write_table(feed, path, "overwrite", ["feed_date"])
    write_table(feed, path, "append", ["feed_date"])
    write_table(feed, path, "ignore", ["feed_date"])
    try:
        write_table(feed, path, "error", ["feed_date"])
    except Exception as e:  # the table exists, so the write must fail
        if "already exists" not in str(e).lower() and "PATH_ALREADY_EXISTS" not in str(e):
            raise
    else:
        raise RuntimeError("error-mode write into an existing table did not fail")
    return scan_table(spark, path, feed.schema).select(*FEED_SLICE)


def scan_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed responses stored by start date and read back with their schema."""
    responses = Landed.load(spark, base_dir).responses
    path = scratch_dir(spark, "scan_table")
    write_table(responses, path, "overwrite", ["start_date"])
    return scan_table(spark, path, responses.schema).select(*responses.columns)


BATCH_COLUMNS = [
    "neo_reference_id",
    "epoch_date_close_approach",
    "approach_datetime",
    "relative_velocity__kilometers_per_hour",
    "miss_distance__kilometers",
    "extraction_date",
]


def scan_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first run's batch read back from the stored facts of all runs."""
    landed = Landed.load(spark, base_dir)
    facts = all_facts(landed, carry=())
    path = scratch_dir(spark, "scan_batch")
    write_table(facts.sortWithinPartitions("extraction_date"), path, "overwrite", ["year", "month", "week"])
    stored = scan_table(spark, path, facts.schema)
    return scan_batch(stored, first_run(landed).run_date).select(*BATCH_COLUMNS)


def facts_of_run(landed: Landed, run_id: int) -> DataFrame:
    e = run_entries(landed.feed, landed.responses, landed.runs, statuses=None, run_id=run_id)
    return fact_of(e)


def merge_insert_new_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run's facts merged insert-only into all earlier runs' facts."""
    landed = Landed.load(spark, base_dir)
    r = last_run(landed)
    runs = landed.runs.where(F.col("run_id") < r.run_id)
    target = fact_of(run_entries(landed.feed, landed.responses, runs))
    path = scratch_dir(spark, "merge_insert_new")
    parts = ["year", "month", "week"]
    write_table(target, path, "overwrite", parts)
    merge_insert_new(spark, facts_of_run(landed, r.run_id), path, cycle.FACT_KEYS, parts)
    return scan_table(spark, path, target.schema).select(*BATCH_COLUMNS)


UPSERT_COLUMNS = [
    "neo_reference_id",
    "name",
    "absolute_magnitude_h",
    "estimated_diameter__kilometers__estimated_diameter_min",
    "estimated_diameter__kilometers__estimated_diameter_max",
    "approaches_to_earth",
]


def merge_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run's objects upserted into the first run's objects."""
    landed = Landed.load(spark, base_dir)
    a, b = first_run(landed), last_run(landed)
    dims = {
        r.run_id: dimension_of(accepted_documents(landed.lookups.where(F.col("run_id") == r.run_id)))
        for r in (a, b)
    }
    root = scratch_dir(spark, "merge_upsert")
    merge_upsert(spark, dims[a.run_id], root, ["neo_reference_id"], "0001")
    merge_upsert(spark, dims[b.run_id], root, ["neo_reference_id"], "0002")
    return read_latest(spark, root, dims[a.run_id].schema).select(*UPSERT_COLUMNS)


def merge_bootstrap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both merges of the first run into absent targets: the source as it is."""
    landed = Landed.load(spark, base_dir)
    r = first_run(landed)
    root = scratch_dir(spark, "merge_bootstrap")
    facts = facts_of_run(landed, r.run_id)
    merge_insert_new(spark, facts, f"{root}/facts", cycle.FACT_KEYS, ["year", "month", "week"])
    dims = dimension_of(accepted_documents(landed.lookups.where(F.col("run_id") == r.run_id)))
    merge_upsert(spark, dims, f"{root}/objects", ["neo_reference_id"], "0001")
    return scan_table(spark, f"{root}/facts", facts.schema).select(
        "neo_reference_id", "epoch_date_close_approach", "approach_datetime", "year", "month", "week",
        "extraction_date",
    )


def stored_facts(spark: SparkSession, landed: Landed, name: str) -> tuple[str, DataFrame]:
    facts = all_facts(landed, carry=())
    path = scratch_dir(spark, name)
    write_table(facts, path, "overwrite", ["year", "month", "week"])
    return path, facts


def cluster_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All facts rewritten clustered by batch stamp within their partitions."""
    landed = Landed.load(spark, base_dir)
    path, facts = stored_facts(spark, landed, "cluster_source")
    out = lay.cluster_table(
        spark, path, scratch_dir(spark, "cluster_table"), "extraction_date", ["year", "month", "week"], facts.schema
    )
    return out.select("neo_reference_id", "approach_datetime", "year", "month", "week", "extraction_date")


def compact_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows stored as many small files, compacted into fewer larger ones."""
    feed = Landed.load(spark, base_dir).feed.select(*FEED_SLICE)
    small = scratch_dir(spark, "compact_source")
    # a small-file layout: several files in each date folder, as many however large the feed is
    rows = rows_per_file(feed, "feed_date", files=4, least=5)
    write_table(feed, small, "overwrite", ["feed_date"], max_records_per_file=rows)
    out = lay.compact_table(spark, small, scratch_dir(spark, "compact_table"), ["feed_date"], schema=feed.schema)
    return out.select(*FEED_SLICE)


def zorder_by_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All facts z-ordered by approach time and velocity; one row per file
    with its row count and the value ranges it covers."""
    landed = Landed.load(spark, base_dir)
    path, facts = stored_facts(spark, landed, "zorder_source")
    cols = ["epoch_date_close_approach", "relative_velocity__kilometers_per_hour"]
    src_df = scan_table(spark, path, facts.schema).withColumn(
        "relative_velocity__kilometers_per_hour",
        F.col("relative_velocity__kilometers_per_hour").try_cast("double"),
    )
    typed = scratch_dir(spark, "zorder_typed")
    write_table(src_df, typed, "overwrite")
    out = lay.zorder_table(spark, typed, scratch_dir(spark, "zorder_table"), cols, bits=4, schema=src_df.schema)
    return lay.file_ranges(out, cols)


def clustering_bounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen approximate quantile bounds of approach epoch milliseconds."""
    r = records(Landed.load(spark, base_dir))
    return lay.clustering_bounds(r.select("epoch_date_close_approach"), "epoch_date_close_approach", 16)


# ------------------------------------------------ pipeline and history


def seeded_layout(spark: SparkSession, landed: Landed, upto_run: Row | None, name: str) -> cycle.Layout:
    """A state folder holding the tables as left by runs up to ``upto_run``."""
    layout = cycle.Layout(scratch_dir(spark, name))
    if upto_run is not None:
        cycle.write_history(spark, replay_history(landed, upto_run.run_id, store=layout.facts), layout, upto_run.run_id)
    return layout


def previous_and_last(landed: Landed) -> tuple[Row | None, Row]:
    runs = succeeded_runs(landed)
    if not runs:
        raise ValueError("no succeeded run in the run log")
    return (runs[-2] if len(runs) > 1 else None), runs[-1]


def bronze_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run loaded into bronze on top of all earlier runs."""
    landed = Landed.load(spark, base_dir)
    prev, last = previous_and_last(landed)
    layout = seeded_layout(spark, landed, prev, "bronze_load")
    return cycle.bronze_load(spark, landed, layout, last)


def silver_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run cleaned into silver on top of all earlier runs."""
    landed = Landed.load(spark, base_dir)
    prev, last = previous_and_last(landed)
    layout = seeded_layout(spark, landed, prev, "silver_clean")
    cycle.bronze_load(spark, landed, layout, last)
    return cycle.silver_clean(spark, landed, layout, last)


def gold_enrich_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run enriched into gold on top of all earlier runs."""
    landed = Landed.load(spark, base_dir)
    prev, last = previous_and_last(landed)
    layout = seeded_layout(spark, landed, prev, "gold_enrich")
    cycle.bronze_load(spark, landed, layout, last)
    cycle.silver_clean(spark, landed, layout, last)
    return cycle.gold_enrich(spark, landed, layout, last)


def incremental_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full cycle for the latest run date; returns the cursor after it."""
    landed = Landed.load(spark, base_dir)
    prev, last = previous_and_last(landed)
    layout = seeded_layout(spark, landed, prev, "incremental_run")
    return cycle.incremental_run(spark, landed, layout, last.run_date)


def history_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every layer written as every succeeded run in turn leaves it; returns gold."""
    landed = Landed.load(spark, base_dir)
    layout = cycle.Layout(scratch_dir(spark, "history_backfill"))
    history = replay_history(landed, store=layout.facts)
    runs = succeeded_runs(landed)
    cycle.write_history(spark, history, layout, runs[-1].run_id if runs else 0)
    return scan_table(spark, layout.gold, history.gold.schema)


def restart_after_stop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows of the stopped window's cycle, stopped after its bronze fact
    write and run again with the same run date."""
    landed = Landed.load(spark, base_dir)
    stopped = landed.runs.where(F.col("status") == "stopped").orderBy("run_id").select(
        "run_id", "window_start").limit(1).collect()
    runs = succeeded_runs(landed)
    if stopped:
        target = [r for r in runs if r.window_start == stopped[0].window_start][0]
    else:
        target = runs[-1]
    earlier = [r for r in runs if r.run_id < target.run_id]
    prev = earlier[-1] if earlier else None
    layout = cycle.Layout(scratch_dir(spark, "restart_after_stop"))
    before = replay_history(landed, prev.run_id, store=layout.facts) if prev else None
    if before is not None:
        cycle.write_history(spark, before, layout, prev.run_id)
    try:
        cycle.incremental_run(spark, landed, layout, target.run_date, stop_after="bronze_fact")
    except cycle.CycleStopped:
        pass
    cycle.incremental_run(spark, landed, layout, target.run_date)
    rows = (before or replay_history(landed, upto_run_id=-1, materialize=False)).gold_rows
    inserted = scan_table(spark, layout.gold, rows.schema).where(F.col("run_id") == F.lit(target.run_id))
    return inserted.drop(*ORIGIN)


def maintenance_compact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table of every layer after the full history, compacted and reported."""
    landed = Landed.load(spark, base_dir)
    history = replay_history(landed)
    layout = cycle.Layout(scratch_dir(spark, "maintenance"))
    runs = succeeded_runs(landed)
    label = cycle.run_label(runs[-1].run_id)
    parts = ["year", "month", "week"]
    stored = {
        ("bronze", "close_approach_data"): (history.bronze_fact, layout.bronze_fact, parts),
        ("bronze", "asteroid_data"): (history.bronze_objects, f"{layout.bronze_objects}/v={label}", []),
        ("silver", "close_approach_data"): (history.silver_fact, layout.silver_fact, parts),
        ("silver", "asteroid_data"): (history.silver_objects, f"{layout.silver_objects}/v={label}", []),
        ("gold", "near_earth_approaches"): (history.gold, layout.gold, parts),
    }
    rows = []
    compacted = scratch_dir(spark, "maintenance_compacted")
    for (layer, table), (df, path, p) in stored.items():
        write_table(df, path, "overwrite", p, rebalance=False)  # a replay leaves each partition in few tasks
        before_rows, before_files = scan_table(spark, path, df.schema).count(), count_files(spark, path)
        target = f"{compacted}/{layer}/{table}"
        out = lay.compact_table(spark, path, target, p, schema=df.schema)
        rows.append((layer, table, before_rows, out.count(), before_files, count_files(spark, target)))
    return spark.createDataFrame(
        rows,
        "layer string, table_name string, rows_before bigint, rows_after bigint, "
        "files_before bigint, files_after bigint",
    )


def next_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next window for the latest run date from the cursor of earlier runs."""
    runs = Landed.load(spark, base_dir).runs
    d = runs.agg(F.max("run_date")).first()[0]
    cursor = runs.where((F.col("status") == "succeeded") & (F.col("run_date") < F.lit(d))).select(
        "dataset", "window_start", "window_end", "run_date"
    )
    return cycle.next_window(cursor, d)


def advance_cursor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cursor after recording every succeeded run's window, from empty."""
    runs = Landed.load(spark, base_dir).runs
    finished = runs.where(F.col("status") == "succeeded").select(
        "dataset", "window_start", "window_end", "run_date"
    )
    empty = spark.createDataFrame([], cycle.CURSOR_SCHEMA)
    return cycle.advance_cursor(empty, finished)


def first_seen_facts(landed: Landed) -> DataFrame:
    """Facts of all succeeded runs, cleaned leniently, first run per key kept.

    Key: approach time and integer id; rows with a null key stay from every
    run.
    """
    spec = load_spec(landed.specs, FACT_TABLE)
    facts = all_facts(landed, carry=["run_id"])
    cleaned = facts.select(*conform_columns(facts, spec, rename_preset(FACT_TABLE)), "run_id")
    return keep_first_batch(cleaned, cycle.FACT_KEYS, "run_id").drop("run_id")


def fact_first_seen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned facts after all runs: each approach as first extracted."""
    return first_seen_facts(Landed.load(spark, base_dir))


def daily_approach_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approaches and distinct objects per approach date over the history."""
    facts = first_seen_facts(Landed.load(spark, base_dir))
    return facts.groupBy(date_part("approach_datetime").alias("approach_date")).agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_distinct("neo_reference_id").alias("objects"),
    )


def orphan_approaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts gold drops: null or bad id, or no object document known yet."""
    landed = Landed.load(spark, base_dir)
    facts = all_facts(landed, carry=["run_id"])
    ok = landed.runs.where(F.col("status") == "succeeded").select("run_id")
    docs = accepted_documents(landed.lookups.join(ok, "run_id", "left_semi"))
    first_doc = docs.groupBy(F.col("doc.neo_reference_id").try_cast("int").alias("__id")).agg(
        F.min("run_id").alias("__first_doc_run")
    )
    with_id = facts.withColumn("__id", F.col("neo_reference_id").try_cast("int"))
    joined = with_id.join(first_doc, "__id", "left")
    reason = (
        F.when(F.col("neo_reference_id").isNull(), "null_id")
        .when(F.col("__id").isNull(), "bad_id")
        .when(F.col("__first_doc_run").isNull() | (F.col("__first_doc_run") > F.col("run_id")), "no_object")
    )
    return joined.select("run_id", "neo_reference_id", "approach_datetime", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def gold_dimension_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows whose stored magnitude or Earth approaches differ from now."""
    landed = Landed.load(spark, base_dir)
    gold = replay_history(landed).gold
    current = dimension_latest_of(landed).select(
        "neo_reference_id",
        F.col("absolute_magnitude_h").alias("current_magnitude"),
        F.col("approaches_to_earth").alias("current_earth_approaches"),
    )
    j = gold.join(current, "neo_reference_id")
    differs = ~F.col("absolute_magnitude_h").eqNullSafe(F.col("current_magnitude")) | ~F.col(
        "approaches_to_earth"
    ).eqNullSafe(F.col("current_earth_approaches"))
    return j.where(differs).select(
        "neo_reference_id", "approach_date",
        F.col("absolute_magnitude_h").alias("gold_magnitude"), "current_magnitude",
        F.col("approaches_to_earth").alias("gold_earth_approaches"), "current_earth_approaches",
    )


# --------------------------------------------------------------- streams


def landed_glob(base_dir: str, name: str) -> str:
    """Stream source path of one landed table.

    File streams watch a folder; a one-character class makes the table's
    file a glob so its parent folder is watched for that name only.
    """
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def stream_feed_bronze_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze facts merged from the landed feed read as a stream."""
    landed = Landed.load(spark, base_dir)
    root = scratch_dir(spark, "stream_feed_bronze")
    out = streams.stream_feed_bronze(
        spark, landed_glob(base_dir, "neo_feed"), landed, f"{root}/bronze", f"{root}/_checkpoint"
    )
    return out.select(
        "neo_reference_id", "approach_datetime", "relative_velocity__kilometers_per_hour",
        "miss_distance__kilometers", "year", "month", "week", "extraction_date",
    )


def stream_lookup_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object table upserted from lookup answers read as a stream."""
    landed = Landed.load(spark, base_dir)
    root = scratch_dir(spark, "stream_lookup_upsert")
    out = streams.stream_lookup_upsert(
        spark, landed_glob(base_dir, "neo_lookups"), landed.lookups.schema,
        f"{root}/objects", f"{root}/quarantine", f"{root}/_checkpoint",
    )
    return out.select(
        "neo_reference_id", "name", "nasa_jpl_url", "is_potentially_hazardous_asteroid",
        "absolute_magnitude_h", "estimated_diameter__kilometers__estimated_diameter_min",
        "estimated_diameter__kilometers__estimated_diameter_max", "approaches_to_earth",
    )


def stream_gold_batches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold driven by a stream of finished runs."""
    landed = Landed.load(spark, base_dir)
    root = scratch_dir(spark, "stream_gold_batches")
    out = streams.stream_gold_batches(
        spark, landed_glob(base_dir, "extract_runs"), landed, cycle.Layout(f"{root}/state"),
        f"{root}/_checkpoint",
    )
    return out.select("neo_reference_id", "approach_date", "albedo", "count_per_date", "relative_velocity")


def stream_daily_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of listed approaches per approach date, from a stream."""
    landed = Landed.load(spark, base_dir)
    root = scratch_dir(spark, "stream_daily_counts")
    return streams.stream_daily_counts(
        spark, landed_glob(base_dir, "neo_feed"), landed, f"{root}/counts", f"{root}/_checkpoint"
    )
