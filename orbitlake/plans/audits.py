"""Audits of the landed data and of the cleaned history.

Each audit is a grouped aggregate or a join over whole tables; none
collects data.  Counts use partial (map-side) aggregation, so a hot key
(one object listed in a large share of the rows) never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.functions.dates import date_part, epoch_ms_to_timestamp
from orbitlake.operators.columns import DECIMAL_TEXT
from orbitlake.sources.landed import run_pages

# Upper bound of a 32-bit signed integer id.
INT32_MAX = 2147483647


def landing_delays(responses: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Feed pages that landed more than ``threshold_seconds`` after the request."""
    # Difference of zoneless timestamps, so no session zone or DST shift applies.
    exact = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("landed_at"))
    return responses.where(exact > F.lit(threshold_seconds * 1_000_000)).select(
        "response_id",
        "run_id",
        "page",
        F.floor(exact / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def feed_page_audit(responses: DataFrame, feed: DataFrame) -> DataFrame:
    """Declared element count of each status-200 page against entries landed."""
    landed = feed.groupBy("response_id").agg(F.count(F.lit(1)).alias("landed_entries"))
    pages = responses.where(F.col("http_status") == 200).select(
        "response_id", "run_id", "page", "element_count"
    )
    out = pages.join(landed, "response_id", "left").withColumn(
        "landed_entries", F.coalesce(F.col("landed_entries"), F.lit(0)).cast("bigint")
    )
    mismatch = F.col("element_count").isNull() | (
        F.col("element_count").cast("bigint") != F.col("landed_entries")
    )
    return out.select(
        "response_id", "run_id", "page", "element_count", "landed_entries", mismatch.alias("mismatch")
    )


def id_text_anomalies(feed: DataFrame) -> DataFrame:
    """Every id text form that is not plain digits within the 32-bit range.

    problem is the first of 'null', 'space' (surrounding white space, digits
    otherwise), 'not_integer', 'out_of_range'.  Counted per distinct text
    with a partial aggregate before the checks.
    """
    counts = feed.groupBy("neo_reference_id").agg(F.count(F.lit(1)).alias("rows"))
    t = F.col("neo_reference_id")
    stripped = F.regexp_replace(t, r"^\s+|\s+$", "")
    digits = t.rlike(r"^[0-9]+$")
    in_range = F.regexp_replace(t, r"^0+(?=.)", "").try_cast("decimal(38,0)") <= F.lit(INT32_MAX)
    problem = (
        F.when(t.isNull(), F.lit("null"))
        .when((stripped != t) & stripped.rlike(r"^[0-9]+$"), F.lit("space"))
        .when(~digits, F.lit("not_integer"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
    )
    return (
        counts.select(t.alias("id_text"), F.col("rows").cast("bigint").alias("rows"), problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def fact_validation(records: DataFrame) -> DataFrame:
    """One row per (approach element, problem) of ids and measures.

    Checks: id null or not an integer after trimming; velocity (km/h) and
    distance (km) null or not a decimal number (empty text included); epoch
    milliseconds null.
    """
    rid = F.col("neo_reference_id")
    checks = [
        ("neo_reference_id", F.when(rid.isNull(), "null").when(
            F.trim(rid).try_cast("int").isNull() | ~F.trim(rid).rlike(r"^[+-]?[0-9]+$"), "not_integer")),
    ]
    for c in ("relative_velocity__kilometers_per_hour", "miss_distance__kilometers"):
        v = F.col(c)
        checks.append((c, F.when(v.isNull(), "null").when(~v.rlike(DECIMAL_TEXT), "not_number")))
    checks.append(("epoch_date_close_approach", F.when(F.col("epoch_date_close_approach").isNull(), "null")))
    problems = F.array(
        *[F.struct(F.lit(name).alias("field"), expr.alias("problem")) for name, expr in checks]
    )
    return (
        records.select("entry_id", F.explode(problems).alias("p"))
        .where(F.col("p.problem").isNotNull())
        .select("entry_id", "p.field", "p.problem")
    )


def run_health(
    runs: DataFrame, responses: DataFrame, feed: DataFrame, lookups: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Per extraction run: pages ok and failed, completeness, entries, lookups."""
    ok = F.col("http_status") == 200
    pages = responses.groupBy("run_id").agg(
        F.count_distinct(F.when(ok, F.col("page"))).alias("pages_ok"),
        F.count(F.when(~ok, F.lit(1))).alias("failed_requests"),
        F.max("page_count").alias("page_count"),
    )
    entries = (
        feed.join(responses.where(ok).select("response_id", "run_id"), "response_id")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    looked = lookups.groupBy("run_id").agg(F.count(F.lit(1)).alias("lookups"))
    bad = rejected.groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected"))
    out = (
        runs.select("run_id", "status")
        .join(pages, "run_id", "left")
        .join(entries, "run_id", "left")
        .join(looked, "run_id", "left")
        .join(bad, "run_id", "left")
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    complete = F.coalesce(
        F.col("pages_ok").isNotNull() & (F.col("pages_ok") == F.col("page_count")), F.lit(False)
    )
    return out.select(
        "run_id", "status", z("pages_ok"), z("failed_requests"), complete.alias("complete"),
        z("entries"), z("lookups"), z("rejected"),
    )


def window_coverage(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per extraction window: runs tried, failed and stopped, and completeness.

    complete: some run of the window has a status-200 response for every
    page from 1 to its page count.
    """
    per_run = (
        responses.where(F.col("http_status") == 200)
        .where(F.col("page").between(F.lit(1), F.col("page_count")))
        .groupBy("run_id")
        .agg(F.count_distinct("page").alias("pages_ok"), F.max("page_count").alias("page_count"))
        .select("run_id", (F.col("pages_ok") == F.col("page_count")).alias("run_complete"))
    )
    return (
        runs.join(per_run, "run_id", "left")
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
            F.count(F.when(F.col("status") == "stopped", 1)).alias("stopped"),
            F.coalesce(F.bool_or(F.col("run_complete")), F.lit(False)).alias("complete"),
        )
    )


def approx_distinct_objects(feed: DataFrame, responses: DataFrame, runs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct object ids listed per extraction window (HyperLogLog++).

    ``rsd`` is the relative standard deviation; 0.005 keeps the estimate
    well within 2% of the exact count.  Sketches merge map-side, so the
    cost per window is the sketch size, not the number of rows.
    """
    pages = run_pages(responses, runs).select("response_id", "window_start")
    return (
        feed.select("response_id", "neo_reference_id")
        .join(pages, "response_id")
        .groupBy("window_start")
        .agg(F.approx_count_distinct("neo_reference_id", rsd).cast("bigint").alias("objects"))
    )


def late_approaches(facts: DataFrame) -> DataFrame:
    """Approach elements dated before their run's window start.

    ``facts`` are exploded elements carrying entry_id, run_id,
    neo_reference_id, epoch_date_close_approach and window_start.
    """
    d = date_part(epoch_ms_to_timestamp("epoch_date_close_approach"))
    return (
        facts.withColumn("approach_date", d)
        .where(F.col("approach_date") < F.col("window_start"))
        .select(
            "entry_id", "run_id", "neo_reference_id", "approach_date", "window_start",
            F.datediff("window_start", "approach_date").alias("days_late"),
        )
    )


def overlap_repeats(facts: DataFrame) -> DataFrame:
    """Approaches listed by at least two runs, and whether the velocity changed.

    ``facts`` are build_fact rows of several runs carrying run_id.
    """
    v = F.col("relative_velocity__kilometers_per_hour")
    g = facts.where(F.col("neo_reference_id").isNotNull()).groupBy("neo_reference_id", "approach_datetime")
    agg = g.agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.min(v).alias("__vmin"),
        F.max(v).alias("__vmax"),
        F.count(v).alias("__vn"),
        F.count(F.lit(1)).alias("__n"),
    )
    changed = (F.col("__vmin") != F.col("__vmax")) | (
        (F.col("__vn") > 0) & (F.col("__vn") < F.col("__n"))
    )
    return agg.where(F.col("n_runs") >= 2).select(
        "neo_reference_id", "approach_datetime", F.col("n_runs").cast("int").alias("n_runs"),
        "first_run_id", "last_run_id", F.coalesce(changed, F.lit(False)).alias("velocity_changed"),
    )


def source_key_repeats(facts: DataFrame) -> DataFrame:
    """Merge keys repeated within one run's facts (kept twice by an insert-only merge)."""
    return (
        facts.where(F.col("neo_reference_id").isNotNull())
        .groupBy("run_id", "neo_reference_id", "approach_datetime")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def object_changes(dimensions: DataFrame) -> DataFrame:
    """Changes of an object's attributes between its consecutive runs.

    ``dimensions`` holds build_dimension rows of several runs with run_id.
    The window is per object over its per-run rows (at most one per run),
    so its size is bounded by the number of runs, not by the data.
    """
    compared = [
        "name",
        "is_potentially_hazardous_asteroid",
        "absolute_magnitude_h",
        "estimated_diameter__kilometers__estimated_diameter_min",
        "estimated_diameter__kilometers__estimated_diameter_max",
        "estimated_diameter__meters__estimated_diameter_min",
        "estimated_diameter__meters__estimated_diameter_max",
        "approaches_to_earth",
    ]
    w = Window.partitionBy("neo_reference_id").orderBy("run_id")
    prev = {c: F.lag(F.col(c).cast("string")).over(w) for c in compared}
    lagged = dimensions.select(
        "neo_reference_id", "run_id", *[F.col(c).cast("string").alias(c) for c in compared],
        F.lag("run_id").over(w).alias("previous_run_id"),
        *[prev[c].alias(f"__prev_{c}") for c in compared],
    )
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
    return lagged.where(F.col("previous_run_id").isNotNull() & differs).select(
        "neo_reference_id", "run_id", "previous_run_id",
        F.col("__prev_absolute_magnitude_h").alias("old_magnitude"),
        F.col("absolute_magnitude_h").alias("new_magnitude"),
    )


def catch_up_windows(runs: DataFrame, days: int = 7) -> DataFrame:
    """Windows a job runs to catch up from the first window start to today.

    First date: earliest ``window_start``; today: latest ``run_date``.  Each
    window spans ``days`` + 1 dates and the next starts on its last date.
    """
    bounds = runs.agg(F.min("window_start").alias("s"), F.max("run_date").alias("t"))
    starts = F.sequence(F.col("s"), F.col("t"), F.expr(f"INTERVAL {days} DAYS"))
    return bounds.where(F.col("s") <= F.col("t")).select(F.posexplode(starts).alias("pos", "window_start")).select(
        (F.col("pos") + 1).cast("int").alias("step"),
        "window_start",
        F.date_add("window_start", days).alias("window_end"),
    )


# Reference SQL (DuckDB dialect, landed tables as views under their names)
# stating what the audits above return; tests compare the two.

LANDING_DELAYS_SQL = """
select response_id, run_id, page,
       cast(floor(date_diff('microsecond', requested_at, landed_at) / 1000000) as bigint) as delay_seconds
from feed_responses
where date_diff('microsecond', requested_at, landed_at) > 3600000000
"""

FEED_PAGE_AUDIT_SQL = """
select r.response_id, r.run_id, r.page, r.element_count,
       cast(coalesce(f.n, 0) as bigint) as landed_entries,
       (r.element_count is null or r.element_count <> coalesce(f.n, 0)) as mismatch
from feed_responses r
left join (select response_id, count(*) as n from neo_feed group by response_id) f using (response_id)
where r.http_status = 200
"""

WINDOW_COVERAGE_SQL = """
with per_run as (
    select run_id, count(distinct page) = max(page_count) as run_complete
    from feed_responses
    where http_status = 200 and page between 1 and page_count
    group by run_id
)
select window_start, window_end, count(*) as runs,
       count(*) filter (where status = 'failed') as failed,
       count(*) filter (where status = 'stopped') as stopped,
       coalesce(bool_or(run_complete), false) as complete
from extract_runs left join per_run using (run_id)
group by window_start, window_end
"""

ID_TEXT_ANOMALIES_SQL = """
with counted as (
    select neo_reference_id as t, count(*) as n from neo_feed group by neo_reference_id
), checked as (
    select t, n,
           case
               when t is null then 'null'
               when regexp_replace(t, '^\\s+|\\s+$', '', 'g') <> t
                    and regexp_full_match(regexp_replace(t, '^\\s+|\\s+$', '', 'g'), '[0-9]+') then 'space'
               when not regexp_full_match(t, '[0-9]+') then 'not_integer'
               when not coalesce(try_cast(t as hugeint) <= 2147483647, false) then 'out_of_range'
           end as problem
    from counted
)
select t as id_text, cast(n as bigint) as rows, problem from checked where problem is not null
"""


def gold_batch_counts(silver: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """What became of each gold batch: its rows inserted, orphaned and repeated.

    ``silver`` are the stored facts, whose extraction date is their batch, and
    ``versions`` the cleaned objects of every run.  Each row counts once: as an
    orphan if its object is unknown after the batch's last run, else as a
    repeat if an earlier batch brought its date and id to gold, else as
    inserted.  A null date equals nothing.
    """
    batches = runs.where(F.col("status") == "succeeded").groupBy("run_date").agg(F.max("run_id").alias("run_id"))
    known = versions.groupBy("neo_reference_id").agg(F.min("version_run").alias("known_since"))
    # rows that share batch, date and id share their fate
    day = date_part("approach_datetime").alias("approach_date")
    alike = silver.groupBy(F.col("extraction_date").alias("run_date"), day, "neo_reference_id").agg(F.count("*").alias("n"))
    found = alike.join(batches, "run_date").join(known, "neo_reference_id", "left")
    orphan = F.coalesce(F.col("known_since") > F.col("run_id"), F.lit(True))
    first = F.min(F.when(~F.col("orphan"), F.col("run_date"))).over(Window.partitionBy("approach_date", "neo_reference_id"))
    repeat = ~F.col("orphan") & F.col("approach_date").isNotNull() & (F.col("first") < F.col("run_date"))
    labelled = found.withColumn("orphan", orphan).withColumn("first", first).withColumn("repeat", repeat)
    total = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    counts = labelled.groupBy("run_date").agg(
        F.sum("n").alias("batch_rows"),
        total(~F.col("orphan") & ~F.col("repeat"), "inserted"),
        total(F.col("orphan"), "orphans"),
        total(F.col("repeat"), "repeats"),
    )
    names = ["batch_rows", "inserted", "orphans", "repeats"]
    return batches.join(counts, "run_date", "left").select(
        "run_date", "run_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in names]
    )


def closest_approaches(gold: DataFrame, objects: DataFrame, places: int = 10) -> DataFrame:
    """The approaches on the first ``places`` places of each week by distance, ties included.

    Each task keeps only its own first places before the rows are shuffled.
    The hazard flag is that of the object table now, null if it has none.
    """
    week = Window.partitionBy("year", "month", "week").orderBy("miss_distance")
    dated = gold.where(F.col("miss_distance").isNotNull() & F.col("approach_date").isNotNull())
    ranked = dated.withColumn("place", F.rank().over(week)).where(F.col("place") <= places)
    hazard = objects.select("neo_reference_id", "is_potentially_hazardous_asteroid")
    return ranked.join(hazard, "neo_reference_id", "left").select(
        "year", "month", "week", "place", "neo_reference_id", "name", "is_potentially_hazardous_asteroid",
        "miss_distance", "relative_velocity", "estimated_diameter_avg", "approach_date", "approach_time",
    )
