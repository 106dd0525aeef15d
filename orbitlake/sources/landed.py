"""Landed feed pages and run log: the raw inputs of the ELT job.

Landed tables, one Parquet dataset each under a base folder:

* ``neo_feed``        one row per object listed under a date on a feed page
* ``feed_responses``  one row per feed page request (status, window, page)
* ``neo_lookups``     one row per lookup answer (raw body)
* ``extract_runs``    one row per start of the extraction job (window, status)
* ``column_specs``    declared target schemas of the cleaned tables

A run's entries are the feed rows on its status-200 pages whose listing date
lies in its window.  The run log is a small control table (one row per job
start); everything else grows with the data and is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_TABLES = ("neo_feed", "feed_responses", "neo_lookups", "extract_runs", "column_specs")


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table (``{base_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Landed:
    """The five landed tables of one folder, read lazily."""

    feed: DataFrame
    responses: DataFrame
    lookups: DataFrame
    runs: DataFrame
    specs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> Landed:
        return cls(*(read_landed(spark, base_dir, n) for n in LANDED_TABLES))


def run_pages(responses: DataFrame, runs: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Status-200 feed pages with their run's window and date.

    ``statuses`` limits the runs (``('succeeded',)`` for the pipeline).
    """
    return _good_pages(responses).join(_run_windows(runs, statuses), "run_id")


def _good_pages(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("http_status") == 200).select("response_id", "run_id")


def _run_windows(runs: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    if statuses is not None:
        runs = runs.where(F.col("status").isin(list(statuses)))
    return runs.select("run_id", "run_date", "window_start", "window_end", F.col("status").alias("run_status"))


def run_entries(
    feed: DataFrame,
    responses: DataFrame,
    runs: DataFrame,
    statuses: Sequence[str] | None = ("succeeded",),
    run_id: int | None = None,
) -> DataFrame:
    """Feed rows of each run's status-200 pages whose date is in its window.

    Adds ``run_id``, ``run_date``, ``window_start`` and ``window_end``.  A page
    retried after a 429 counts once, through its status-200 row, and pages
    of other runs of the same window are not included.  For a single run the
    range of its pages' ids is put on the feed as a literal filter, so that the
    scan skips row groups of other runs; the join keeps the result exact.

    The feed meets the pages first and the runs then.  Joined to each other
    beforehand they would count as large, as Spark takes a join to be as large as
    the product of its sides, and the whole feed would be shuffled to meet them.
    """
    r = runs if run_id is None else runs.where(F.col("run_id") == F.lit(run_id))
    if run_id is not None:
        ids = run_pages(responses, r, statuses).agg(F.min("response_id").alias("low"), F.max("response_id").alias("high")).first()
        feed = feed.where(F.col("response_id").between(F.lit(ids.low), F.lit(ids.high)))
    d = F.to_date(F.col("feed_date"))
    windows = _run_windows(r, statuses)
    entries = feed.join(_good_pages(responses), "response_id").join(windows, "run_id")
    columns = ["response_id", *[c for c in feed.columns if c != "response_id"], *windows.columns]
    return entries.where(d.between(F.col("window_start"), F.col("window_end"))).select(*columns)


ENTRY_COLUMNS = [
    "entry_id",
    "response_id",
    "feed_date",
    "neo_reference_id",
    "name",
    "nasa_jpl_url",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
]


def window_extract(feed: DataFrame, responses: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """Landed feed entries of one run's window, dates inclusive.

    All columns as stored, except that the approach list is given as
    ``approach_count`` (0 for an empty list, null for a null list).
    """
    entries = run_entries(feed, responses, runs, statuses=None, run_id=run_id)
    return entries.select(
        *ENTRY_COLUMNS,
        approach_count("close_approach_data").alias("approach_count"),
        "landed_at",
    )


def approach_count(col: str) -> Column:
    """Number of list elements; null for a null list (not -1)."""
    c = F.col(col)
    return F.when(c.isNotNull(), F.size(c)).cast("int")


def lookup_keys(entries: DataFrame) -> DataFrame:
    """Distinct non-null object id texts of entries with at least one approach.

    Text is compared exactly, so ``'2000433'`` and ``'2000433 '`` are two
    keys.  Stays distributed: the keys feed a semi-join, never the driver.
    """
    return (
        entries.where(F.col("neo_reference_id").isNotNull() & (F.size("close_approach_data") > 0))
        .select("neo_reference_id")
        .distinct()
    )


def keyed_lookup(lookups: DataFrame, keys: DataFrame, run_id: int) -> DataFrame:
    """Landed lookup answers of one run whose requested id is among ``keys``.

    Every answer is kept whatever its status; an id fetched twice gives two
    rows.  A left semi-join, so a key never multiplies answers.
    """
    k = keys.select(F.col("neo_reference_id").alias("requested_id"))
    return lookups.where(F.col("run_id") == F.lit(run_id)).join(k, "requested_id", "left_semi").select(
        *lookups.columns
    )


def unnest_feed(pages: DataFrame, approach_type, body: str = "body", field: str = "near_earth_objects") -> DataFrame:
    """Unnest feed envelopes whose objects are grouped under date keys.

    ``pages`` holds ``response_id`` and the raw envelope text.  The date map
    is exploded, then each date's list: one row per object with the date
    key as ``feed_date`` and ``approach_count`` (0 for an empty list, null
    for a null one).  An empty map, empty list or absent field gives no
    row; an envelope that is not JSON fails the job, so a broken page never
    passes as an empty one.
    """
    obj = T.StructType(
        [
            T.StructField("neo_reference_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("nasa_jpl_url", T.StringType()),
            T.StructField("absolute_magnitude_h", T.DoubleType()),
            T.StructField("is_potentially_hazardous_asteroid", T.BooleanType()),
            T.StructField("close_approach_data", approach_type),
        ]
    )
    schema = T.StructType(
        [
            T.StructField("element_count", T.IntegerType()),
            T.StructField(field, T.MapType(T.StringType(), T.ArrayType(obj))),
            T.StructField("_corrupt_record", T.StringType()),
        ]
    )
    parsed = pages.select(
        "response_id",
        F.from_json(F.col(body), schema, {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("e"),
    )
    broken = F.col("e").isNull() | F.col("e._corrupt_record").isNotNull()
    fail = F.raise_error(F.concat(F.lit("feed page is not JSON: "), F.col("response_id").cast("string")))
    dates = F.when(broken, fail.cast(schema[field].dataType)).otherwise(F.col(f"e.{field}"))
    by_date = parsed.select("response_id", F.explode(dates).alias("feed_date", "objects"))
    rows = by_date.select("response_id", "feed_date", F.explode("objects").alias("o"))
    return rows.select(
        "response_id",
        "feed_date",
        "o.neo_reference_id",
        "o.name",
        "o.nasa_jpl_url",
        "o.absolute_magnitude_h",
        "o.is_potentially_hazardous_asteroid",
        approach_count("o.close_approach_data").alias("approach_count"),
    )


def raw_feed_entries(
    answers: DataFrame, approach_type, body: str = "body", field: str = "near_earth_objects"
) -> DataFrame:
    """The objects listed by raw feed answers, under dates or as one plain list.

    ``answers`` holds ``http_status`` and the answer's text.  One row per listed
    object: the other columns of ``answers``, ``neo_reference_id`` and
    ``close_approach_data``.  Answers with another status than 200 give no
    rows.  One with 200 that is not JSON, or lists objects in neither way, fails
    the job, so that no window is skipped unnoticed.
    """
    obj = T.StructType(
        [T.StructField("neo_reference_id", T.StringType()), T.StructField("close_approach_data", approach_type)]
    )
    envelope = T.StructType([T.StructField(field, T.StringType()), T.StructField("_corrupt_record", T.StringType())])
    carried = [c for c in answers.columns if c not in (body, "http_status")]
    # read as text first: its first character tells a map from a list
    parsed = answers.where(F.col("http_status") == 200).select(
        *carried, F.from_json(body, envelope, {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("__page")
    )
    listed = F.ltrim(F.col("__page").getField(field))
    by_date = F.flatten(F.map_values(F.from_json(listed, T.MapType(T.StringType(), T.ArrayType(obj)))))
    broken = F.col("__page").isNull() | F.col("__page._corrupt_record").isNotNull()
    fail = F.raise_error(F.lit("a feed answer with status 200 does not list objects in JSON")).cast(T.ArrayType(obj))
    objects = (
        F.when(broken, fail)
        .when(listed.isNull(), F.lit(None))
        .when(F.left(listed, F.lit(1)) == "{", by_date)
        .when(F.left(listed, F.lit(1)) == "[", F.from_json(listed, T.ArrayType(obj)))
        .otherwise(fail)
    )
    rows = parsed.select(*carried, F.explode(objects).alias("__object"))
    return rows.select(*carried, "__object.neo_reference_id", "__object.close_approach_data")
