"""The whole history of incremental runs, computed as one set-based plan.

Running every succeeded run through bronze, silver and gold one after the
other costs a chain of small jobs per run.  Because every merge is either
insert-only (first batch wins) or an upsert (latest run wins), the end
state has a closed form over all runs at once:

* bronze facts: for each non-null (approach time, id text), the rows of the
  first run that listed it; rows with a null key from every run;
* silver facts: the same over the cleaned integer id, among the bronze rows
  that convert (the others are quarantined);
* objects after run k: per id, the latest accepted document of a run <= k;
* gold: each silver batch joined with the objects as of its run, then the
  first batch per (approach date, id).

"First batch wins" is a window over the listings of one approach, which are
few however often its object is listed.  The objects as of a run come from a list of each id's
versions, whose size is bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.operators.columns import SpecColumn, quote
from orbitlake.operators.merge import insert_new
from orbitlake.plans.specs import FACT_TABLE, GOLD_TABLE, OBJECT_TABLE, load_spec, rename_preset
from orbitlake.plans.stages import (
    FACT_KEYS,
    GOLD_KEYS,
    OBJECT_COLUMNS,
    OBJECT_KEY,
    ORIGIN,
    PARTITIONS,
    STAMP,
    build_run_facts,
    conform_checked,
    gold_columns,
    in_batch_of,
    object_rows,
    object_side,
    one_object_per_id,
    with_count_per_date,
    with_date_parts,
)
from orbitlake.session import materialize as materialize_table
from orbitlake.sources.landed import Landed, run_entries
from orbitlake.sources.payloads import parse_documents
from orbitlake.sources.tables import scan_table, write_table


#: How many tasks share the rows of one partition of a table about to be stored.
SLICES = 4
#: What is noted of a rejected lookup answer besides its id and run.
REJECTED = ("requested_id", "http_status", "reason")
#: Of an object's answers in one run, the greatest by these counts.
LATEST = ("fetched_at", "lookup_id")


def keep_first_batch(df: DataFrame, keys: Sequence[str], batch: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows of the first ``batch`` of each key; rows with a null key all stay.

    Equivalent to appending the batches in order with an insert-only merge
    on ``keys`` (null never matches), and to replaying that merge.  The rows are
    read and shuffled once; a key's group holds the listings of one approach.
    Rows with a null key are spread by their contents instead of meeting in one task.

    ``partition_by`` are columns that the keys determine.  The rows of one
    partition then come out of ``SLICES`` tasks at most, so they can be stored
    by these columns without being shuffled again.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(quote(k)).isNull() for k in keys])
    spread = F.when(has_null, F.xxhash64(*[quote(c) for c in df.columns]))
    groups = [quote(k) for k in keys]
    marked = df.withColumn("__spread", spread)
    if partition_by:
        # all are functions of the group, which thus stays in one task
        tasks = [*[quote(p) for p in partition_by], "__slice"]
        marked = marked.withColumn("__slice", F.pmod(F.xxhash64(*groups, "__spread"), F.lit(SLICES))).repartition(*tasks)
        groups += tasks
    marked = marked.withColumn("__first", F.min(quote(batch)).over(Window.partitionBy(*groups, "__spread")))
    kept = marked.where(has_null | (F.col(quote(batch)) == F.col("__first")))
    return kept.drop("__first", "__spread", "__slice")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest by ``order``."""
    return (
        df.groupBy(quote(key))
        .agg(F.max_by(F.struct(*[quote(v) for v in values]), F.struct(*[quote(o) for o in order])).alias("__v"))
        .select(quote(key), "__v.*")
    )


def with_object_as_of(facts: DataFrame, versions: DataFrame, key: str, batch: str, version: str) -> DataFrame:
    """``facts`` with the columns of their object's latest ``version`` <= ``batch``; those without one drop.

    An object has at most one version per run.  They meet its facts as one list, so
    both sides are shuffled once, by the object.
    """
    others = [c for c in versions.columns if c not in (key, version)]
    listed = versions.groupBy(quote(key)).agg(F.collect_list(F.struct(quote(version), *[quote(c) for c in others])).alias("__versions"))
    known = F.array_max(F.filter("__versions", lambda v: v[version] <= F.col(quote(batch))))
    joined = facts.join(listed, key).withColumn("__object", known).where(F.col("__object").isNotNull())
    return joined.select(*[quote(c) for c in facts.columns], *[F.col("__object").getField(c).alias(c) for c in others])


def answered_objects(parsed: DataFrame) -> DataFrame:
    """The object columns of every answer with its run and ``LATEST``; ``rejected`` is set on answers not accepted.

    Bodies are costly to parse; kept in one table, objects and rejections come
    from one parse.  Repeated answers stay: whoever picks an object's latest one combines them.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.struct(*REJECTED))
    return object_rows(parsed.withColumn("rejected", rejected), ["run_id", *LATEST, "rejected"])


def object_versions(by_run: DataFrame, object_spec) -> DataFrame:
    """Cleaned object rows of every run, with the run as ``version_run``."""
    cleaned = one_object_per_id(by_run, object_spec, group=["run_id"], latest=LATEST)
    return cleaned.select(*[c for c in cleaned.columns if c != "run_id"], F.col("run_id").alias("version_run"))


@dataclass
class History:
    """End state of the tables after a sequence of runs.

    The ``_rows`` frames are as stored, with the origin of each row.
    ``object_versions`` are the cleaned objects of every run (``version_run``).
    """

    bronze_rows: DataFrame
    bronze_objects: DataFrame
    silver_rows: DataFrame
    silver_objects: DataFrame
    gold_rows: DataFrame
    object_versions: DataFrame
    object_spec: Sequence[SpecColumn]
    cursor: DataFrame
    fact_quarantine: DataFrame
    lookup_quarantine: DataFrame
    #: Folders of tables that the replay has stored already.
    stored: tuple[str, ...] = ()

    @property
    def bronze_fact(self) -> DataFrame:
        return self.bronze_rows.drop(*ORIGIN)

    @property
    def silver_fact(self) -> DataFrame:
        return self.silver_rows.drop(*ORIGIN)

    @property
    def gold(self) -> DataFrame:
        return self.gold_rows.drop(*ORIGIN)


@dataclass
class Base:
    """Stored state a replay continues from (tables left by earlier runs)."""

    bronze_fact: DataFrame
    bronze_objects: DataFrame
    silver_fact: DataFrame
    silver_objects: DataFrame
    gold: DataFrame
    last_run_id: int


def gold_batches(silver: DataFrame, landed: Landed, runs: DataFrame, base: Base | None) -> DataFrame:
    """Silver facts by the run that enriches them, which becomes their ``run_id``.

    A run enriches all facts stamped with its date: its own and those of
    earlier runs of that date.  The run log is a small control table.
    """
    if base is not None:
        dates = runs.select(F.col("run_date").alias(STAMP)).distinct()
        silver = silver.unionByName(base.silver_fact.join(dates, STAMP, "left_semi").select(*silver.columns))
    own = landed.runs.where(F.col("status") == "succeeded").select("run_id", "run_date")
    batches = own.join(runs.select(F.col("run_id").alias("batch_run"), "run_date"), "run_date").where("batch_run >= run_id")
    facts = silver.join(batches.drop("run_date"), "run_id")
    return in_batch_of(facts, F.col("batch_run")).drop("run_id").withColumnRenamed("batch_run", "run_id")


def replay_history(
    landed: Landed,
    upto_run_id: int | None = None,
    materialize: bool = True,
    base: Base | None = None,
    store: tuple[str, str] | None = None,
) -> History:
    """State after every succeeded run (up to ``upto_run_id``), in run order.

    From empty tables by default.  With ``base`` the replay continues from
    stored tables: only runs after ``base.last_run_id`` are taken, and the
    fact and gold frames of the result hold just the rows those runs insert
    (append them), while the object frames are the new full contents.  The
    stored tables are partitioned by year, month and week, which the keys
    determine, so only the partitions the new runs touch are read.

    With ``materialize`` the bronze facts, the per-run objects and the
    silver facts are written to the session's shared checkpoint folder as
    they are computed: later steps read them back instead of re-deriving
    them from the landed feed, and the lineage a lost executor would
    replay stays short.  ``store`` names the folders of a new bronze and silver
    fact table: these are then written there at once, and read back from there.
    """
    def cut(df: DataFrame) -> DataFrame:
        return materialize_table(df, "history") if materialize else df

    def cut_facts(df: DataFrame, path: str | None) -> DataFrame:
        if path is None:
            return cut(df)
        write_table(df, path, "overwrite", PARTITIONS, rebalance=False, sort_by=["run_id"])
        return scan_table(df.sparkSession, path, df.schema)

    bronze_path, silver_path = store or (None, None)

    runs = landed.runs.where(F.col("status") == "succeeded")
    if upto_run_id is not None:
        runs = runs.where(F.col("run_id") <= F.lit(upto_run_id))
    if base is not None:
        runs = runs.where(F.col("run_id") > F.lit(base.last_run_id))
    entries = run_entries(landed.feed, landed.responses, runs, statuses=None)
    facts = build_run_facts(entries)

    # bronze facts: first run per (approach time, id text), not yet stored
    if base is not None:
        facts = insert_new(base.bronze_fact, facts, FACT_KEYS, PARTITIONS)
    bronze = cut_facts(keep_first_batch(facts, FACT_KEYS, "run_id", PARTITIONS), bronze_path)

    # answers each run fetched; accepted ones become versions
    fetched = landed.lookups.join(runs.select("run_id"), "run_id", "left_semi")
    answers = cut(answered_objects(parse_documents(fetched)))
    rejected = answers.where("rejected is not null").select("lookup_id", "run_id", "rejected.*")
    by_run = answers.where("rejected is null").drop("rejected")
    values = [c for c in OBJECT_COLUMNS if c != OBJECT_KEY]
    all_versions = by_run
    if base is not None:
        all_versions = by_run.unionByName(base.bronze_objects.select("run_id", *OBJECT_COLUMNS), allowMissingColumns=True)
    bronze_objects = latest_per_key(all_versions, OBJECT_KEY, ["run_id", *LATEST], [*values, "run_id"])

    # silver facts: clean, quarantine what does not convert, first batch per int key
    fact_spec = load_spec(landed.specs, FACT_TABLE)
    checked = conform_checked(bronze, fact_spec, rename_preset(FACT_TABLE), keep=ORIGIN)
    quarantine = checked.where(F.col("problem").isNotNull())
    good = checked.where(F.col("problem").isNull()).drop("problem")
    if base is not None:
        good = insert_new(base.silver_fact, good, FACT_KEYS, PARTITIONS)
    silver = cut_facts(keep_first_batch(good, FACT_KEYS, "run_id", PARTITIONS), silver_path)

    object_spec = load_spec(landed.specs, OBJECT_TABLE)
    versions = object_versions(by_run, object_spec)
    if base is not None:
        versions = base.silver_objects.select(
            *versions.columns[:-1], F.lit(-1).cast("bigint").alias("version_run")
        ).unionByName(versions)
    silver_objects = one_object_per_id(bronze_objects, object_spec)

    # gold: each batch with the objects as of its run, first batch per (date, id)
    gold_spec = load_spec(landed.specs, GOLD_TABLE)
    dated = with_date_parts(gold_batches(silver, landed, runs, base))
    batch = with_count_per_date(dated, batch=["run_id"], store=materialize)
    dims = object_side(versions, batch, gold_spec, keep=["version_run"])
    joined = with_object_as_of(batch, dims, OBJECT_KEY, "run_id", "version_run")
    gold_rows = gold_columns(joined, gold_spec, keep=ORIGIN)
    if base is not None:
        gold_rows = insert_new(base.gold, gold_rows, GOLD_KEYS, PARTITIONS)
    gold = keep_first_batch(gold_rows, GOLD_KEYS, "run_id", PARTITIONS)

    cursor = runs.select("dataset", "window_start", "window_end", "run_date")
    return History(
        bronze_rows=bronze,
        bronze_objects=bronze_objects,
        silver_rows=silver,
        silver_objects=silver_objects,
        gold_rows=gold,
        object_versions=versions,
        object_spec=object_spec,
        cursor=cursor,
        fact_quarantine=quarantine,
        lookup_quarantine=rejected,
        stored=store or (),
    )
