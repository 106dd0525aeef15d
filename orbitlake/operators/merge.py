"""Idempotent merges expressed as joins.

* insert-only: source rows that match no target row are appended; existing
  rows never change; repeats within the source all go in.
* upsert: target rows whose key is not in the source, plus every source
  row (a matched row replaces the whole target row); nothing is deleted.
* bootstrap: when the target does not exist, the source is written as is.

Rows match on a list of keys or on any :class:`Condition` over one source and
one target row.  Keys compare with ``=`` so a null key never matches (and is
inserted every time), as in SQL ``MERGE``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.operators.columns import quote
from orbitlake.session import materialize
from orbitlake.sources.tables import (
    list_versions,
    read_latest,
    scan_table,
    table_exists,
    version_path,
    write_table,
)


@dataclass(frozen=True)
class Condition:
    """When a source row matches a target row.

    ``sql`` is a predicate over the aliases ``src`` and ``tgt``.  Spark joins on
    the equalities in it.  If it also bounds how far apart a number or a time
    may lie, name that column in ``near`` and the bound in ``within`` (seconds
    for a time): rows then meet only their like and the neighbours, instead of
    all rows with equal keys.  ``sql`` still decides.
    """

    sql: str
    near: str | None = None
    within: float = 0


def _bucket(df: DataFrame, on: Condition) -> Column:
    """Number of the stretch of length ``within`` in which the ``near`` column lies."""
    kind, value = df.schema[on.near].dataType, F.col(quote(on.near))
    if isinstance(kind, T.TimestampNTZType):
        value = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz '1970-01-01'"), value)
    elif isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)
    width = on.within * (1_000_000 if isinstance(kind, (T.TimestampNTZType, T.TimestampType)) else 1)
    return F.floor(value / F.lit(width or 1))


def _sides(source: DataFrame, target: DataFrame, on: Condition) -> tuple[DataFrame, DataFrame, Column]:
    """Both tables under their aliases, and the join condition; a pair meets at most once."""
    if on.near is None:
        return source.alias("src"), target.alias("tgt"), F.expr(on.sql)
    own = _bucket(target, on)
    src = source.withColumn("__stretch", _bucket(source, on)).alias("src")
    tgt = target.withColumn("__stretch", F.explode(F.array(own - 1, own, own + 1))).alias("tgt")
    return src, tgt, F.expr(on.sql) & (F.col("src.__stretch") == F.col("tgt.__stretch"))


def _key_condition(src: DataFrame, tgt: DataFrame, keys: Sequence[str], null_safe: bool):
    conds = []
    for k in keys:
        a, b = src[quote(k)], tgt[quote(k)]
        conds.append(a.eqNullSafe(b) if null_safe else a == b)
    return conds


def insert_new(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Condition,
    partition_by: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Source rows that match no target row on ``keys`` (a left anti-join).

    When the keys determine the partition columns ``partition_by``, the
    target is first semi-joined to the source's partition values so that
    dynamic partition pruning reads only the partitions the source touches.
    A condition may match across partitions, so it reads them all.
    """
    if isinstance(keys, Condition):
        src, tgt, matches = _sides(source, target, keys)
        return src.join(tgt, matches, "left_anti").select(*[quote(c) for c in source.columns])
    tgt = target.select(*[quote(k) for k in keys], *[quote(p) for p in partition_by if p not in keys])
    if partition_by:
        parts = source.select(*[quote(p) for p in partition_by]).distinct()
        tgt = tgt.join(parts, list(partition_by), "left_semi")
    tgt = tgt.select(*[quote(k) for k in keys]).alias("tgt")
    src = source.alias("src")
    return src.join(tgt, _key_condition(src, tgt, keys, null_safe), "left_anti")


def insert_in_order(rows: DataFrame, on: Condition, batch: str) -> DataFrame:
    """What insert-only merges of one ``batch`` after the other leave in an empty table.

    A row goes in unless a row of an earlier batch that went in matches it; a
    row that was kept out keeps nothing else out, and rows of one batch aren't
    compared.  All matches are found in one join.  What they decide is then
    settled in rounds, as many as the longest chain of rows that depend on each
    other, over the matches alone.
    """
    numbered = materialize(rows.withColumn("__row", F.monotonically_increasing_id()), "batches")
    src, tgt, matches = _sides(numbered, numbered, on)
    later = F.col(f"src.{quote(batch)}") > F.col(f"tgt.{quote(batch)}")
    pairs = src.join(tgt, matches & later).select(F.col("src.__row").alias("__row"), F.col("tgt.__row").alias("__earlier"))
    open_pairs = materialize(pairs, "matches")
    kept_out = open_pairs.select("__row").limit(0)
    while not open_pairs.isEmpty():
        undecided = open_pairs.select(F.col("__row").alias("__earlier")).distinct()
        out = materialize(open_pairs.join(undecided, "__earlier", "left_anti").select("__row").distinct(), "kept_out")
        kept_out = kept_out.unionByName(out)
        left = open_pairs.join(out, "__row", "left_anti")
        open_pairs = materialize(left.join(out.withColumnRenamed("__row", "__earlier"), "__earlier", "left_anti"), "matches")
    return numbered.join(kept_out, "__row", "left_anti").select(*[quote(c) for c in rows.columns])


def _upsert_matching(target: DataFrame, source: DataFrame, on: Condition) -> DataFrame:
    """:func:`upsert` on a condition: each matched target row becomes the source row that it matches."""
    columns = [quote(c) for c in source.columns]
    numbered = materialize(target.withColumn("__row", F.monotonically_increasing_id()), "target")
    src, tgt, matches = _sides(source, numbered, on)
    pairs = src.join(tgt, matches).select(F.col("tgt.__row").alias("__row"), F.struct(*[f"src.{c}" for c in columns]).alias("__new"))
    several = F.count("*").over(Window.partitionBy("__row")) > 1
    fail = F.raise_error(F.lit("upsert: several source rows match one target row"))
    updated = pairs.withColumn("__fail", F.when(several, fail).cast("string")).where("__fail is null")
    kept = numbered.join(pairs.select("__row"), "__row", "left_anti")
    return kept.select(*columns).unionByName(updated.select("__new.*")).unionByName(insert_new(target, source, on))


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str] | Condition, check_unique: bool = True
) -> DataFrame:
    """New full contents: unmatched target rows plus every source row.

    With ``check_unique`` the job fails when several source rows match one
    target row; the check runs inside the plan (``raise_error``), so it adds
    no separate pass over the data.  With a :class:`Condition` it always does.
    """
    if isinstance(keys, Condition):
        return _upsert_matching(target, source, keys)
    kept = target.alias("tgt").join(
        source.select(*[quote(k) for k in keys]).distinct().alias("src"),
        [F.col(f"tgt.{quote(k)}") == F.col(f"src.{quote(k)}") for k in keys],
        "left_anti",
    )
    src = source
    if check_unique:
        dup = (
            source.where(_all_not_null(keys))
            .groupBy(*[quote(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("__copies"))
            .where(F.col("__copies") > 1)
            .join(target.select(*[quote(k) for k in keys]).distinct(), list(keys), "left_semi")
        )
        guard = dup.select(
            F.raise_error(F.lit("upsert: several source rows match one target row")).alias("__g")
        )
        # An empty guard adds no row; a non-empty one fails the job.  The
        # error column feeds the first output column so it is never pruned.
        fields = source.schema.fields
        padded = guard.select(
            F.col("__g").cast(fields[0].dataType).alias(fields[0].name),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields[1:]],
        )
        src = source.unionByName(padded)
    return kept.select(*[quote(c) for c in source.columns]).unionByName(src)


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(quote(k)).isNotNull()
    return cond


def merge_insert_new(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str] | Condition,
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Insert-only merge into the table at ``path``; returns the appended rows' plan.

    A missing target is created from the source as it is (bootstrap),
    partitioned by ``partition_by``.  Appended rows are sorted by
    ``sort_by`` within each task so files hold tight value ranges.
    """
    parts = list(partition_by or [])
    if table_exists(spark, path):
        target = scan_table(spark, path, source.schema, fmt)
        new = insert_new(target, source, keys, parts)
        mode = "append"
    else:
        new = source
        mode = "overwrite"
    write_table(new, path, mode, parts, fmt, sort_by=[quote(c) for c in sort_by])
    return new


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    keys: Sequence[str] | Condition,
    label: str,
    check_unique: bool = True,
    fmt: str = "parquet",
) -> str:
    """Upsert ``source`` into the versioned table at ``root`` as version ``label``.

    The new version is computed from the newest version older than
    ``label`` and written to its own folder, so rerunning the same label
    gives the same result and no plan overwrites what it reads.  A missing
    target becomes the source as it is, unpartitioned.  Returns the path.
    """
    previous = [v for v in list_versions(spark, root) if v < label]
    out = version_path(root, label)
    if previous:
        target = read_latest(spark, root, source.schema, before=label, fmt=fmt)
        merged = upsert(target, source, keys, check_unique)
    else:
        merged = source
    write_table(merged, out, "overwrite", None, fmt)
    return out
