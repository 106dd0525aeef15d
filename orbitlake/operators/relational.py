"""Joins and per-group counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.operators.columns import as_column, quote
from orbitlake.session import materialize


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    select: Sequence[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Inner equi-join on same-named columns, with an optional ordered projection.

    SQL null semantics by default (a null key never matches); ``null_safe``
    makes nulls match each other.  Unmatched rows drop and duplicate keys
    multiply.  Same-named non-key columns get ``_x`` / ``_y`` suffixes.
    The physical join is left to Catalyst and adaptive execution: a small
    side is broadcast after its size is checked at runtime, a large one is
    sort-merge joined with skewed partitions split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lcols = [F.col(quote(c)).alias(f"{c}_x" if c in clash else c) for c in left.columns]
    rcols = [F.col(quote(c)).alias(f"{c}_y" if c in clash else c) for c in right.columns]
    lk = {k: f"__lk_{i}" for i, k in enumerate(keys)}
    rk = {k: f"__rk_{i}" for i, k in enumerate(keys)}
    l2 = left.select(*lcols, *[F.col(quote(k)).alias(lk[k]) for k in keys])
    r2 = right.select(*[c for c, n in zip(rcols, right.columns) if n not in keys],
                      *[F.col(quote(k)).alias(rk[k]) for k in keys])
    cond = [
        (l2[lk[k]].eqNullSafe(r2[rk[k]]) if null_safe else l2[lk[k]] == r2[rk[k]]) for k in keys
    ]
    joined = l2.join(r2, cond, "inner")
    out_cols = [f"{c}_x" if c in clash else c for c in left.columns] + [
        f"{c}_y" if c in clash else c for c in right.columns if c not in keys
    ]
    joined = joined.select(*[quote(c) for c in out_cols])
    if select:
        joined = joined.select(*[quote(c) for c in select])
    return joined


def count_per_group(
    df: DataFrame,
    key: Column | str,
    counted: Column | str,
    name: str = "count_per_group",
    store: bool = False,
) -> DataFrame:
    """Put on every row the number of non-null ``counted`` values of its group.

    Not a distinct count; rows with a null value still get their group's
    count, and a null key forms its own group.  Computed as a partial
    (map-side) aggregate joined back on a null-safe key rather than a window,
    so a group holding a large share of the rows never lands in one task;
    the aggregate has one row per group and adaptive execution broadcasts it
    when its measured size allows.  By then it has shuffled the rows as well; with
    ``store`` the counts are written first, so their size is known when the join is planned.
    """
    k = as_column(key)
    with_key = df.withColumn("__group_key", k)
    counts = with_key.groupBy("__group_key").agg(F.count(as_column(counted)).alias(name))
    counts = counts.withColumnRenamed("__group_key", "__count_key")
    if store:
        counts = materialize(counts, "counts")
    joined = with_key.join(counts, with_key["__group_key"].eqNullSafe(counts["__count_key"]), "left")
    return joined.drop("__group_key", "__count_key")
