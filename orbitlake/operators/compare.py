"""Compare two tables of the same columns, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.operators.columns import quote


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key whose rows, repeats counted, aren't the same in both tables.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old_rows`` and
    ``new_rows`` count the key's rows.  ``changed_columns`` names, for a changed
    key, the columns whose values differ, in table order; it is empty if only
    their combination does.  Null equals null.

    Equal rows are counted first, where they lie.  Only rows whose counts
    differ are then taken apart, so comparing two generations that agree costs
    little more than one aggregate, and a frequent key never meets in one task.
    """
    values = [f for f in old.schema.fields if f.name not in keys]
    side = lambda df, is_new: df.select(*[quote(c) for c in old.columns], F.lit(1 - is_new).alias("__o"), F.lit(is_new).alias("__n"))
    counts = [F.sum("__o").alias("__o"), F.sum("__n").alias("__n")]
    rows = side(old, 0).unionByName(side(new, 1)).groupBy(*[quote(c) for c in old.columns]).agg(*counts)

    def text(f: T.StructField):
        # adding zero makes the two zeros of floating-point numbers one
        c = F.col(quote(f.name))
        return (c + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c).cast("string")

    differs = F.col("__o") != F.col("__n")
    part = lambda at, value: F.struct(F.lit(at).alias("at"), value.alias("value"))
    whole = part(-1, F.lit(None).cast("string"))
    parts = F.when(differs, F.array(whole, *[part(i, text(f)) for i, f in enumerate(values)])).otherwise(F.array(whole))
    by_value = (
        rows.select(*[quote(k) for k in keys], "__o", "__n", differs.alias("__d"), F.explode(parts).alias("__part"))
        .groupBy(*[quote(k) for k in keys], "__part")
        .agg(*counts, F.bool_or("__d").alias("__d"))
    )
    at = F.col("__part.at")
    total = lambda c: F.sum(F.when(at == -1, F.col(c)).otherwise(0))
    by_key = by_value.groupBy(*[quote(k) for k in keys]).agg(
        total("__o").alias("old_rows"), total("__n").alias("new_rows"), F.bool_or("__d").alias("__d"),
        F.array_sort(F.collect_set(F.when((at >= 0) & differs, at))).alias("__at"),
    )
    names = F.array(*[F.lit(f.name) for f in values]) if values else F.array().cast("array<string>")
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return by_key.where("__d").select(
        *[quote(k) for k in keys], change.alias("change"), "old_rows", "new_rows",
        F.when(change == "changed", F.transform("__at", lambda i: F.get(names, i))).alias("changed_columns"),
    )
