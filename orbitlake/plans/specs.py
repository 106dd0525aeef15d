"""Declared column specs: read them and validate them.

A spec is a handful of rows per table (name, type, position), so reading
one into a Python list to build a ``select`` is metadata work, like reading
a schema file; no table data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.operators.columns import SPEC_TYPES, SpecColumn

FACT_TABLE = "close_approach_data"
OBJECT_TABLE = "asteroid_data"
GOLD_TABLE = "near_earth_approaches"

# Rename preset per spec table: the fact keeps the first path part, the
# other tables the last one.
RENAME_PRESETS = {FACT_TABLE: "first"}


def rename_preset(table: str) -> str:
    """Rename preset of a spec table."""
    return RENAME_PRESETS.get(table, "last")


_SPEC_CACHE: dict[tuple[int, str], tuple[DataFrame, list[SpecColumn]]] = {}


def load_spec(specs: DataFrame, table: str) -> list[SpecColumn]:
    """The spec of one table, sorted by position.

    Remembered per specs frame, so a job that conforms several tables from
    one frame reads it once.
    """
    key = (id(specs), table)
    hit = _SPEC_CACHE.get(key)
    if hit is not None and hit[0] is specs:
        return list(hit[1])
    spec = _read_spec(specs, table)
    _SPEC_CACHE[key] = (specs, spec)
    return list(spec)


def _read_spec(specs: DataFrame, table: str) -> list[SpecColumn]:
    rows = (
        specs.where(F.col("spec_table") == table)
        .select("column_name", "column_type", "column_position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no column spec for table {table!r}")
    return sorted(
        (SpecColumn(r.column_name, r.column_type, int(r.column_position)) for r in rows),
        key=lambda s: s.position,
    )


def schema_spec_check(specs: DataFrame) -> DataFrame:
    """One row per spec table: n_columns, positions_ok, names_ok, types_ok.

    positions_ok: the positions are exactly 1..n_columns; names_ok: no two
    columns get one name after renaming (first path part for the fact table,
    last for the others); types_ok: every declared type is known.
    """
    first = F.regexp_extract(F.col("column_name"), r"^[^.]+", 0)
    last = F.regexp_extract(F.col("column_name"), r"[^.]+$", 0)
    preset = F.coalesce(
        *[F.when(F.col("spec_table") == t, F.lit(p)) for t, p in RENAME_PRESETS.items()],
        F.lit("last"),
    )
    out_name = F.when(preset == "first", first).otherwise(last)
    n = F.count(F.lit(1))
    return (
        specs.groupBy("spec_table")
        .agg(
            n.cast("int").alias("n_columns"),
            F.min("column_position").alias("__min"),
            F.max("column_position").alias("__max"),
            F.count_distinct("column_position").alias("__npos"),
            F.count("column_position").alias("__nonnull"),
            F.count_distinct(out_name).alias("__nnames"),
            F.bool_and(F.col("column_type").isin(list(SPEC_TYPES))).alias("types_ok"),
        )
        .select(
            "spec_table",
            "n_columns",
            (
                (F.col("__min") == 1)
                & (F.col("__max") == F.col("n_columns"))
                & (F.col("__npos") == F.col("n_columns"))
                & (F.col("__nonnull") == F.col("n_columns"))
            ).alias("positions_ok"),
            (F.col("__nnames") == F.col("n_columns")).alias("names_ok"),
            F.coalesce(F.col("types_ok"), F.lit(False)).alias("types_ok"),
        )
    )
