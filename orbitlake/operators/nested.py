"""Nested-record operators: flatten structs, explode lists, pick fields.

Structs are flattened by walking the schema on the driver and emitting one
``select`` of leaf paths; lists are exploded with ``explode`` (not
``explode_outer``) so an empty or null list gives no row.  Nothing here
shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.operators.columns import PATH_SEP, quote


def struct_leaves(
    dtype: T.StructType, prefix: Sequence[str] = ()
) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Leaf paths of a struct type, depth first; arrays and maps are leaves."""
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for f in dtype.fields:
        path = (*prefix, f.name)
        if isinstance(f.dataType, T.StructType):
            out.extend(struct_leaves(f.dataType, path))
        else:
            out.append((path, f.dataType))
    return out


def leaf_column(root: Column, path: Sequence[str]) -> Column:
    """Column for a path under ``root`` using field access (no name parsing)."""
    c = root
    for p in path:
        c = c.getField(p)
    return c


def flatten_columns(df: DataFrame, sep: str = PATH_SEP) -> list[Column]:
    """Flattened columns of every top-level column of ``df``."""
    out: list[Column] = []
    for f in df.schema.fields:
        top = F.col(quote(f.name))
        if isinstance(f.dataType, T.StructType):
            for path, _ in struct_leaves(f.dataType):
                out.append(leaf_column(top, path).alias(sep.join((f.name, *path))))
        else:
            out.append(top)
    return out


def flatten_structs(df: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Turn nested structs of any depth into top-level columns.

    Each leaf is named by its path joined with ``sep``; arrays stay whole.
    """
    return df.select(*flatten_columns(df, sep))


def explode_records(
    df: DataFrame,
    path: str,
    meta: Iterable[str] = (),
    sep: str = PATH_SEP,
    position: str | None = None,
) -> DataFrame:
    """One flat row per element of the array column ``path``.

    The ``meta`` columns of the parent row are carried along; the element's
    fields become columns named by their path.  Empty or null arrays give no
    row.  ``position`` names an optional column with the element's index
    from 0.
    """
    meta = [quote(m) for m in meta]
    element = df.schema[path].dataType.elementType
    rec = "__element__"
    pos = [F.col("__pos__").alias(position)] if position else []
    if position:
        exploded = df.select(*meta, F.posexplode(F.col(quote(path))).alias("__pos__", rec))
    else:
        exploded = df.select(*meta, F.explode(F.col(quote(path))).alias(rec))
    if not isinstance(element, T.StructType):
        return exploded.select(*meta, *pos, F.col(rec).alias(path))
    leaves = [leaf_column(F.col(rec), p).alias(sep.join(p)) for p, _ in struct_leaves(element)]
    return exploded.select(*meta, *pos, *leaves)


def pick_fields(df: DataFrame, struct_col: str, fields: Sequence[str], keep: Iterable[str] = ()) -> DataFrame:
    """Keep whitelisted top-level fields of a struct column; absent ones are null."""
    present = {f.name for f in df.schema[struct_col].dataType.fields}
    root = F.col(quote(struct_col))
    cols = [
        (root.getField(f) if f in present else F.lit(None).cast("string")).alias(f) for f in fields
    ]
    return df.select(*[quote(k) for k in keep], *cols)
