"""Column-level operators: keep, rename, cast, conform to a spec, reorder.

These never touch rows; each builds one ``select`` so Catalyst collapses a
chain of them into a single projection that stays in whole-stage codegen.
Nested names use ``__`` between path parts (``miss_distance__kilometers``),
which needs no quoting; ``quote`` is there for the names that do.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATH_SEP = "__"

# Declared spec types and the Spark types they become.  A datetime64[ns]
# column keeps a date type when its source already holds dates.
SPEC_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "bool": "boolean",
    "string": "string",
    "datetime64[ns]": "timestamp_ntz",
}


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(c: Column | str) -> Column:
    """A Column for a Column or a literal column name (dots not parsed)."""
    return c if isinstance(c, Column) else F.col(quote(c))


def spec_path_to_column(path: str, sep: str = PATH_SEP) -> str:
    """Dotted spec path (``a.b.c``) to the flat column name used here."""
    return path.replace(".", sep)


def keep_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the listed columns that exist, in the table's own order.

    Unknown names are ignored; names match exactly, case included.
    """
    wanted = set(columns)
    return df.select(*[quote(c) for c in df.columns if c in wanted])


def rename_pattern(preset: str, sep: str = PATH_SEP) -> str:
    """Regex of a rename preset: ``first`` path part or ``last`` path part."""
    s = re.escape(sep)
    if preset == "first":
        return rf"^(?:(?!{s}).)+"
    if preset == "last":
        return rf"(?:^|(?<={s}))(?:(?!{s}).)+$"
    raise ValueError(f"unknown rename preset {preset!r}; use 'first' or 'last'")


def renamed(name: str, pattern: str) -> str:
    """First match of ``pattern`` in ``name``, or ``name`` when none."""
    m = re.search(pattern, name)
    return m.group(0) if m else name


def rename_by_pattern(
    df: DataFrame,
    columns: Iterable[str],
    preset: str | None = "first",
    pattern: str | None = None,
    sep: str = PATH_SEP,
) -> DataFrame:
    """Rename the listed columns to the first match of a regex.

    ``preset='first'`` keeps the text before the first separator and
    ``preset='last'`` the text after the last one; ``pattern`` overrides
    both.  Two columns that end up with one name raise ``ValueError``.
    """
    rx = pattern if pattern is not None else rename_pattern(preset, sep)
    listed = set(columns)
    out = [renamed(c, rx) if c in listed else c for c in df.columns]
    dupes = sorted({n for n in out if out.count(n) > 1})
    if dupes:
        raise ValueError(f"rename gives duplicate column names: {dupes}")
    return df.select(*[F.col(quote(c)).alias(n) for c, n in zip(df.columns, out)])


# A decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def cast_value(c: Column, target: str, strict: bool, label: str = "") -> Column:
    """Cast one column; strict casts fail the job on text that does not convert.

    Strictness is spelled out with ``raise_error`` so it does not depend on
    the session's ANSI setting.  Surrounding spaces are ignored by Spark's
    string-to-number casts; empty or out-of-range text does not convert, nor
    does text that Spark alone takes for a number, as ``12.5d`` or ``NaN``.
    """
    lenient = c.try_cast(target)
    if target.lower() in ("float", "double", "real"):
        lenient = F.when((F.typeof(c) != "string") | c.cast("string").rlike(DECIMAL_TEXT), lenient)
    if not strict:
        return lenient
    msg = F.concat(
        F.lit(f"cannot cast {label or 'value'} to {target}: '"), c.cast("string"), F.lit("'")
    )
    return F.when(c.isNotNull() & lenient.isNull(), F.raise_error(msg).cast(target)).otherwise(
        lenient
    )


def cast_columns(
    df: DataFrame, columns: Sequence[str], types: Sequence[str], strict: bool = True
) -> DataFrame:
    """Cast ``columns`` to the parallel list ``types`` (Spark type names).

    Other columns pass unchanged and the column order is kept.
    """
    if len(columns) != len(types):
        raise ValueError("columns and types must have the same length")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    target = dict(zip(columns, types))
    return df.select(
        *[
            cast_value(F.col(quote(c)), target[c], strict, c).alias(c) if c in target else quote(c)
            for c in df.columns
        ]
    )


@dataclass(frozen=True)
class SpecColumn:
    """One declared column: source path, declared type and position from 1."""

    name: str
    type: str
    position: int


def spark_type_for(spec_type: str, source: T.DataType | None = None) -> str:
    """Spark type name of a declared type; dates stay dates."""
    if spec_type not in SPEC_TYPES:
        raise ValueError(f"unknown declared type {spec_type!r}")
    if spec_type == "datetime64[ns]" and isinstance(source, T.DateType):
        return "date"
    if spec_type == "datetime64[ns]" and isinstance(source, T.StringType):
        # A time of day kept as HH:mm:ss text has no date to carry.
        return "string"
    return SPEC_TYPES[spec_type]


def conform_columns(
    df: DataFrame,
    spec: Sequence[SpecColumn],
    preset: str = "first",
    strict: bool = False,
    sep: str = PATH_SEP,
) -> list[Column]:
    """The columns of ``conform_table``: cast and renamed, in position order."""
    ordered = sorted(spec, key=lambda s: s.position)
    fields = {f.name: f.dataType for f in df.schema.fields}
    rx = rename_pattern(preset, ".")
    out, names = [], []
    for s in ordered:
        src = spec_path_to_column(s.name, sep)
        if src not in fields:
            raise ValueError(f"spec column {s.name!r} not in table")
        name = renamed(s.name, rx)
        names.append(name)
        target = spark_type_for(s.type, fields[src])
        out.append(cast_value(F.col(quote(src)), target, strict, src).alias(name))
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"spec renames several columns to {dupes}")
    return out


def conform_table(
    df: DataFrame,
    spec: Sequence[SpecColumn],
    preset: str = "first",
    strict: bool = False,
    sep: str = PATH_SEP,
) -> DataFrame:
    """Keep, cast and rename the spec's columns and order them by position.

    Spec names are source paths (``relative_velocity.kilometers_per_hour``);
    each output name is the path cut by ``preset``.  An absent spec column
    or two outputs with one name raise ``ValueError``.  One ``select``.
    """
    return df.select(*conform_columns(df, spec, preset, strict, sep))


def project_by_position(df: DataFrame, spec: Sequence[SpecColumn]) -> DataFrame:
    """Select the spec columns present in ``df`` in the spec's position order."""
    present = set(df.columns)
    ordered = sorted(spec, key=lambda s: s.position)
    return df.select(*[quote(s.name) for s in ordered if s.name in present])


def insert_column(df: DataFrame, index: int, name: str, value: Column) -> DataFrame:
    """Add ``value`` as ``name`` at ``index`` (from 0); others keep their order."""
    cols = [quote(c) for c in df.columns]
    if not 0 <= index <= len(cols):
        raise ValueError(f"index {index} outside 0..{len(cols)}")
    return df.select(*cols[:index], value.alias(name), *cols[index:])
