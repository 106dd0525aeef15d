"""Maintenance of storage that exists: find the tables of a layer and compact each."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orbitlake.operators.layout import compact_table
from orbitlake.sources.tables import latest_version, subfolders, version_path

log = logging.getLogger(__name__)

REPORT = (
    "layer string, table_name string, status string, table_rows bigint, files_before bigint, files_after bigint"
)


@dataclass(frozen=True)
class StoredTable:
    """A table found in a layer's folder; ``version`` is its newest one, if it keeps any."""

    layer: str
    name: str
    path: str
    partition_by: tuple[str, ...]
    version: str | None = None


def find_tables(spark: SparkSession, layer_folder: str) -> list[StoredTable]:
    """The tables in a layer's folder, told by the folders alone.

    Each folder is a table, and folders named ``column=value`` in it are its
    partitions.  Of a table kept in versions, the newest finished one counts.
    """
    folder = layer_folder.rstrip("/")
    tables = []
    for name in subfolders(spark, folder):
        path = f"{folder}/{name}"
        version = latest_version(spark, path)
        if version is not None:
            path = version_path(path, version)
        columns, inner = [], path
        while parts := [n for n in subfolders(spark, inner) if "=" in n]:
            columns.append(parts[0].split("=", 1)[0])
            inner = f"{inner}/{parts[0]}"
        tables.append(StoredTable(folder.rsplit("/", 1)[-1], name, path, tuple(columns), version))
    return tables


def _schema(stored: DataFrame, table: StoredTable) -> T.StructType:
    """The table's schema with partition values as their text, which is thus kept exactly."""
    text = T.StringType()
    return T.StructType([T.StructField(f.name, text) if f.name in table.partition_by else f for f in stored.schema.fields])


def compact_layers(spark: SparkSession, layer_folders: Sequence[str], target: str) -> DataFrame:
    """Compact every table of every layer into ``target``; a row for each table found.

    A table that can't be read is reported as failed and the others are still
    done.  ``table_rows`` are the rows read back from the new location.
    """
    report = []
    for folder in layer_folders:
        for table in find_tables(spark, folder):
            new = f"{target.rstrip('/')}/{table.layer}/{table.name}"
            if table.version is not None:
                new = version_path(new, table.version)
            try:
                stored = spark.read.parquet(table.path)
                done = compact_table(spark, table.path, new, table.partition_by, schema=_schema(stored, table))
                files = len(stored.inputFiles()), len(done.inputFiles())  # both are listed already
                report.append((table.layer, table.name, "compacted", done.count(), *files))
            except Exception:  # whatever is wrong with one table, the others are still compacted
                log.exception("table %s of layer %s can't be compacted", table.name, table.layer)
                report.append((table.layer, table.name, "failed", None, None, None))
    return spark.createDataFrame(report, REPORT)
