"""Stored tables: write, read back, select a batch, list files.

Tables are Parquet folders (the format is a parameter).  Parquet has no
atomic replace, so a table that is rewritten in full (an upsert target) is
kept as numbered version folders ``v=<label>`` and readers take the newest
one that finished (has ``_SUCCESS``); a plan never overwrites the folder it
reads.  Append-only tables are plain folders.  File-system calls go through
Hadoop's ``FileSystem`` so the same code works on HDFS or object stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished table (a ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Data files under ``path`` (recursively) with their bytes, skipping hidden and marker files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    it = fs.listFiles(p, True)
    out = {}
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out[st.getPath().toString()] = st.getLen()
    return out


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """``path, length`` of each data file under ``path``: Spark lists them, so they don't pass through this process one by one."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")


def folder_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``folder, bytes`` of each folder with data files under ``path``, for tables of very many files."""
    files = _listed(spark, path)
    return files.groupBy(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).agg(F.sum("length").alias("bytes"))


def rows_per_file(df: DataFrame, column: str, files: int, least: int) -> int:
    """The ``max_records_per_file`` that cuts the largest partition into ``files`` files, but ``least`` rows or more."""
    most = df.groupBy(F.col(f"`{column}`")).count().agg(F.max("count")).first()[0] or 0
    return max(least, -(-most // files))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path``."""
    return list(file_sizes(spark, path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted, without hidden ones."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files of a stored table (file-system metadata only)."""
    return _listed(spark, path).count() if path_exists(spark, path) else 0


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
    max_records_per_file: int | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a table folder.

    ``overwrite`` replaces the contents, ``append`` adds rows, ``error``
    fails when the table exists and ``ignore`` leaves an existing table as
    it is.  ``partition_by`` gives one folder level per column; rows are
    then rebalanced by the partition values first (adaptive execution splits
    a value too large for one task), so each folder gets few files instead
    of one per task.  ``sort_by`` orders rows within each file, so its
    min/max statistics are tight; partition values come first in that order,
    as the writer would otherwise sort by them alone.  ``max_records_per_file`` caps file size
    in rows.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or ()), *sort_by)
    w = df.write.mode(mode).format(fmt)
    if fmt == "parquet":
        w = w.option("compression", "zstd")  # smaller files than Spark's default codec
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace the partitions of a stored Parquet table that ``df`` has rows of; the others stay.

    ``df`` must not read the table itself.
    """
    rows = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)
    w = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path, compression="zstd")


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read the current contents of a stored table.

    With ``schema`` every column, partition columns included, comes back
    with its declared type (partition values are otherwise inferred).
    """
    r = spark.read.format(fmt)
    if schema is None:
        return r.load(path)
    s = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    # partition columns come back last; restore the declared order
    return r.schema(s).load(path).select(*[F.col(f"`{n}`") for n in s.names])


def scan_batch(df: DataFrame, run_date, stamp: str = "extraction_date") -> DataFrame:
    """Rows of the current batch: ``stamp`` equal to ``run_date``.

    A table without the stamp column is returned whole.  The filter is a
    plain comparison, so it reaches the Parquet scan as a pushed filter (and
    prunes partitions when the stamp is a partition column).
    """
    if stamp not in df.columns:
        return df
    return df.where(F.col(stamp) == F.lit(run_date).cast(df.schema[stamp].dataType))


def version_path(root: str, label: str) -> str:
    """Folder of one version of a rewritten table."""
    return f"{root.rstrip('/')}/v={label}"


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Finished version labels of a rewritten table, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    labels = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                labels.append(name[2:])
    return sorted(labels)


def latest_version(
    spark: SparkSession, root: str, before: str | None = None, upto: str | None = None
) -> str | None:
    """Newest finished version label, optionally ``< before`` and ``<= upto``."""
    labels = [
        v for v in list_versions(spark, root)
        if (before is None or v < before) and (upto is None or v <= upto)
    ]
    return labels[-1] if labels else None


def read_latest(
    spark: SparkSession,
    root: str,
    schema: T.StructType | str,
    before: str | None = None,
    fmt: str = "parquet",
    upto: str | None = None,
) -> DataFrame:
    """The newest finished version of a rewritten table, or an empty frame."""
    label = latest_version(spark, root, before, upto)
    if label is None:
        s = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        return spark.createDataFrame([], s)
    return scan_table(spark, version_path(root, label), schema, fmt)
