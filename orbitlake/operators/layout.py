"""File-layout jobs: cluster, compact and z-order a stored table.

Each reads a table and writes the same rows to a new folder (a plan never
overwrites what it reads).  Clustering range-partitions on the partition
columns plus the clustering key and sorts within tasks, so every file holds
one partition's tight, non-overlapping key range and Parquet min/max
statistics let filters skip files.  Compaction puts whole small files of a
partition folder together until they reach a target size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.operators.columns import quote
from orbitlake.sources.tables import folder_sizes, scan_table, write_table


def clustering_bounds(df: DataFrame, column: str, buckets: int = 16, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile upper bounds splitting ``column`` into even buckets.

    One row per bucket 1..``buckets``; the last bound is the maximum.  A
    distributed ``percentile_approx`` (relative rank error 1/``accuracy``);
    nulls are ignored and repeats counted.
    """
    fractions = [b / buckets for b in range(1, buckets + 1)]
    q = df.agg(
        F.percentile_approx(F.col(quote(column)), fractions, accuracy).alias("q")
    )
    return q.select(F.posexplode("q").alias("i", "upper")).select(
        (F.col("i") + 1).cast("int").alias("bucket"), F.col("upper").cast(df.schema[column].dataType).alias("upper")
    )


def bucket_of(value: Column, bounds: Sequence) -> Column:
    """Bucket index (0-based) of ``value`` against sorted upper bounds."""
    expr = F.lit(len(bounds) - 1)
    for i in reversed(range(len(bounds) - 1)):
        expr = F.when(value <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return F.when(value.isNull(), F.lit(0)).otherwise(expr)


def z_value(buckets: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket index (Morton order)."""
    z = F.lit(0).cast("bigint")
    n = len(buckets)
    for b in range(bits):
        for i, c in enumerate(buckets):
            bit = F.shiftright(c.cast("bigint"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + i))
    return z


def cluster_table(
    spark: SparkSession,
    source: str,
    target: str,
    key: str,
    partition_by: Sequence[str] = (),
    schema=None,
    target_file_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Rewrite a table to ``target`` clustered by ``key`` within its partitions.

    Range partitioning on (partitions, key) gives each task a contiguous key
    range, so within a partition folder files hold non-overlapping ranges.  There
    is a range for every ``target_file_bytes``, and one per core at least; a key
    value with more rows than that is split further by their contents.
    Returns the rewritten table read back.
    """
    df = scan_table(spark, source, schema)
    parts = [quote(p) for p in partition_by]
    size = folder_sizes(spark, source).agg(F.sum("bytes")).first()[0] or 0
    n = max(spark.sparkContext.defaultParallelism, -(-size // target_file_bytes))
    contents = F.xxhash64(*[quote(c) for c in df.columns])
    out = df.repartitionByRange(n, *parts, quote(key), contents).sortWithinPartitions(*parts, quote(key))
    write_table(out, target, "overwrite", list(partition_by), rebalance=False)
    return scan_table(spark, target, schema or df.schema)


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str] = (),
    target_file_bytes: int = 128 * 1024 * 1024,
    schema=None,
) -> DataFrame:
    """Rewrite a table's small files as fewer, larger ones in ``target``.

    Each new file takes over whole old files of one partition, as many as its
    share of ``target_file_bytes`` asks for, so no partition gets more files
    than before, and a large one is spread over several tasks.
    """
    df = scan_table(spark, source, schema)
    folders = folder_sizes(spark, source).agg(F.count("*").alias("n"), F.sum("bytes").alias("all"), F.max("bytes").alias("most")).first()
    files = max(1, -(-(folders["all"] or 0) // target_file_bytes))
    if partition_by:
        pieces = -(-(folders.most or 0) // target_file_bytes)
        piece = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(max(1, pieces)))
        tasks = max(files, min(folders.n, spark.sparkContext.defaultParallelism), 1)
        out = df.withColumn("__piece", piece).repartition(tasks, *[quote(p) for p in partition_by], "__piece").drop("__piece")
    else:
        out = df.coalesce(files)
    write_table(out, target, "overwrite", list(partition_by), rebalance=False)
    return scan_table(spark, target, schema or df.schema)


def zorder_table(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    bits: int = 8,
    schema=None,
    files: int | None = None,
) -> DataFrame:
    """Rewrite a table clustered on several columns at once (z-order).

    Each column is cut into 2^``bits`` buckets of even size by approximate
    quantiles, the bucket indexes are bit-interleaved into one z-value, and
    the table is range-partitioned and sorted on it; files then hold compact
    boxes of every column's range, so filters on any of them skip files.
    ``files`` is the number of output ranges (default: one per core).
    """
    df = scan_table(spark, source, schema)
    buckets = []
    for c in columns:
        bounds = [
            r.upper for r in clustering_bounds(df.where(F.col(quote(c)).isNotNull()), c, 2**bits).collect()
        ]
        buckets.append(bucket_of(F.col(quote(c)), bounds))
    parts = [quote(p) for p in partition_by]
    n = files or max(1, spark.sparkContext.defaultParallelism)
    z = df.withColumn("__z", z_value(buckets, bits))
    out = z.repartitionByRange(n, *parts, "__z").sortWithinPartitions(*parts, "__z").drop("__z")
    write_table(out, target, "overwrite", list(partition_by), rebalance=False)
    return scan_table(spark, target, schema or df.schema)


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file: rows and min/max of ``columns`` (from the hidden metadata)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(quote(c)).alias(f"min_{c}"), F.max(quote(c)).alias(f"max_{c}")]
    return df.select("*", F.col("_metadata.file_path").alias("file")).groupBy("file").agg(*aggs)

