"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label (all, if there are fewer), chosen by a hash of ``key``.

    The same rows give the same sample, on any cluster.  Labels are few, so
    their counts are read by the driver.
    """
    share = F.lit(0.0)
    for row in rows.groupBy(label).agg(F.count("*").alias("n")).where(F.col(label).isNotNull()).collect():
        share = F.when(F.col(label) == F.lit(row[label]), min(1.0, per_label / row["n"])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
