"""Removal of lines that a site repeats on many of its pages.

For each line, the pages of a site that contain it are divided by all pages of
the site; menus, footers and notices have a high ratio wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.session import materialize


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``(site, lines)``: hashes of the lines on more than ``max_ratio`` of a site's pages.

    Copies of a page count as one page.  A line must stand on ``min_pages``
    pages at least, so that small sites keep their texts; blank lines don't
    count.  A page has only so many lines, so few of a site's lines can exceed
    the ratio: at most the mean number of lines a page, divided by it.
    """
    pages = docs.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), "text")
    totals = pages.groupBy("site", "page").agg(F.lit(1).alias("one")).groupBy("site").agg(F.count("*").alias("pages"))
    filled = F.filter(_lines(F.col("text")), lambda line: F.trim(line) != "")
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(filled, _line_hash))).alias("line"))
    counts = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    repeated = counts.join(totals, "site").where(F.col("n") > F.col("pages") * max_ratio)
    return repeated.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``docs`` with such lines removed from ``text``, in the same columns.

    Every row stays, repeated ones too.  A null text and the texts of rows
    without a site are left as they are; a text of such lines only becomes
    empty.
    """
    repeated = materialize(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    found = rows.join(repeated, F.col(f"doc.{site}") == F.col("site"), "left")
    stays = lambda line: (F.trim(line) == "") | ~F.array_contains("lines", _line_hash(line))
    text = F.when(F.col("lines").isNull() | F.col("doc.text").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.filter(_lines(F.col("doc.text")), stays), "\n")
    )
    return found.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
