"""Documents keep their digits, broken input fails or is set aside, files keep their order.

All documents and pages here are made up for the test, the broken ones too.
"""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.operators.columns import cast_columns
from orbitlake.sources.landed import run_entries, unnest_feed
from orbitlake.sources.payloads import parse_documents
from orbitlake.sources.tables import data_files, write_table


@pytest.mark.parametrize("number", ["22.10", "0.00012", "1e3", "-0.5", "123456789012345678901.5"])
def test_numbers_keep_the_digits_of_the_document(spark, number):
    body = '{"neo_reference_id": "7", "name": "a \\":5, b", "absolute_magnitude_h" : %s, "close_approach_data": []}' % number
    row = parse_documents(spark.createDataFrame([(200, body)], "http_status int, body string")).first()
    assert (row.reason, row.doc.absolute_magnitude_h, row.doc.name) == (None, number, 'a ":5, b')


def test_invalid_number_rejects_the_document(spark):
    body = '{"neo_reference_id": "7", "absolute_magnitude_h": 01, "close_approach_data": []}'
    assert parse_documents(spark.createDataFrame([(200, body)], "http_status int, body string")).first().reason == "not_json"


def test_only_decimal_text_becomes_a_float(spark):
    df = spark.createDataFrame([(t,) for t in ("12.5d", "NaN", "Infinity", "1e3", " 2.5 ", "")], "a string")
    assert [r.a for r in cast_columns(df, ["a"], ["double"], strict=False).collect()] == [None, None, None, 1000.0, 2.5, None]
    numbers = spark.createDataFrame([(float("inf"),)], "a double")
    assert cast_columns(numbers, ["a"], ["float"]).first().a == float("inf")


@pytest.mark.parametrize("page", ["<html>busy</html>", '{"near_earth_objects": {"2024-01-01": [{'])
def test_broken_feed_page_fails(spark, page):
    pages = spark.createDataFrame([(1, page)], "response_id long, body string")
    approaches = T.ArrayType(T.StructType([T.StructField("orbiting_body", T.StringType())]))
    with pytest.raises(Exception, match="feed page is not JSON: 1"):
        unnest_feed(pages, approaches).collect()
    whole = json.dumps({"near_earth_objects": {"2024-01-01": [{"name": "a"}], "2024-01-02": []}})
    assert unnest_feed(pages.withColumn("body", F.lit(whole)), approaches).count() == 1


def test_files_of_a_partitioned_table_are_sorted(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 5).alias("p"), (F.hash("id") % 1000).alias("v"))
    write_table(df, str(tmp_path / "t"), partition_by=["p"], sort_by=["v"])
    for file in data_files(spark, str(tmp_path / "t")):
        values = pq.ParquetFile(file.removeprefix("file:")).read()["v"].to_pylist()
        assert values == sorted(values)


def test_one_run_reads_its_own_range_of_the_feed(spark, tmp_path):
    spark.range(100).select(F.col("id").alias("response_id"), F.lit("2024-01-01").alias("feed_date")).write.parquet(str(tmp_path / "f"))
    pages = spark.createDataFrame([(i, i // 10, 200) for i in range(100)], "response_id long, run_id long, http_status int")
    runs = spark.range(10).selectExpr(
        "id run_id", "date'2024-01-01' run_date", "date'2024-01-01' window_start", "date'2024-01-08' window_end", "'succeeded' status"
    )
    entries = run_entries(spark.read.parquet(str(tmp_path / "f")), pages, runs, run_id=3)
    plan = entries._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"response_id#\d+L >= 30", plan) and re.search(r"response_id#\d+L <= 39", plan)
    assert sorted(r.response_id for r in entries.collect()) == list(range(30, 40))
