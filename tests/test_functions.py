import datetime as dt

from pyspark.sql import functions as F

from orbitlake.functions import (
    albedo,
    count_matching,
    date_part,
    epoch_ms_to_timestamp,
    midpoint,
    time_part,
    week_of_month,
)


def test_week_of_month_examples(spark):
    cases = {
        "2024-09-01": 1,  # the month starts on a Sunday
        "2024-09-02": 2,  # first Monday
        "2024-09-30": 6,
        "2021-02-28": 4,
        "2024-02-29": 5,
        "1969-12-31": 5,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.w for r in df.select("d", week_of_month(F.to_date("d")).alias("w")).collect()}
    assert got == cases


def test_week_of_month_brute_force(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", week_of_month("d").alias("w")).collect()}
    for d in days:
        first = d.replace(day=1)
        expected = -(-(d.day + first.weekday()) // 7)
        assert got[d] == expected


def test_epoch_ms_is_zoneless(spark):
    df = spark.createDataFrame([(-1500,), (0,), (1727073000000,), (None,)], "ms bigint")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(epoch_ms_to_timestamp("ms").alias("t")).collect()
        assert rows[0].t == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)
        assert rows[1].t == dt.datetime(1970, 1, 1)
        assert rows[2].t == dt.datetime(2024, 9, 23, 6, 30)
        assert rows[3].t is None
    spark.conf.unset("spark.sql.session.timeZone")


def test_date_and_time_parts_cut_fractions(spark):
    df = spark.createDataFrame([(1727740799999,)], "ms bigint").select(
        epoch_ms_to_timestamp("ms").alias("t")
    )
    r = df.select(date_part("t").alias("d"), time_part("t").alias("h")).first()
    assert r.d == dt.date(2024, 9, 30)
    assert r.h == "23:59:59"


def test_midpoint_narrows_then_adds_in_double(spark):
    df = spark.createDataFrame([("0.1", "0.2"), (None, "1.0")], "lo string, hi string")
    rows = df.select(midpoint(F.col("lo").cast("float"), F.col("hi").cast("float")).alias("m")).collect()
    assert rows[0].m == 0.15000000223517418
    assert rows[1].m is None


def test_albedo_is_null_for_non_positive_diameter_and_unclamped(spark):
    df = spark.createDataFrame([(0.0, 18.0), (-1.0, 18.0), (1.0, 18.0), (0.01, 10.0)], "d double, h double")
    rows = [r.a for r in df.select(albedo("d", "h").alias("a")).collect()]
    assert rows[0] is None and rows[1] is None
    assert abs(rows[2] - 10 ** (6.2472 - 0.4 * 18.0)) < 1e-12
    assert rows[3] > 1  # never clamped


def test_count_matching_is_exact(spark):
    df = spark.createDataFrame(
        [([("Earth",), ("earth",), (None,), ("Earth ",), ("Earth",)],), ([],), (None,)],
        "a array<struct<orbiting_body:string>>",
    )
    got = [r.n for r in df.select(count_matching("a", "orbiting_body", "Earth").alias("n")).collect()]
    assert got == [2, 0, None]
