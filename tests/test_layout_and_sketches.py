"""Layout jobs keep rows and improve layout; sketches stay within their bounds."""

import os
from collections import Counter

import duckdb
import numpy as np
import pyspark.sql.functions as F

from orbitlake import catalog
from orbitlake.operators import layout
from orbitlake.sources import tables
from orbitlake.sources.tables import count_files, file_sizes, folder_sizes, rows_per_file, scan_table, write_table


def test_clustering_bounds_within_one_percent_of_rank(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = [r.upper for r in catalog.clustering_bounds_job(spark, base).orderBy("bucket").collect()]
    values = np.sort(
        np.array(
            duckdb.sql(
                f"select u.el.epoch_date_close_approach from read_parquet('{base}/neo_feed.parquet') f, "
                "unnest(f.close_approach_data) as u(el) where u.el.epoch_date_close_approach is not null"
            ).fetchnumpy()["epoch_date_close_approach"]
        )
    )
    n = len(values)
    assert len(got) == 16 and got == sorted(got) and got[-1] == values[-1]
    for b, upper in enumerate(got, start=1):
        lo = np.searchsorted(values, upper, side="left")
        hi = np.searchsorted(values, upper, side="right")
        target = b * n / 16
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_two_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = {r.window_start: r.objects for r in catalog.approx_distinct_objects_job(spark, base).collect()}
    exact = dict(
        duckdb.sql(
            f"""select x.window_start, count(distinct f.neo_reference_id)
            from read_parquet('{base}/neo_feed.parquet') f
            join read_parquet('{base}/feed_responses.parquet') p on p.response_id = f.response_id
            join read_parquet('{base}/extract_runs.parquet') x on x.run_id = p.run_id
            where p.http_status = 200 group by 1"""
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v


def test_cluster_table_ranges_do_not_overlap(spark, tmp_path):
    rows = [(i % 3, f"2024-01-{1 + i % 20:02d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "part int, stamp string, v int").withColumn("stamp", F.to_date("stamp"))
    src = str(tmp_path / "src")
    write_table(df.repartition(7), src, "overwrite", ["part"], rebalance=False)
    out = layout.cluster_table(spark, src, str(tmp_path / "out"), "stamp", ["part"], df.schema)
    assert sorted(out.collect()) == sorted(df.collect())
    ranges = layout.file_ranges(out, ["stamp"]).join(
        out.select(F.col("_metadata.file_path").alias("file"), "part").distinct(), "file"
    ).collect()
    by_part = {}
    for r in ranges:
        by_part.setdefault(r.part, []).append((r.min_stamp, r.max_stamp))
    for spans in by_part.values():
        spans.sort()
        for (a_lo, a_hi), (b_lo, b_hi) in zip(spans, spans[1:]):
            assert a_hi < b_lo


def test_compact_table_keeps_rows_and_reduces_files(spark, tmp_path):
    df = spark.range(0, 2000).select((F.col("id") % 5).alias("p"), F.col("id").alias("v"))
    src = str(tmp_path / "small")
    write_table(df, src, "overwrite", ["p"], max_records_per_file=50)
    out = layout.compact_table(spark, src, str(tmp_path / "big"), ["p"], schema=df.schema)
    assert sorted(out.collect()) == sorted(df.collect())
    before = count_files(spark, src)
    after = count_files(spark, str(tmp_path / "big"))
    assert after < before and after >= 5


def test_file_count_stays_as_partitions_grow(spark, tmp_path):
    for n in (100, 5000):
        df = spark.range(n).select((F.col("id") % 5).alias("p"), F.col("id").alias("v"))
        path = str(tmp_path / str(n))
        write_table(df, path, "overwrite", ["p"], max_records_per_file=rows_per_file(df, "p", files=4, least=5))
        assert count_files(spark, path) == 20
        want = Counter()
        for file, size in file_sizes(spark, path).items():
            want[file.rsplit("/", 1)[0]] += size
        assert {r.folder: r.bytes for r in folder_sizes(spark, path).collect()} == want


def test_files_are_counted_without_walking_them_here(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    write_table(spark.range(40).selectExpr("id % 4 AS p", "id AS v"), path, "overwrite", ["p"], max_records_per_file=5)
    assert len(file_sizes(spark, path)) == 8
    monkeypatch.setattr(tables, "file_sizes", None)
    assert count_files(spark, path) == 8
    assert count_files(spark, str(tmp_path / "absent")) == 0


def test_write_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, d string")
    path = str(tmp_path / "t")
    write_table(df, path, "overwrite", ["d"])
    write_table(df, path, "append", ["d"])
    write_table(df, path, "ignore", ["d"])
    got = scan_table(spark, path, df.schema)
    assert got.columns == ["k", "d"] and got.count() == 4
    try:
        write_table(df, path, "error", ["d"])
        raise AssertionError("error mode wrote into an existing table")
    except Exception as e:
        assert "exist" in str(e).lower()
    assert scan_table(spark, path, df.schema).count() == 4


def test_maintenance_report_keeps_rows(spark, small_dir):
    report = catalog.maintenance_compact_job(spark, small_dir).collect()
    assert len(report) == 5
    for r in report:
        assert r.rows_before == r.rows_after
        assert r.files_after <= r.files_before


def test_zorder_lets_filters_on_either_column_skip_files(spark, tmp_path):
    grid = spark.range(0, 100 * 100).select(
        (F.col("id") % 100).alias("x"), (F.col("id") / 100).cast("long").alias("y")
    )
    src = str(tmp_path / "grid")
    write_table(grid.repartition(16), src, "overwrite")
    out = layout.zorder_table(spark, src, str(tmp_path / "z"), ["x", "y"], bits=4, schema=grid.schema, files=16)
    assert sorted(out.collect()) == sorted(grid.collect())
    ranges = layout.file_ranges(out, ["x", "y"]).collect()
    assert len(ranges) == 16
    hit_x = sum(1 for r in ranges if r.min_x < 10)
    hit_y = sum(1 for r in ranges if r.min_y < 10)
    # a tenth of either axis touches only the files of one edge of the grid
    assert hit_x <= 6 and hit_y <= 6
