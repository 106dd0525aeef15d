from orbitlake.operators.relational import count_per_group, inner_join


def test_inner_join_nulls_suffixes_and_projection(spark):
    left = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k int, name string, v int")
    right = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (3, 8)], "k int, v int")
    out = inner_join(left, right, "k")
    assert out.columns == ["k", "name", "v_x", "v_y"]
    assert sorted(out.collect()) == [(1, "a", 10, 5), (1, "a", 10, 6)]
    safe = inner_join(left, right, "k", null_safe=True, select=["name", "v_y"])
    assert sorted(safe.collect(), key=str) == sorted([("a", 5), ("a", 6), ("n", 7)], key=str)


def test_count_per_group_counts_non_null_values_and_keeps_null_groups(spark):
    df = spark.createDataFrame(
        [("d1", 1), ("d1", None), ("d1", 1), ("d2", 2), (None, 3), (None, None)], "d string, id int"
    )
    out = count_per_group(df, "d", "id", "n")
    assert out.columns == ["d", "id", "n"]
    got = sorted(out.collect(), key=str)
    want = sorted([("d1", 1, 2), ("d1", None, 2), ("d1", 1, 2), ("d2", 2, 1), (None, 3, 1), (None, None, 1)], key=str)
    assert got == want
