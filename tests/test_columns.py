import pytest
from pyspark.sql import functions as F

from orbitlake.operators.columns import (
    SpecColumn,
    cast_columns,
    conform_table,
    insert_column,
    keep_columns,
    project_by_position,
    rename_by_pattern,
)
from orbitlake.operators.nested import explode_records, flatten_structs


def test_keep_columns_ignores_unknown_and_keeps_table_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert keep_columns(df, ["z", "nope", "x"]).columns == ["x", "z"]


def test_rename_presets_and_collision(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a__b__c int, d__e int, f int")
    assert rename_by_pattern(df, ["a__b__c", "d__e"], "first").columns == ["a", "d", "f"]
    assert rename_by_pattern(df, ["a__b__c", "d__e"], "last").columns == ["c", "e", "f"]
    clash = spark.createDataFrame([(1, 2)], "v__km string, v__mi string")
    with pytest.raises(ValueError):
        rename_by_pattern(clash, clash.columns, "first")


def test_cast_strict_fails_and_lenient_nulls(spark):
    df = spark.createDataFrame([(" 12 ", "1.5"), ("", "x"), (None, None), ("40000", "2")], "a string, b string")
    lenient = cast_columns(df, ["a", "b"], ["int", "double"], strict=False).collect()
    assert [(r.a, r.b) for r in lenient] == [(12, 1.5), (None, None), (None, None), (40000, 2.0)]
    with pytest.raises(Exception):
        cast_columns(df, ["a", "b"], ["int", "double"], strict=True).collect()
    with pytest.raises(Exception):
        cast_columns(df.where("a = '40000'"), ["a"], ["smallint"], strict=True).collect()


def test_conform_orders_by_position_casts_and_renames(spark):
    df = spark.createDataFrame(
        [("7", " 2 ", "x")], "v__km string, neo_reference_id string, other string"
    )
    spec = [SpecColumn("v.km", "float64", 2), SpecColumn("neo_reference_id", "int32", 1)]
    out = conform_table(df, spec, "first")
    assert out.columns == ["neo_reference_id", "v"]
    assert out.first() == (2, 7.0)
    with pytest.raises(ValueError):
        conform_table(df, [SpecColumn("missing", "int32", 1)], "first")
    clash = spark.createDataFrame([("1", "2")], "v__km string, v__mi string")
    with pytest.raises(ValueError):
        conform_table(clash, [SpecColumn("v.km", "float64", 1), SpecColumn("v.mi", "float64", 2)], "first")


def test_project_and_insert_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c int, a int, b int")
    spec = [SpecColumn("a", "int32", 1), SpecColumn("b", "int32", 2), SpecColumn("zz", "int32", 3)]
    assert project_by_position(df, spec).columns == ["a", "b"]
    out = insert_column(df, 1, "new", F.lit(9))
    assert out.columns == ["c", "new", "a", "b"] and out.first() == (1, 9, 2, 3)


def test_explode_and_flatten(spark):
    df = spark.createDataFrame(
        [(1, [((1, "a"),), ((2, "b"),)]), (2, []), (3, None)],
        "id int, recs array<struct<m:struct<x:int,y:string>>>",
    )
    out = explode_records(df, "recs", ["id"])
    assert out.columns == ["id", "m__x", "m__y"]
    assert sorted(out.collect()) == [(1, 1, "a"), (1, 2, "b")]
    nested = spark.createDataFrame([(1, ((2, 3), 4))], "id int, s struct<a:struct<b:int,c:int>,d:int>")
    assert flatten_structs(nested).columns == ["id", "s__a__b", "s__a__c", "s__d"]
