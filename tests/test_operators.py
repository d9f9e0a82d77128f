"""Operators that the queries use only in part, on small made-up rows."""

import json
import os

from pyspark.sql import functions as F

from lakestar.operators import quality as Q
from lakestar.operators.joins import join_chain, join_null_safe
from lakestar.operators.keys import line_number
from lakestar.operators.loads import conform_schema, reset_namespace
from lakestar.operators.olap import group_share, profile_columns, table_counts
from lakestar.operators.reshape import normalize_1nf, pivot_mean, unpivot
from lakestar.plans.listening.lookups import read_partition
from pyspark.sql import types as T


def test_null_safe_join_matches_missing_keys(spark):
    a = spark.createDataFrame([(1, None, "x"), (2, "b", "y")], "k int, j string, v string")
    b = spark.createDataFrame([(1, None, 10), (2, "c", 20)], "k int, j string, w int")
    rows = join_null_safe(a, b, ["k", "j"]).collect()
    assert [(r.k, r.j, r.v, r.w) for r in rows] == [(1, None, "x", 10)]


def test_join_chain(spark):
    f = spark.createDataFrame([(1, 10)], "a int, b int")
    d1 = spark.createDataFrame([(1, "one")], "a int, an string")
    d2 = spark.createDataFrame([(10, "ten")], "b int, bn string")
    assert join_chain(f, [(d1, "a", "inner"), (d2, "b", "left")]).first().bn == "ten"


def test_line_number_is_zero_based(spark):
    df = spark.createDataFrame([("p", 3), ("p", 1), ("q", 5)], "k string, o int")
    got = sorted((r.k, r.o, r.line) for r in line_number(df, ["k"], ["o"]).collect())
    assert got == [("p", 1, 0), ("p", 3, 1), ("q", 5, 0)]


def test_pivot_mean_and_unpivot_keep_nulls(spark):
    df = spark.createDataFrame([("c", "T", 1.0), ("c", "T", 3.0), ("c", "P", None)],
                               "county string, param string, v double")
    wide = pivot_mean(df, ["county"], "param", {"T": "temp", "P": "press", "W": "wind"}, "v").first()
    assert (wide.temp, wide.press, wide.wind) == (2.0, None, None)
    long = unpivot(spark.createDataFrame([(1, 2, None)], "id int, a int, b int"), ["id"], ["a", "b"])
    assert long.count() == 2


def test_normalize_1nf_skips_empty_arrays(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, [])], "id int, items array<string>")
    assert sorted((r.id, r.position, r.items) for r in normalize_1nf(df, "items").collect()) == \
        [(1, 0, "x"), (1, 1, "y")]


def test_quality_checks_report_and_raise(spark):
    df = spark.createDataFrame([(1, None), (1, "a")], "k int, v string")
    spark.createDataFrame([(5,)], "n int").createOrReplaceTempView("check_input")
    report = Q.combine([Q.check_not_null(df, ["v"]), Q.check_primary_key(df, ["k"], "k_unique"),
                        Q.check_scalar(spark, "five", "SELECT n FROM check_input", 5),
                        Q.check_schema(df, [("k", "int"), ("v", "string")])])
    got = {r.check: (r.observed, r.passed) for r in report.collect()}
    assert got == {"v_not_null": (1, False), "k_unique": (1, False), "five": (5, True), "schema": (0, True)}
    try:
        Q.assert_passed(report)
        raise AssertionError("expected a failure")
    except Q.QualityCheckError as e:
        assert "k_unique" in str(e) and "v_not_null" in str(e)


def test_profile_counts_and_share(spark):
    df = spark.createDataFrame([(1, ""), (2, None)], "a int, b string")
    prof = {r.column_name: (r.data_type, r.position, r.non_null, r.rows) for r in profile_columns(df).collect()}
    assert prof == {"a": ("int", 0, 2, 2), "b": ("string", 1, 1, 2)}
    assert {r.table_name: r.rows for r in table_counts({"t": df}).collect()} == {"t": 2}
    people = spark.createDataFrame([(1, 20), (1, 10), (2, 30), (3, 40)], "region int, age int")
    share = {r.region: (r.n, r.share) for r in group_share(people, "region", F.col("age") >= 18, [1, 2]).collect()}
    assert share == {1: (1, 1 / 3), 2: (1, 1 / 3)}


def test_conform_schema_casts_and_nulls_bad_text(spark):
    df = spark.createDataFrame([("12", "x"), ("", "y")], "userId string, other string")
    out = conform_schema(df, T.StructType([T.StructField("user_id", T.IntegerType()),
                                           T.StructField("missing", T.StringType())]),
                         renames={"userId": "user_id"})
    assert [tuple(r) for r in out.collect()] == [(12, None), (None, None)]


def test_reset_namespace_recreates_empty_tables(spark, tmp_out):
    schema = T.StructType([T.StructField("k", T.IntegerType())])
    reset_namespace(spark, "ns_test", {"t": schema}, tmp_out)
    spark.createDataFrame([(1,)], schema).write.mode("append").insertInto("ns_test.t")
    assert spark.table("ns_test.t").count() == 1
    reset_namespace(spark, "ns_test", {"t": schema}, f"{tmp_out}/again")
    assert spark.table("ns_test.t").count() == 0


def test_read_partition_in_clustering_order(spark):
    t = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 2, "b")], "p int, c int, v string")
    assert [r.v for r in read_partition(t, {"p": 1}, ["c"]).collect()] == ["a", "c"]
