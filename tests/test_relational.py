"""Null-aware NOT IN, NOT EXISTS, ranked picks and ties at the minimum."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ward_analytics.operators.relational import (
    anti,
    first_rows,
    most_frequent,
    not_in,
    rows_at_minimum,
    sort_rows,
)


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k int")


def _bag(df):
    return sorted((r[0] for r in df.collect()), key=lambda v: (v is None, v))


def test_not_exists_ignores_right_nulls(spark):
    left, right = _keys(spark, [1, 2, None]), _keys(spark, [1, None]).withColumnRenamed("k", "r")
    assert _bag(anti(left, right, F.col("k") == F.col("r"))) == [2, None]


@pytest.mark.parametrize("right,expected", [
    ([1, None], []),
    ([1], [2]),
    ([], [1, 2, None]),
])
def test_not_in_null_semantics(spark, right, expected):
    left = _keys(spark, [1, 2, None])
    r = _keys(spark, right).withColumnRenamed("k", "r")
    assert _bag(not_in(left, "k", r, "r")) == expected


def _sql_not_in(left, right):
    if not right:
        return list(left)
    out = []
    for x in left:
        if x is None or None in right or x in right:
            continue
        out.append(x)
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=8),
       st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=6))
def test_not_in_equals_sql(spark, left, right):
    got = not_in(_keys(spark, left), "k", _keys(spark, right).withColumnRenamed("k", "r"), "r")
    assert _bag(got) == sorted(_sql_not_in(left, right), key=lambda v: (v is None, v))


def test_not_in_does_not_multiply_or_cross(spark):
    left, right = _keys(spark, [1, 1, 2]), _keys(spark, [3, 3]).withColumnRenamed("k", "r")
    out = not_in(left, "k", right, "r")
    assert _bag(out) == [1, 1, 2]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_most_frequent_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert most_frequent(df, "k").select("k").first()[0] == "a"
    only_null_wins = spark.createDataFrame([(None,), (None,), ("z",)], "k string")
    assert most_frequent(only_null_wins, "k").select("k").first()[0] is None
    counted = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert most_frequent(counted, "k", counted="v").select("k").first()[0] == "b"


def test_rows_at_minimum_keeps_ties(spark):
    df = spark.createDataFrame([("x", 2), ("y", 1), ("z", 1), ("w", None)], "n string, d int")
    assert sorted(r.n for r in rows_at_minimum(df, "d").collect()) == ["y", "z"]
    all_null = spark.createDataFrame([("w", None)], "n string, d int")
    assert rows_at_minimum(all_null, "d").count() == 0


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",)], "k string")
    assert [r.k for r in sort_rows(df, "k").collect()] == ["a", "b", None]
    assert [r.k for r in first_rows(df, [F.col("k").asc_nulls_last()], 2).collect()] == ["a", "b"]


def test_join_time_bound(spark):
    from ward_analytics.operators.relational import join_time_bound
    left = spark.createDataFrame([(1, 0), (1, 5), (2, 3)], "k int, t int")
    right = spark.createDataFrame([(1, 3), (2, 10)], "rk int, rt int")
    gap = F.col("rt") - F.col("t")
    keys = F.col("k") == F.col("rk")
    assert join_time_bound(left, right, keys, gap, 3).count() == 2            # gaps 3 and -2
    assert join_time_bound(left, right, keys, gap, 3, lower=0).count() == 1
    assert join_time_bound(left, right, keys, gap, 3, strict_upper=True).count() == 1
