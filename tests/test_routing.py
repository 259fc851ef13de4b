"""Routing and row-building operators on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.routing import branch, drop_rows, map_columns, route, switch


def test_mapping_reads_input_mutation_sees_earlier(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    mapped = map_columns(df, {"a": F.col("b"), "b": F.col("a")}).first()
    assert (mapped.a, mapped.b) == (2, 1)
    mutated = map_columns(df, {"a": F.col("b"), "b": F.col("a")}, sequential=True).first()
    assert (mutated.a, mutated.b) == (2, 2)


def test_branch_and_switch(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id int, s string")
    b = {r.id: r.sub for r in branch(df, "sub", {"twice": F.col("id") * 2}, F.col("s").isNotNull()).collect()}
    assert b[1].twice == 2 and b[2] is None
    out = switch(df, [(F.col("id") == 1, {"s": F.lit("one")}), (F.col("id") <= 2, {"s": F.lit("small")})])
    assert {r.id: r.s for r in out.collect()} == {1: "one", 2: "small", 3: "y"}


def test_route_first_match_continue_default_strict(spark):
    df = spark.createDataFrame([(1,), (5,), (50,)], "v int")
    cases = [("tiny", F.col("v") < 2, True), ("small", F.col("v") < 10, False), ("also", F.col("v") < 20, False)]
    got = sorted((r.v, r.route) for r in route(df, cases, default="big").collect())
    assert got == [(1, "small"), (1, "tiny"), (5, "small"), (50, "big")]
    assert route(df, cases).count() == 3
    with pytest.raises(Exception):
        route(df, cases, strict=True).collect()


def test_drop_rows_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert sorted(r.v or 0 for r in drop_rows(df, F.col("v") > 2).collect()) == [0, 1]
