"""Key operators checked against brute-force Python versions on small built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sluice.operators.keys import connected_components, dense_sequence, keep_first, later_occurrence_flags, nulls_last


def test_dense_sequence_is_one_to_n_in_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, rnd.randint(0, 20)])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t int").repartition(5)
    got = {r.id: r.seq for r in dense_sequence(df, ["t", "id"], partitions=6).collect()}
    expected = sorted(rows, key=lambda x: (x[1] is not None, x[1] if x[1] is not None else 0, x[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_keep_first_with_hot_key_and_copies(spark):
    # One key holds most rows, with exact copies and NULL order values.
    rows = [(1, None, 5), (1, 3, 9), (1, 3, 2), (1, 3, 2), (2, None, 1), (2, None, 0)] + [(1, 10 + i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, t int, r int").repartition(4)
    got = sorted(tuple(r) for r in keep_first(df, ["k"], nulls_last(F.col("t")) + [F.col("r")]).collect())
    assert got == [(1, 3, 2), (2, None, 0)]


def test_later_occurrence_flags_brute_force(spark):
    rnd = random.Random(3)
    base = [(i, rnd.randint(1, 8), rnd.choice([None, "a", "b", "c", "d"]), rnd.choice([None, 1, 2, 3])) for i in range(60)]
    rows = base + [base[5], base[5], base[17]]
    df = spark.createDataFrame(rows, "row_id long, cid int, email string, ts int").repartition(3)
    out = later_occurrence_flags(df, {"dup_id": "cid", "dup_email": "email"}, nulls_last(F.col("ts")) + [F.col("row_id")])
    got = sorted((r.row_id, r.dup_id, r.dup_email) for r in out.collect())
    ordered = sorted(rows, key=lambda x: (x[3] is None, x[3] or 0, x[0]))
    seen_id, seen_email, expected = set(), set(), []
    for r in ordered:
        expected.append((r[0], r[1] in seen_id, r[2] is not None and r[2] in seen_email))
        seen_id.add(r[1])
        if r[2] is not None:
            seen_email.add(r[2])
    assert got == sorted(expected)


def test_connected_components_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 40), rnd.choice([None, *[f"e{j}" for j in range(25)]])) for _ in range(80)]
    df = spark.createDataFrame(rows, "node long, link string")
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    parent = {n: n for n, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in rows:
        if link is not None:
            by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    assert got == expected


def test_expand_copies_chunks_hot_rows(spark):
    from sluice.operators.keys import expand_copies

    df = spark.createDataFrame([("a", 3), ("b", 25), ("c", 1)], "k string, n long")
    out = expand_copies(df, "n", "i", chunk=10).groupBy("k").agg(F.count("*").alias("c"), F.min("i").alias("lo"),
                                                                  F.max("i").alias("hi"), F.count_distinct("i").alias("d"))
    got = {r.k: (r.c, r.lo, r.hi, r.d) for r in out.collect()}
    assert got == {"a": (3, 1, 3, 3), "b": (25, 1, 25, 25), "c": (1, 1, 1, 1)}
