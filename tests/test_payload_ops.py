"""Payload operators on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators.clean import normalize_case, normalize_whitespace
from sluice.operators.payloads import extract_patterns, normalize_timestamps, unarchive
from sluice.plans.payloads import validated_json


def test_unarchive_formats_and_bad_payloads(spark):
    df = spark.createDataFrame([(1, '[1, {"a": 2}, "x"]'), (2, "not json"), (3, None)], "id int, p string")
    rows = sorted((r.id, r.position, r.item, r._error) for r in unarchive(df, "p", "json_array").collect())
    assert rows[:3] == [(1, 0, "1", None), (1, 1, '{"a":2}', None), (1, 2, "x", None)]
    assert rows[3] == (2, None, None, "not json_array") and rows[4] == (3, None, None, None)
    m = unarchive(spark.createDataFrame([(1, '{"k": 1, "j": "v"}')], "id int, p string"), "p", "json_map")
    assert sorted((r.key, r.item) for r in m.collect()) == [("j", "v"), ("k", "1")]
    lines = unarchive(spark.createDataFrame([(1, "a\nb\n")], "id int, p string"), "p", "lines")
    assert [r.item for r in lines.orderBy("position").collect()] == ["a", "b", ""]


def test_extract_patterns(spark):
    # Made-up text with addresses of two kinds.
    df = spark.createDataFrame([(1, "mail a@x.io or b@y.org from 10.0.0.1")], "id int, t string")
    out = extract_patterns(df, "t", {"email": r"[a-z]+@[a-z]+\.[a-z]+", "ipv4": r"[0-9]+(?:\.[0-9]+){3}"})
    assert sorted((r.pattern, r.match_index, r.match) for r in out.collect()) == [
        ("email", 1, "a@x.io"), ("email", 2, "b@y.org"), ("ipv4", 1, "10.0.0.1")]


def test_normalize_timestamps(spark):
    df = spark.createDataFrame([("1704067200",), ("1704067200123",), ("2024-01-01T01:00:30+01:00",),
                                ("2024-01-01T00:00:59Z",), ("junk",)], "s string")
    got = [r.t for r in df.select(normalize_timestamps(F.col("s"), "minute").alias("t")).collect()]
    midnight = dt.datetime(2024, 1, 1)
    assert got[:4] == [midnight] * 4 and got[4] is None


def test_audit_options(spark):
    df = spark.createDataFrame([("jOHN", " a\t")], "n string, w string")
    c = normalize_case(df, title=("n",), audit=True).first()
    assert c.n == "John" and c.n_changed is True
    w = normalize_whitespace(df, ["w"], audit=True).first()
    assert w.w == "a" and w.bytes_trimmed == 2


def test_protect_columns_policies(spark):
    from sluice.operators.privacy import decrypt_column, protect_columns

    # A made-up contact; the key is a test value.
    key = "0123456789abcdef"
    df = spark.createDataFrame([(1, "Ann", " A@X.io ", "smith", "2024-03-15")], "id int, first string, email string, last string, d string")
    out = protect_columns(df, {"first": ("drop", None), "email": ("encrypt", key), "last": ("initial", None),
                               "d": ("month", None)})
    r = out.first()
    assert out.columns == ["id", "email", "last", "d"] and r.last == "S" and str(r.d) == "2024-03-01"
    assert out.select(decrypt_column(F.col("email"), key).alias("e")).first().e == " A@X.io "


def test_validated_json_rejects_what_breaks_the_common_schema(spark):
    usual = [(i, f'{{"k": {i}, "tag": "a"}}') for i in range(40)]
    # made-up documents that each break one rule, then some that break none
    odd = [(100, '{"k": "7", "tag": "a"}'), (101, '{"tag": "a"}'), (102, '{"k": -1, "tag": "a"}'), (103, "{"),
           (104, None), (105, '{"k": null, "tag": "a"}'), (106, '{"k": 1, "tag": "a", "more": [1]}'), (None, '{"k": 1, "tag": "a"}')]
    rows = spark.createDataFrame([*usual, *odd, odd[0]], "id int, doc string")
    found = validated_json(rows, "id", "doc", {"k": (0, None)}).collect()
    assert len(found) == len(usual) + len(odd) + 1
    assert {(r["id"], *r["errors"]) for r in found if r["route"] == "rejected"} == {
        (100, "type:k"), (101, "missing:k"), (102, "bound:k"), (103, "invalid_json")}


def test_validated_json_takes_any_number_of_paths(spark):
    # made-up list with more elements than any table has columns
    rows = spark.createDataFrame([(1, str(list(range(12_000)))), (2, "[1]"), (3, "[1]")], "id int, doc string")
    assert {r["id"]: r["route"] for r in validated_json(rows, "id", "doc").collect()} == {1: "valid", 2: "valid", 3: "valid"}
