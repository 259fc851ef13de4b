"""Column-level building blocks: draws, dates, text, emails, rules."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sluice.functions.dates import ALL_DATE_FORMATS, STANDARD_DATE_FORMATS, first_date, matching_formats
from sluice.functions.draws import draw
from sluice.functions.text import collapse_breaks, title_case, trim_unicode
from sluice.operators import clean as C


def python_draw(seed, salt, key):
    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:15], 16) / 16**15


def test_draw_matches_md5_rule_and_ignores_partitioning(spark):
    df = spark.range(0, 500).repartition(7)
    got = {r.id: r.u for r in df.select("id", draw(42, "dup", F.col("id")).alias("u")).collect()}
    assert all(abs(got[k] - python_draw(42, "dup", k)) < 1e-12 for k in range(500))
    again = {r.id: r.u for r in spark.range(0, 500).coalesce(1).select("id", draw(42, "dup", F.col("id")).alias("u")).collect()}
    assert got == again


def test_standard_date_formats(spark):
    rows = [("03/04/2024",), ("03-04-2024",), ("20240304",), ("March 04, 2024",), ("3/4/2024",),
            ("2024-02-30",), ("soon",), (None,), ("2024-03-04\n",), ("020240-03-04",)]
    out = spark.createDataFrame(rows, "s string").select("s", first_date(F.col("s"), STANDARD_DATE_FORMATS).alias("d"))
    got = {r.s: r.d for r in out.collect()}
    assert got["03/04/2024"] == dt.date(2024, 3, 4)
    assert got["03-04-2024"] == dt.date(2024, 4, 3)
    assert got["20240304"] == dt.date(2024, 3, 4)
    assert got["March 04, 2024"] == dt.date(2024, 3, 4)
    for bad in ["3/4/2024", "2024-02-30", "soon", None, "2024-03-04\n", "020240-03-04"]:
        assert got[bad] is None


def test_matching_formats_lists_every_reading(spark):
    out = spark.createDataFrame([("03/04/2024",), ("13/04/2024",), ("TBD",)], "s string").select(
        "s", matching_formats(F.col("s"), ALL_DATE_FORMATS).alias("f")).collect()
    got = {r.s: r.f for r in out}
    assert got["03/04/2024"] == ["MM/dd/yyyy", "dd/MM/yyyy"]
    assert got["13/04/2024"] == ["dd/MM/yyyy"]
    assert got["TBD"] == []


def test_parse_amount_booleans_and_ints(spark):
    rows = [("$1,234.50",), ("12.3456",), ("17",), ("-3.005",), ("abc",), ("",), (None,), ("1.2.3",), ("$0",)]
    out = spark.createDataFrame(rows, "a string").select("a", C.parse_amount(F.col("a")).alias("v")).collect()
    got = {r.a: r.v for r in out}
    assert str(got["$1,234.50"]) == "1234.50" and str(got["12.3456"]) == "12.35" and str(got["17"]) == "17.00"
    assert str(got["-3.005"]) == "-3.01" and str(got["$0"]) == "0.00"
    assert got["abc"] is None and got[""] is None and got[None] is None and got["1.2.3"] is None
    b = spark.createDataFrame([("YES",), ("1",), ("y",), ("no",), (None,), ("True",)], "b string").select(
        "b", C.parse_boolean(F.col("b")).alias("v")).collect()
    assert {r.b: r.v for r in b} == {"YES": True, "1": True, "y": False, "no": False, None: False, "True": True}
    i = spark.createDataFrame([("1.5",), ("two",), ("-4",), ("99999999999",)], "q string").select(
        "q", C.int_or_zero(F.col("q")).alias("v")).collect()
    assert {r.q: r.v for r in i} == {"1.5": 0, "two": 0, "-4": -4, "99999999999": 0}


def test_whitespace_trim_and_collapse(spark):
    # Made-up padded values, including a no-break space.
    rows = [(" \ta\t\nb  c \n",), (" x ",), ("a\r\n\tb",), (None,), ("",)]
    out = spark.createDataFrame(rows, "s string").select("s", collapse_breaks(trim_unicode(F.col("s"))).alias("t"))
    got = {r.s: r.t for r in out.collect()}
    assert got[" \ta\t\nb  c \n"] == "a b  c"
    assert got[" x "] == "x"
    assert got["a\r\n\tb"] == "a b"
    assert got[None] is None and got[""] == ""


def test_title_case_rules(spark):
    rows = [("jOHN",), ("acme AND sons",), ("o'brien smith-jones",), ("\tjohn doe",), ("ქეთევან ბერიძე",),
            ("a  b",), ("",), (None,)]
    out = spark.createDataFrame(rows, "s string").select("s", title_case(F.col("s")).alias("t")).collect()
    got = {r.s: r.t for r in out}
    assert got == {"jOHN": "John", "acme AND sons": "Acme And Sons", "o'brien smith-jones": "O'brien Smith-jones",
                   "\tjohn doe": "\tjohn Doe", "ქეთევან ბერიძე": "Ქეთევან Ბერიძე", "a  b": "A  B", "": "", None: None}


def test_email_rejection_order(spark):
    # Made-up addresses covering each malformation.
    cases = {None: C.REASON_EMPTY, "": C.REASON_EMPTY, "N/A": C.REASON_PLACEHOLDER, "none": C.REASON_PLACEHOLDER,
             "-": C.REASON_PLACEHOLDER, "u": C.REASON_FORMAT, "u@": C.REASON_FORMAT, "@x.io": C.REASON_FORMAT,
             "u@@x.io": C.REASON_FORMAT, "u @x.io": C.REASON_FORMAT, "u@x": C.REASON_FORMAT,
             "u@x.io.": C.REASON_FORMAT, "555-0100": C.REASON_FORMAT, "u@x.io\n": C.REASON_FORMAT,
             " u@x.io ": C.REASON_FORMAT, ".u@x.io": None, "u@.x.io": None, "A.B@X.IO": None}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r.e: r.r for r in df.select("e", C.email_rejection(F.col("e")).alias("r")).collect()}
    assert got == cases


def test_sale_rules_and_severity(spark):
    rows = [(1, 0.0, 0, 100.0, "2025-07-01", 120, 5.0), (2, -1.0, -1, 101.0, "2025-07-02", 0, 6.0),
            (3, -1.0, 5, 5.0, "2024-01-01", 30, 3.0), (4, -1.0, -2, 150.0, "2024-01-01", 30, 3.0),
            (5, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id int, unit_price double, quantity int, discount_percent double, sale_date string, "
                                     "customer_age int, rating double").withColumn("sale_date", F.to_date("sale_date"))
    errs = C.violated(C.sale_rules("2025-07-01"))
    out = {r.id: (r.e, r.s) for r in df.select("id", errs.alias("e"), C.severity(errs).alias("s")).collect()}
    assert out[1] == ([], "none")
    assert out[2] == (["negative_price", "negative_quantity", "discount_over_100", "future_date", "invalid_age",
                       "invalid_rating"], "high")
    assert out[3] == (["negative_price"], "low")
    assert out[4] == (["negative_price", "negative_quantity", "discount_over_100"], "medium")
    assert out[5] == ([], "none")


def test_split_items_and_ids(spark):
    df = spark.createDataFrame([(1, "a, b,,c", "3,x,0,3,-1"), (2, "", " 7"), (3, None, None)],
                               "id int, tags string, rel string")
    out = {r.id: (r.t, r.i) for r in df.select(
        "id", C.split_items(F.col("tags")).alias("t"), C.item_ids(C.split_items(F.col("rel"))).alias("i")).collect()}
    assert out[1] == (["a", "b", "", "c"], [3, 0, 0, 3, -1])
    assert out[2] == ([], [7])
    assert out[3] == ([], [])


def test_fix_encoding(spark):
    # Made-up damaged text: NUL, bell, null tokens, other scripts and emoji.
    rows = [("a\u0000b\u0007c",), ("NULL",), ("null",), ("Null",), ("日本語 😀 �",), ("tab\tstays",)]
    out = spark.createDataFrame(rows, "s string").select("s", C.fix_encoding(F.col("s")).alias("t")).collect()
    got = {r.s: r.t for r in out}
    assert got["a\u0000b\u0007c"] == "abc" and got["NULL"] is None and got["null"] is None
    assert got["Null"] == "Null" and got["日本語 😀 �"] == "日本語 😀 �" and got["tab\tstays"] == "tab\tstays"
