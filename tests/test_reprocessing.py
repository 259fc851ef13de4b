"""Replays of dead letters, merged records, nested documents and files that keep every value."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import payloads as X
from sluice.plans import diagnostics, enrichment, identity, reprocessing
from sluice.sources.files import read_files, write_files
from sluice.sources.schemas import declared_schema
from sluice.sources.tables import read_table
from sluice.sources.versions import committed
from tests.helpers import rows_of


def payments(spark, rows):
    # payments made up for the test
    return (spark.createDataFrame(rows, "transaction_id string, amount string")
            .selectExpr("transaction_id", "'1' AS order_ref", "amount", "'soon' AS transaction_date", "'x' AS quantity", "'yes' AS is_refund", "'30' AS customer_age"))


def test_a_replay_moves_each_payment_once(spark, tmp_path):
    base = str(tmp_path)
    rows = [("1", "5"), ("tX-2", " $1,000.00 "), ("tX-2", " $1,000.00 "), (" TX-TX-3", "1"), ("TX- 4", "1"), (None, "1"), ("5", "abc"), ("", None)]
    reprocessing.load_payments(payments(spark, rows), base)
    dead = rows_of(reprocessing.read_payments(spark, base, "rejected"))
    found = reprocessing.replay_rejected(spark, base)
    assert sorted((r["raw_transaction_id"] or "", r["outcome"], r["transaction_id"], r["quantity"]) for r in found.collect()) == [
        ("", "rejected", None, None), ("", "rejected", None, None), (" TX-TX-3", "rejected", None, None), ("5", "rejected", None, None),
        ("TX- 4", "rejected", None, None), ("tX-2", "recovered", 2, 0), ("tX-2", "recovered", 2, 0)]
    typed = lambda: sorted((r["transaction_id"], float(r["amount"])) for r in reprocessing.read_payments(spark, base, "typed").collect())
    assert typed() == [(1, 5.0), (2, 1000.0), (2, 1000.0)]
    left = rows_of(reprocessing.read_payments(spark, base, "rejected"))
    assert len(left) == 5 and set(left) < set(dead)
    version = committed(spark, base)[0]
    assert {r["outcome"] for r in reprocessing.replay_rejected(spark, base).collect()} == {"rejected"}
    assert committed(spark, base)[0] == version and typed() == [(1, 5.0), (2, 1000.0), (2, 1000.0)]
    assert rows_of(reprocessing.read_payments(spark, base, "rejected")) == left


def test_a_replay_that_recovers_all_or_finds_none(spark, tmp_path):
    for name, rows, counts in (("all", [("TX-1", "1")], (1, 0)), ("none", [("1", "1")], (1, 0)), ("empty", [], (0, 0))):
        base = str(tmp_path / name)
        reprocessing.load_payments(payments(spark, rows), base)
        reprocessing.replay_rejected(spark, base)
        assert tuple(reprocessing.read_payments(spark, base, t).count() for t in ("typed", "rejected")) == counts


TEXTS = [None, "", " ", "\t pad  ", "a,b", 'say "hi"', '"', '""', "\\", "\\N", "\\\\N", "\\n", "a\nb", "a\r\nb", "\r", "a\0b", "\0", "NULL", "null",
         "\\\n", "\\\\\n\\", "'", "漢字 😀", "﻿", " \u0085", "#", "{}", "\x01\x7f", "a;b", "\\r\\0"]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_files_keep_every_value(spark, tmp_path, fmt):
    times = [None, dt.datetime(2024, 1, 2, 3, 4, 5, 678901), dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    rows = [(i, a, TEXTS[-i - 1], times[i % 4]) for i, a in enumerate(TEXTS)] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "contact_id long, first_name string, email string, subscribed_at timestamp_ntz")
    write_files(df.repartition(3), f"{tmp_path}/x", fmt)
    got = read_files(spark, [(f"{tmp_path}/x", fmt)], df.schema)
    assert rows_of(got.drop("format", "file")) == rows_of(df)
    assert got.filter(~F.col("file").endswith(f".{fmt}") & ~F.col("file").endswith(".parquet") | (F.col("format") != fmt)).count() == 0


def test_contacts_of_all_formats(spark, odd, tmp_path):
    contacts = read_table(spark, odd, "contacts")
    inputs = [(f"{tmp_path}/{fmt}", fmt) for fmt in ("csv", "json", "parquet")]
    for i, (path, fmt) in enumerate(inputs):
        write_files(contacts.filter(F.pmod("contact_id", F.lit(3)) == i), path, fmt)
    got = read_files(spark, inputs, declared_schema("contacts"))
    assert rows_of(got.select(*contacts.columns)) == rows_of(contacts)


def test_profiles_take_each_field_from_its_latest_row(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # people made up for the test
    rows = [(1, 10, "Ann", "Li", "a@x.org", None, day(1)), (2, 11, "Anna", " ", " A@X.org ", "555", day(3)), (3, 11, None, "Lee", "b@x.org", "", day(2)),
            (4, 12, "Ann-", None, "B@x.org", "\t", None), (4, 12, "Ann-", None, "B@x.org", "\t", None), (5, 20, None, "", None, None, None)]
    df = spark.createDataFrame(rows, declared_schema("customer_records"))
    found = [tuple(r) for r in identity.merged_profiles(df).orderBy("person_id").collect()]
    assert found == [(10, [10, 11, 12], "Anna", "Lee", " A@X.org ", "555", day(1), 4), (20, [20], None, None, None, None, None, 1)]


def test_profiles_cover_every_customer(spark, odd):
    signups = read_table(spark, odd, "customer_records")
    found = identity.merge_customer_profiles(spark, odd).select("n_rows", F.explode("customer_ids").alias("customer_id"))
    assert rows_of(found.select("customer_id")) == rows_of(signups.select("customer_id").distinct())


def test_months_without_rows_are_bridged(spark):
    day = lambda m, d=1: dt.date(2024, m, d)
    rows = [("bad", day(1)), ("ok", day(1, 31)), ("ok", day(2)), ("bad", day(9)), ("bad", None), ("ok", day(12))]
    found = diagnostics.reject_rates(spark.createDataFrame(rows, "route string, at date"), "ok", "at").orderBy("month").collect()
    assert [tuple(r) for r in found] == [(None, 1, 1, 1.0, None), (day(1), 2, 1, 0.5, None), (day(2), 1, 0, 0.0, 0.5), (day(9), 1, 1, 1.0, 0.0),
                                         (day(12), 1, 0, 0.0, 1.0)]


def test_every_wide_row_is_in_one_document(spark, odd):
    wide = read_table(spark, odd, "wide_orders")
    documents = enrichment.build_order_documents(spark, odd)
    assert rows_of(documents.select(F.explode("lines.id"))) == rows_of(wide.select("id"))


@pytest.mark.parametrize("text, found", [
    ("😀 mail a.b+c@x-y.co.uk2, é@x.org", [("email", 8, "a.b+c@x-y.co.uk")]),
    ("a@b.com1x@c.org", [("email", 1, "a@b.com"), ("email", 8, "1x@c.org")]),
    ("(HTTPS://x.org/a?b=1&c@d.eu). http://... ", [("email", 22, "c@d.eu"), ("url", 2, "HTTPS://x.org/a?b=1&c@d.eu")]),
    ("<a href=\"http://10.0.0.1/http://b\">", [("ipv4", 17, "10.0.0.1"), ("url", 10, "http://10.0.0.1/http://b")]),
    ("10.0.0.300 3.1.0.7.12 1.2.3.4. x1.2.3.4 0001.2.3.4", [("ipv4", 23, "1.2.3.4"), ("ipv4", 33, "1.2.3.4")]),
    ("", []), (None, []),
])
def test_match_positions(spark, text, found):
    df = spark.createDataFrame([(1, text)], "i long, t string")
    assert sorted(tuple(r)[1:] for r in X.match_positions(df, "i", "t").collect()) == found


def test_addresses_equal_the_plain_pattern():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1.@-é ") for _ in range(rng.randint(0, 25)))
        assert list(X.find_emails(text)) == [m.span() for m in re.finditer(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", text)]


def test_very_deep_json():
    deep = 100_000
    assert X.json_leaves("[" * deep + "7" + "]" * deep) == [("[0]" * deep, "number", "7")]
    (path, kind, value), = X.json_leaves('{"a" : ' * deep + "[ ]" + "}" * deep)
    assert (len(path), kind, value) == (2 * deep - 1, "array", "[]")
    for wrong in ("[" * deep, "[" * deep + "]" * (deep - 1), "[" * deep + "1," + "]" * deep, "[" * deep + "]" * (deep + 1)):
        assert X.json_leaves(wrong) == [(None, "invalid", None)]


def test_nested_reader_equals_the_plain_one():
    rng = random.Random(2)
    for _ in range(50_000):
        text = "".join(rng.choice(['{', '}', '[', ']', ',', ':', '"a"', '"b"', "1", "-0.5e3", "null", " ", "tru", '""']) for _ in range(rng.randint(1, 9)))
        try:
            plain = json.loads(text, **X.JSON_NUMBERS)
        except ValueError:
            with pytest.raises(ValueError):
                X.nested_json(text)
        else:
            assert X.nested_json(text) == plain


def test_quoted_fields_hold_any_character(spark):
    df = spark.createDataFrame([('"a ,b",￾1￿,"￿"',)], "t string")
    assert df.select(X.csv_fields(F.col("t"))).first()[0] == ["a ,b", "￾1￿", "￿"]
