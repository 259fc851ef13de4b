"""Jobs over the small tables: routing invariants, laws and round trips."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F
from sluice.plans import cleaning, contracts, delivery, identity, injection, payloads, repairs, zones
from sluice.sources.tables import read_table


def test_payments_one_row_each_and_reject_only_id_or_amount(spark, odd):
    raw = read_table(spark, odd, "payment_strings")
    out = cleaning.type_payments(raw)
    assert out.count() == raw.count()
    rej = out.filter("route = 'rejected'")
    assert rej.filter("transaction_id IS NOT NULL OR original_data IS NULL OR rejected_at IS NULL").count() == 0
    for r in rej.limit(50).collect():
        src = json.loads(r.original_data)
        assert set(src) == set(raw.columns)
    typed = out.filter("route = 'typed'")
    assert typed.filter("amount IS NULL OR transaction_date IS NULL OR quantity IS NULL").count() == 0


def test_dedupe_customers_keys_unique_and_rows_from_input(spark, odd):
    raw = read_table(spark, odd, "customer_records")
    out = cleaning.first_signups(raw)
    assert out.groupBy("customer_id", F.lower("email")).count().filter("count > 1").count() == 0
    assert out.exceptAll(raw).count() == 0
    assert out.select("customer_id", F.lower("email")).distinct().count() == \
        raw.select("customer_id", F.lower("email")).distinct().count()


def test_normalizers_are_idempotent(spark, odd):
    contacts = read_table(spark, odd, "contacts")
    once = cleaning.normalized_contacts(contacts)
    assert cleaning.normalized_contacts(once).exceptAll(once).count() == 0
    stock = read_table(spark, odd, "stock_list")
    t1 = cleaning.trimmed_stock(stock)
    assert cleaning.trimmed_stock(t1).exceptAll(t1).count() == 0
    bad = t1.filter(" OR ".join(f"{c} RLIKE '[\\t\\r\\n]' OR {c} RLIKE '(?U)^\\\\s|\\\\s$'" for c in cleaning.STOCK_TEXT_COLUMNS))
    assert bad.count() == 0


def test_article_links_distinct_and_positive(spark, odd):
    out = cleaning.article_tables(read_table(spark, odd, "article_feed"))
    rel = out.filter("kind = 'relation'")
    assert rel.filter("related_article_id <= 0").count() == 0
    links = out.filter("kind <> 'article'")
    assert links.count() == links.distinct().count()


def test_run_all_reconciles(spark, small):
    rows = zones.run_all_cleaning(spark, small).collect()
    assert len(rows) == 8
    assert all(r.unaccounted == 0 for r in rows)


def test_diff_replays_both_ways(spark, odd):
    raw = read_table(spark, odd, "contacts").select("contact_id", *payloads.DIFF_COLUMNS).dropDuplicates(["contact_id"])
    norm = cleaning.normalized_contacts(raw)
    changes = payloads.contact_changes(raw)
    assert payloads.apply_changes(raw, changes, "contact_id", "after").exceptAll(norm).count() == 0
    assert payloads.apply_changes(norm, changes, "contact_id", "before").exceptAll(raw).count() == 0


def test_uniqueness_first_row_passes(spark, small):
    out = contracts.check_customer_uniqueness(spark, small)
    raw = read_table(spark, small, "customer_records")
    assert out.count() == raw.count()
    assert out.filter("passed").groupBy("customer_id").count().filter("count > 1").count() == 0


def test_references_null_keys_pass(spark, odd):
    out = contracts.check_order_references(spark, odd)
    nulls = read_table(spark, odd, "order_feed").filter("customer_id IS NULL AND product_id IS NULL").select("order_id")
    assert out.join(nulls, "order_id").filter("NOT passed").count() == 0


def test_event_date_resolution_examples(spark):
    rows = [(1, "03/04/2024", None, None), (2, "03/04/2024", "2024-04-10", None), (3, "13/04/2024", None, None),
            (4, "TBD", "2024-05-01", None)]
    df = spark.createDataFrame(rows, "event_id long, start_date string, end_date string, registration_deadline string")
    got = {r.event_id: r for r in repairs.resolved_event_dates(df).collect()}
    assert got[1].start_date is None and got[1].ambiguous == ["start_date"]
    assert str(got[2].start_date) == "2024-04-03" and got[2].ambiguous == []
    assert str(got[3].start_date) == "2024-04-13"
    assert got[4].start_date is None and got[4].unparsed == ["start_date"] and str(got[4].end_date) == "2024-05-01"


def test_injection_rates_and_laws(spark, medium):
    dup = injection.inject_exact_duplicates(spark, medium)
    n = read_table(spark, medium, "orders").count()
    assert abs((dup.count() - n) / n - 0.1) < 0.02
    ws = injection.inject_whitespace(spark, medium)
    part = read_table(spark, medium, "part")
    for c in ["p_name", "p_brand", "p_type"]:
        back = ws.select("p_partkey", F.regexp_replace(c, r"(?U)^\s+|\s+\z", "").alias(c))
        assert back.exceptAll(part.select("p_partkey", c)).count() == 0
    cased = injection.inject_casing(spark, medium)
    cust = read_table(spark, medium, "customer")
    assert cased.select("c_custkey", F.lower("c_name")).exceptAll(cust.select("c_custkey", F.lower("c_name"))).count() == 0
    padded = injection.inject_padded_keys(spark, medium)
    assert padded.join(read_table(spark, medium, "orders"), "o_orderkey").filter(
        "CAST(custkey_str AS BIGINT) <> o_custkey").count() == 0


def test_round_trips_recover_everything(spark, small):
    for r in injection.roundtrip_string_types(spark, small).collect():
        assert r.rows == r.recovered
    for r in injection.roundtrip_wide_orders(spark, small).collect():
        assert r.entities == r.matching


def test_sequence_and_round_robin(spark, small):
    seq = identity.add_audit_sequence(spark, small)
    n = seq.count()
    assert seq.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first() == (1, n, n)
    buckets = identity.split_audit_round_robin(spark, small).groupBy("bucket").count().collect()
    sizes = [r["count"] for r in buckets]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == n


def test_log_files_round_trip(spark, small):
    raw = read_table(spark, small, "log_lines")
    back = delivery.read_log_files(spark, small)
    expected = raw.filter(~F.col("value").rlike(r"(?U)^\s*\z")).filter(
        F.col("source").endswith(".xml") | ~F.col("value").contains("\n")).select("source", "value")
    assert expected.exceptAll(back).count() == 0
    assert back.exceptAll(expected).count() == 0


def test_pseudonymized_hash(spark):
    # A made-up contact with a padded, mixed-case address.
    df = spark.createDataFrame([(1, " A@X.io ", "  smith", " us ", "2024-03-15 10:00:00"), (2, " ", None, None, None)],
                               "contact_id long, email string, last_name string, country string, subscribed_at string")
    df = df.withColumn("subscribed_at", F.col("subscribed_at").cast("timestamp_ntz"))
    got = {r.contact_id: r for r in payloads.pseudonymized(df).collect()}
    assert got[1].email_hash == hashlib.sha256(b"test-salta@x.io").hexdigest()
    assert (got[1].last_initial, got[1].country, str(got[1].subscribed_month)) == ("S", "US", "2024-03-01")
    assert got[2].email_hash is None and got[2].last_initial is None
