"""Reports, injected text, rendered lines and page texts against rows written out by hand."""

import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import inject
from sluice.plans import diagnostics, injection, payloads
from sluice.sources.schemas import declared_schema
from sluice.sources.tables import read_table, table_path


@pytest.fixture
def tables(spark, tmp_path):
    """Every diagnosed table, made up: three contacts, two of them equal, two orders, one product, and nothing else."""
    contact = (1, None, "Lee", "no address", "Acme", "US", None)
    rows = {"contacts": [contact, contact, (2, "Ann", "Lee", "a@x.io", None, "US", None)],
            "order_feed": [(1, None, 5, 1, None), (2, 9, 6, 1, None)], "product_catalog": [(5, "Pen", None)],
            "stock_list": [(" s1", "Pen", "c", None, "w"), ("s2", "Pen", "c", "x", "w")]}
    for name in diagnostics.DIAGNOSED_TABLES:
        spark.createDataFrame(rows.get(name, []), declared_schema(name)).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def test_diagnosis(spark, tables):
    report = diagnostics.diagnose_all(spark, tables).collect()
    found = {(r["table_name"], r["check"], r["metric"]): r["value"] for r in report if r["value"]}
    assert len({r[:3] for r in report}) == len(report)
    assert found == {
        ("contacts", "rows", "count"): 3, ("contacts", "nulls", "first_name"): 2, ("contacts", "nulls", "company"): 1,
        ("contacts", "nulls", "subscribed_at"): 3, ("contacts", "bad_emails", "count"): 2, ("contacts", "exact_duplicates", "count"): 1,
        ("order_feed", "rows", "count"): 2, ("order_feed", "nulls", "customer_id"): 1, ("order_feed", "nulls", "order_date"): 2,
        ("order_feed", "orphans", "customer_id"): 2, ("order_feed", "orphans", "product_id"): 1,
        ("product_catalog", "rows", "count"): 1, ("product_catalog", "nulls", "price"): 1,
        ("stock_list", "rows", "count"): 2, ("stock_list", "nulls", "supplier"): 1, ("stock_list", "padded", "sku"): 1}


def test_column_profile(spark, tables):
    rows = {tuple(r) for r in diagnostics.approx_column_profile(spark, tables, "contacts").collect()}
    assert {("contact_id", 3, 0, 2), ("first_name", 3, 2, 1), ("last_name", 3, 0, 1), ("subscribed_at", 3, 3, 0)} <= rows


def test_special_text(spark):
    names = spark.range(300).select("id", F.lit("Ann").alias("name"))
    texts = {(r["kind"], r["name"]) for r in inject.special_text(names, "id", "name", rate=0.5).collect()}
    assert texts == {(None, "Ann"), (0, "Ann �"), (1, "A\0nn"), (2, "<b>Ann</b>"), (3, "Ann \U0001F600"), (4, "NULL"), (5, "Ann Ñø-Ωλ-東")}


def test_dirty_dataset_counts_its_tables(spark, small):
    counts = {r["table_name"]: r["rows"] for r in injection.build_dirty_dataset(spark, small).collect()}
    expected = {name: table.count() for name, table in injection.dirty_tables(spark, small).items()}
    assert counts == expected and counts["customers_special_text"] == read_table(spark, small, "customer").count()


def test_web_page_fields(spark, tmp_path):
    # a made-up page with entities, markup inside words and a title of several words
    html = "<html><title>Big &amp; Small News!</title>\n<p>One<b>two</b> &lt;three&gt;</p>\n\n<p>four&#33;</p></html>"
    pages = [(1, "https://example.org:8080/a/b.html?q=1#top", html), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(table_path(str(tmp_path), "pages"))
    got = {r["page_id"]: r for r in payloads.clean_web_pages(spark, str(tmp_path)).collect()}
    assert (got[1]["text"], got[1]["title"], got[1]["slug"]) == ("Big & Small News! Onetwo <three> four!", "Big & Small News!", "big-small-news")
    assert "example.org" in tuple(got[1]) and got[2]["text"] is None
