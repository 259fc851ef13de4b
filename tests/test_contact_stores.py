"""Contacts by region and with casing flags, encrypted sign-ups, and written tables that later runs replace."""

import base64

import pytest
from pyspark.sql import functions as F

from sluice.operators.privacy import decrypt_column
from sluice.plans import cleaning, payloads, zones
from sluice.sources import zones as catalog
from sluice.sources.tables import read_table
from sluice.sources.versions import current_table
from tests.helpers import rows_of


@pytest.mark.parametrize("country, region, code", [
    ("germany", "eu", "DE"), (" De\t", "eu", "DE"), ("CZECH REPUBLIC", "eu", "CZ"), ("Czechia", "eu", "CZ"), (" ", "unknown", None),
    (None, "unknown", None), ("", "unknown", None), ("Deutschland", "other", None), ("GB", "other", None), ("D E", "other", None)])
def test_regions(spark, country, region, code):
    row = cleaning.with_region(spark.createDataFrame([(country,)], "country string")).first()
    assert (row["region"], row["country_code"]) == (region, code)


def test_case_flags(spark):
    # made-up contacts: one that changes in part, one without values
    rows = [(1, "ANN", "Lee", "a@x.io", "acme  ltd", "US"), (2, None, "", None, None, None)]
    flagged = cleaning.contact_case_flags(spark.createDataFrame(rows, "contact_id long, first_name string, last_name string, email string, company string, country string"))
    got = {r["contact_id"]: r for r in flagged.collect()}
    assert tuple(got[1])[1:6] == ("Ann", "Lee", "a@x.io", "Acme  Ltd", "US")
    assert tuple(got[1]["normalization_applied"]) == (True, False, False, True, False)
    assert tuple(got[2]["normalization_applied"]) == (False,) * 5


def test_case_flags_are_the_logged_changes(spark, odd):
    flags = cleaning.audit_case_flags(spark, odd)
    columns = ["first_name", "last_name", "email", "company", "country"]
    changed = flags.select("contact_id", F.explode(F.array(*[F.when(F.col(f"normalization_applied.{c}"), F.lit(c)) for c in columns])).alias("c"))
    assert rows_of(changed.filter("c IS NOT NULL")) == rows_of(payloads.diff_contact_cleaning(spark, odd).select("contact_id", "column_name"))


def test_encrypted_fields_come_back(spark, odd):
    key, plain = "0123456789abcdef0123456789abcdef", read_table(spark, odd, "customer_records")
    secret = payloads.encrypt_customer_fields(spark, odd)
    assert rows_of(secret.withColumns({c: decrypt_column(F.col(c), key) for c in payloads.PERSONAL_FIELDS})) == rows_of(plain)
    cells = [r[c] for r in secret.collect() for c in payloads.PERSONAL_FIELDS if r[c] is not None]
    assert len({base64.b64decode(c, validate=True)[:12] for c in cells}) == len(cells)


def test_a_second_run_replaces_the_tables(spark, small, odd, tmp_path):
    base = str(tmp_path / "wide")
    for root in (small, odd, odd):
        rows = {r["sink"]: r["rows"] for r in cleaning.fan_out_wide_orders(spark, root, base).collect()}
        assert {name: current_table(spark, base, name).count() for name in rows} == rows
        assert rows["order_line_items"] == read_table(spark, root, "wide_orders").count()


def test_zones_work_again_after_a_failed_run(spark, small, monkeypatch):
    save = catalog.save_to_zone

    def fail(df, zone, table):
        if table == "contacts":
            raise OSError("made-up failure halfway")
        save(df, zone, table)

    with monkeypatch.context() as broken:
        broken.setattr(catalog, "save_to_zone", fail)
        with pytest.raises(OSError):
            zones.manage_zones(spark, small)
    assert zones.manage_zones(spark, small).count() == 12


def test_article_links(spark):
    # made-up articles: repeated, padded and empty items, ids that are no numbers, and no lists at all
    rows = [(1, "T", "A", "x, x,,Y", "", "7, 7,-1,z,0"), (2, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "article_id long, title string, author string, tags string, categories string, related_ids string")
    assert rows_of(cleaning.article_tables(df)) == sorted([
        ("article", 1, "T", "A", None, None), ("article", 2, None, None, None, None), ("tag", 1, None, None, "x", None),
        ("tag", 1, None, None, "", None), ("tag", 1, None, None, "Y", None), ("relation", 1, None, None, None, 7)], key=repr)
