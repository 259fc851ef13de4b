"""Tables that jobs write, tables of several files, and values at the edge of what the parsers take."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.functions.dates import format_utc_second
from sluice.operators import payloads as X
from sluice.plans import cleaning, contracts, repairs, zones
from sluice.sources import sinks
from sluice.sources.tables import read_table, table_path
from sluice.streaming import replay
from tests.helpers import rows_of


@pytest.fixture
def written(monkeypatch):
    """Every table that ``publish`` writes during the test, by name."""
    tables = {}

    def record(df, name, *args, **kwargs):
        out = sinks.publish(df, name, *args, **kwargs)
        tables[name] = out[0]
        return out

    for module in (cleaning, contracts, repairs, zones):
        monkeypatch.setattr(module, "publish", record)
    return tables


@pytest.mark.parametrize("job, table, source", [
    (cleaning.validate_sale_ranges, "sales_validated", "sale_records"),
    (contracts.check_sale_columns, "sales_contract", "sale_records"),
    (repairs.route_missing_customer_fields, "customers_filled", "customer_records"),
    (repairs.repair_order_references, "orders_repaired", "order_feed"),
    (cleaning.validate_contact_emails, "subscribers", "contacts")])
def test_written_rows_are_whole(spark, small, written, job, table, source):
    job(spark, small)
    assert set(read_table(spark, small, source).columns) <= set(written[table].columns)


def test_placeholder_parents_exist(spark, small, written):
    repairs.repair_order_references(spark, small)
    assert written["placeholder_customers"].first()["customer_id"] == 0
    assert written["placeholder_products"].first()["product_id"] == 0


def test_every_wide_entity_is_written_with_its_attributes(spark, small, written):
    contracts.enforce_wide_order_contracts(spark, small)
    assert {"first_name", "email", "reason"} <= set(written["wide_customer_checked"].columns)
    assert {"line_total", "quantity", "reason"} <= set(written["wide_line_checked"].columns)


def test_zones_leave_other_databases_alone(spark, small):
    spark.sql("CREATE DATABASE clean")
    spark.range(3).write.saveAsTable("clean.mine")
    try:
        with pytest.raises(ValueError, match="clean"):
            zones.manage_zones(spark, small)
        assert spark.table("clean.mine").count() == 3
        assert not spark.catalog.databaseExists("raw")
    finally:
        spark.sql("DROP DATABASE clean CASCADE")


def test_a_lost_row_is_unaccounted(spark, small, monkeypatch):
    first = cleaning.first_signups
    monkeypatch.setattr(cleaning, "first_signups", lambda df: first(df).filter(F.col("row_id") != first(df).first()["row_id"]))
    report = {r["job"]: r["unaccounted"] for r in zones.run_all_cleaning(spark, small).collect()}
    assert report.pop("dedupe_customers") > 0
    assert set(report.values()) == {0}


def test_streams_read_tables_of_several_files(spark, small, tmp_path):
    for name in ("contacts", "log_lines"):
        read_table(spark, small, name).repartition(5).write.parquet(table_path(str(tmp_path), name))
    for job in (replay.stream_clean_contacts, replay.stream_parse_logs):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, small))


def test_errors_reach_the_next_sink_whole(spark):
    def refuse(text):
        def write(df, reason):
            raise OSError(text) if text else OSError()
        return write

    seen = []
    long = "disk full\n" * 200
    attempts = sinks.write_with_fallback(spark.range(1), [("a", refuse("")), ("b", refuse(long)), ("c", lambda df, why: seen.append(why))])
    assert [a[1] for a in attempts] == [False, False, True]
    assert seen == [f"OSError: {long}"]


def test_rendered_times_agree_in_every_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # this hour is skipped in New York
            text = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.25' AS t").select(format_utc_second(F.col("t"))).first()[0]
            assert text == "2024-03-10T02:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_padded_entities(spark):
    df = spark.createDataFrame([("&#0000000065;&#x00000042;&#0067;",)], "t string")
    assert df.select(X.decode_entities(F.col("t"))).first()[0] == "ABC"


def test_csv_fields(spark):
    cases = {'a,"b,c",d': ["a", "b,c", "d"], '"say ""hi"", now",,x': ['say "hi", now', "", "x"], "": [""],
             '"' + "x,y" * 400_000 + '",z': ["x,y" * 400_000, "z"], '"' + '""' * 100_000 + '",z': ['"' * 100_000, "z"]}
    df = spark.createDataFrame(list(enumerate(cases)), "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(X.csv_fields(F.col("t"))).collect()] == list(cases.values())


def test_json_leaves_keep_numbers_and_refuse_what_is_not_json():
    assert X.json_leaves('{"a": 1E400, "b": 0.12345678901234567890123}') == [
        ("a", "number", "1E400"), ("b", "number", "0.12345678901234567890123")]
    assert X.json_leaves("[NaN]") == [(None, "invalid", None)]
    (path, kind, value), = X.json_leaves('{"\\ud800": "\\udc00é"}')
    assert (path, kind, json.loads(value)) == ("�", "string", "\udc00é")
    value.encode()


def test_refunds_and_zero_amounts(spark, tmp_path):
    # payments made up for the test
    rows = [("1", "12.30", "yes"), ("2", "-5.00", "true"), ("3", "0.00", "no"), ("4", "0", "1"), ("5", "7", None), ("x", "1", "no")]
    (spark.createDataFrame(rows, "transaction_id string, amount string, is_refund string")
     .selectExpr("transaction_id", "'1' AS order_ref", "amount", "'2024-01-02' AS transaction_date", "'1' AS quantity", "is_refund", "'30' AS customer_age")
     .write.parquet(table_path(str(tmp_path), "payment_strings")))
    out = cleaning.switch_payment_refunds(spark, str(tmp_path)).orderBy("transaction_id").collect()
    assert [(r["transaction_id"], float(r["amount"]), r["flag"]) for r in out] == [
        (1, -12.3, None), (2, 5.0, None), (3, 0.0, "zero amount"), (4, 0.0, None), (5, 7.0, None)]
