"""Zone jobs: ingest with declared schemas, manage the zones, run every
cleaning job into them and reconcile the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.clean import EMAIL_REASONS
from sluice.plans import cleaning as J
from sluice.sources import zones as Z
from sluice.sources.schemas import RAW_TABLES, declared_schema
from sluice.sources.sinks import publish, run_concurrently
from sluice.sources.tables import new_run_dir, table_path


def _same_schema(actual, declared) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in declared.fields]


def ingest(spark: SparkSession, root: str, zone_dir: str, tables=RAW_TABLES) -> list[tuple[str, int, bool]]:
    """Copy each raw table into the zone with its declared schema; refuse tables whose file schema differs.

    The file schema comes from the Parquet footers only; row counts are
    observed during the copy, so each table is scanned once.
    """
    def load(name):
        path = table_path(root, name)
        declared = declared_schema(name)
        ok = _same_schema(spark.read.parquet(path).schema, declared)
        if ok:
            _, m = publish(spark.read.schema(declared).parquet(path), f"raw_{name}", route_col=None,
                           path=f"{zone_dir}/{name}", metrics={"rows": F.count(F.lit(1))})
            return name, m["rows"], ok
        return name, spark.read.parquet(path).count(), ok

    return list(run_concurrently({name: (lambda n=name: load(n)) for name in tables}).values())


def ingest_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw table into the raw zone with its declared schema; report rows and schema checks."""
    report = ingest(spark, root, new_run_dir(spark, "raw_zone"))
    return spark.createDataFrame(report, "table_name string, rows bigint, schema_ok boolean")


def manage_zones(spark: SparkSession, root: str) -> DataFrame:
    """Create the zones (twice, to show it is idempotent), load raw, list, then tear down (twice).

    A run that fails tears down its own zones too, so it never blocks the next one.
    """
    base = new_run_dir(spark, "zones")
    try:
        Z.create_zones(spark, base)
        Z.create_zones(spark, base)
        for name in RAW_TABLES:
            Z.save_to_zone(spark.read.schema(declared_schema(name)).parquet(table_path(root, name)), "raw", name)
        listing = Z.list_zones(spark)
    finally:
        Z.drop_zones(spark, base)
        Z.drop_zones(spark, base)
    if Z.list_zones(spark):
        raise RuntimeError("zones still list tables after teardown")
    return spark.createDataFrame(listing, Z.LISTING_SCHEMA)


CLEANING_INPUTS = {
    "fix_payment_types": "payment_strings", "dedupe_customers": "customer_records",
    "normalize_contact_casing": "contacts", "trim_stock_whitespace": "stock_list",
    "validate_contact_emails": "contacts", "validate_sale_ranges": "sale_records",
    "normalize_article_lists": "article_feed", "normalize_wide_orders": "wide_orders",
}


def cleaning_outputs(raw: dict[str, DataFrame]) -> dict[str, tuple[dict[str, DataFrame], dict[str, DataFrame]]]:
    """job -> (clean tables, rejected tables); the first clean table has one row per accepted input row."""
    def split(graded: DataFrame, name: str, accepted: str) -> tuple[dict, dict]:
        return {name: graded.filter(F.col("route") == accepted)}, {name: graded.filter(F.col("route") != accepted)}

    articles = J.article_tables(raw["article_feed"])
    wide = J.wide_order_entities(raw["wide_orders"])
    return {
        "fix_payment_types": split(J.type_payments(raw["payment_strings"]), "payments", "typed"),
        "dedupe_customers": ({"customers": J.first_signups(raw["customer_records"])}, {}),
        "normalize_contact_casing": ({"contacts": J.normalized_contacts(raw["contacts"])}, {}),
        "trim_stock_whitespace": ({"stock": J.trimmed_stock(raw["stock_list"])}, {}),
        "validate_contact_emails": split(J.validated_emails(raw["contacts"], keep=["first_name", "last_name", "subscribed_at"]),
                                         "subscribers", "valid"),
        "validate_sale_ranges": split(J.triaged_sales(raw["sale_records"], keep=J.SALE_COLUMNS[1:]), "sales", "clean"),
        "normalize_article_lists": ({"articles": articles.filter("kind = 'article'"),
                                     "article_links": articles.filter("kind <> 'article'")}, {}),
        "normalize_wide_orders": ({J.WIDE_ORDER_SINKS[e]: wide[e] for e in ("lines", "customers", "products", "orders")}, {}),
    }


def reconciled(job: str, source: int, clean: int, rejected: int, dropped: int) -> tuple:
    """One report row; input rows that no count explains are unaccounted."""
    return job, source, clean, rejected, dropped, source - clean - rejected - dropped


def run_cleaning(spark: SparkSession, root: str, base: str) -> list[tuple]:
    """Every cleaning job from a raw zone copy into the clean and rejected zones, with reconciled counts.

    Rows are counted while each table is written; repeated sign-ups are counted
    on their own, so that a row lost on the way shows.
    """
    rows = {"rows": F.count(F.lit(1))}

    def copy(name):
        src = spark.read.schema(declared_schema(name)).parquet(table_path(root, name))
        return publish(src, name, route_col=None, path=f"{base}/raw/{name}", metrics=rows)

    copies = run_concurrently({name: (lambda n=name: copy(n)) for name in sorted(set(CLEANING_INPUTS.values()))})
    outputs = cleaning_outputs({name: df for name, (df, _) in copies.items()})
    writes = {(job, zone, name): (lambda z=zone, n=name, t=table: publish(t, n, route_col=None, path=f"{base}/{z}/{n}", metrics=rows)[1]["rows"])
              for job, zones in outputs.items() for zone, tables in zip(("clean", "rejected"), zones) for name, table in tables.items()}
    written = run_concurrently(writes)
    repeats = J.repeated_signups(copies["customer_records"][0])
    return [reconciled(job, copies[CLEANING_INPUTS[job]][1]["rows"], written[job, "clean", next(iter(clean))],
                       sum(written[job, "rejected", name] for name in rejected), repeats if job == "dedupe_customers" else 0)
            for job, (clean, rejected) in outputs.items()]


RECONCILIATION_DDL = ("job string, source_rows bigint, clean_rows bigint, rejected_rows bigint, "
                      "dropped_rows bigint, unaccounted bigint")


def run_all_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Run all cleaning jobs into fresh zones and return the reconciliation table (also written)."""
    base = new_run_dir(spark, "cleaning_run")
    report = spark.createDataFrame(run_cleaning(spark, root, base), RECONCILIATION_DDL)
    out, _ = publish(report, "reconciliation", route_col=None, path=f"{base}/reconciliation")
    return out


def observe_cleaning_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows seen, valid and rejected per reason, observed while the email validation writes."""
    contacts = spark.read.schema(declared_schema("contacts")).parquet(table_path(root, "contacts"))
    out = J.validated_emails(contacts)
    metrics = {"rows_seen": F.count(F.lit(1)), "valid": F.count_if(F.col("route") == "valid")}
    metrics.update({r: F.count_if(F.col("rejection_reason") == r) for r in EMAIL_REASONS})
    _, m = publish(out, "subscribers_observed", metrics=metrics)
    rows = [("rows_seen", m["rows_seen"]), ("valid", m["valid"])] + [(r, m[r]) for r in EMAIL_REASONS if m[r] > 0]
    return spark.createDataFrame(rows, "metric string, value bigint")


# Reference SQL (DuckDB dialect, tables as views).
INGEST_RAW_ZONE_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows, true AS schema_ok FROM {t}"
                                            for t in RAW_TABLES)

MANAGE_ZONES_SQL = "\nUNION ALL\n".join(f"SELECT 'raw' AS zone, '{t}' AS table_name, count(*) AS rows FROM {t}"
                                         for t in RAW_TABLES)

OBSERVE_CLEANING_METRICS_SQL = f"""
WITH v AS ({J.VALIDATE_CONTACT_EMAILS_SQL})
SELECT 'rows_seen' AS metric, count(*) AS value FROM v
UNION ALL SELECT 'valid', count(*) FROM v WHERE route = 'valid'
UNION ALL SELECT rejection_reason, count(*) FROM v WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason
"""

REFERENCE_SQL = {"ingest_raw_zone": INGEST_RAW_ZONE_SQL, "manage_zones": MANAGE_ZONES_SQL, "observe_cleaning_metrics": OBSERVE_CLEANING_METRICS_SQL}
