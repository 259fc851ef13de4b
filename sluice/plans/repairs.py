"""Repair jobs: one per remaining defect class (orphans, missing fields,
ambiguous dates, encoding damage, string keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.functions.dates import EXTRA_DATE_FORMATS, STANDARD_DATE_FORMATS, candidate_dates, first_date
from sluice.operators.clean import fix_encoding
from sluice.operators.diagnose import orphan_flags
from sluice.plans import AS_OF
from sluice.sources.sinks import publish
from sluice.sources.tables import broadcast_if_small, read_table

# --- orphans --------------------------------------------------------------------

PLACEHOLDER_PARENT_ID = 0


def repaired_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order under the three policies: quarantine, null the broken key, or point it at a placeholder.

    Further columns of the orders follow the outcome.
    """
    further = [c for c in orders.columns if c not in ("order_id", "customer_id", "product_id")]
    flagged = orphan_flags(orders, {"customer_id": customers, "product_id": products})
    c_broken = F.col("customer_id").isNotNull() & F.col("customer_id_orphan")
    p_broken = F.col("product_id").isNotNull() & F.col("product_id_orphan")
    broken = F.array_compact(F.array(F.when(c_broken, F.lit("customer_id")), F.when(p_broken, F.lit("product_id"))))
    base = flagged.select("order_id", "customer_id", "product_id", c_broken.alias("cb"), p_broken.alias("pb"),
                          broken.alias("broken"), *further)
    ph = F.lit(PLACEHOLDER_PARENT_ID).cast("bigint")
    policies = F.array(
        F.struct(F.lit("quarantine").alias("policy"), F.col("customer_id").alias("c"), F.col("product_id").alias("p"),
                 F.when(F.col("cb") | F.col("pb"), "quarantine").otherwise("clean").alias("route")),
        F.struct(F.lit("null").alias("policy"), F.when(~F.col("cb"), F.col("customer_id")).alias("c"),
                 F.when(~F.col("pb"), F.col("product_id")).alias("p"), F.lit("clean").alias("route")),
        F.struct(F.lit("placeholder").alias("policy"), F.when(F.col("cb"), ph).otherwise(F.col("customer_id")).alias("c"),
                 F.when(F.col("pb"), ph).otherwise(F.col("product_id")).alias("p"), F.lit("clean").alias("route")),
    )
    return base.select("order_id", "broken", *further, F.explode(policies).alias("x")).select(
        "order_id", "x.policy", F.col("x.c").alias("customer_id"), F.col("x.p").alias("product_id"), "x.route", "broken", *further)


def repair_order_references(spark: SparkSession, root: str) -> DataFrame:
    """Orders under each policy, written whole and apart by policy and route, with the placeholder parents."""
    orders = read_table(spark, root, "order_feed")
    customers = read_table(spark, root, "customer_records", ["customer_id"])
    products = broadcast_if_small(read_table(spark, root, "product_catalog", ["product_id"]))
    out = repaired_orders(orders, customers, products)
    written, _ = publish(out, "orders_repaired", route_col=["policy", "route"])
    for name, key, label in (("customers", "customer_id", "last_name"), ("products", "product_id", "product_name")):
        parent = spark.range(1).select(F.lit(PLACEHOLDER_PARENT_ID).cast("bigint").alias(key), F.lit("unknown").alias(label))
        publish(parent, f"placeholder_{name}", route_col=None)
    return written.select("order_id", "policy", "customer_id", "product_id", "route", "broken")


# --- missing fields -------------------------------------------------------------

REQUIRED_CUSTOMER_FIELDS = ["first_name", "last_name", "email"]


def routed_missing_fields(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Whole rows with defaults for optional fields; rows missing a required field are rejected, naming them."""
    missing = F.array_compact(F.array(*[F.when(T.is_blank(F.col(c)), F.lit(c)) for c in REQUIRED_CUSTOMER_FIELDS]))
    return df.select("row_id", F.when(F.size(missing) > 0, "rejected").otherwise("clean").alias("route"),
                     missing.alias("missing"), F.coalesce("phone", F.lit("unknown")).alias("phone"),
                     F.coalesce("created_at", F.lit(as_of).cast("timestamp_ntz")).alias("created_at"),
                     "customer_id", *REQUIRED_CUSTOMER_FIELDS)


def route_missing_customer_fields(spark: SparkSession, root: str) -> DataFrame:
    out, _ = publish(routed_missing_fields(read_table(spark, root, "customer_records")), "customers_filled")
    return out.select("row_id", "route", "missing", "phone", "created_at")


# --- dates ----------------------------------------------------------------------

def recovered_start_dates(df: DataFrame) -> DataFrame:
    """Standard formats first; only failures go through the six extra formats; the rest are flagged."""
    s = F.col("start_date")
    primary = first_date(s, STANDARD_DATE_FORMATS)
    staged = df.select("event_id", "start_date", primary.alias("primary"))
    recovery = first_date(s, EXTRA_DATE_FORMATS)
    second = F.when(F.col("primary").isNull(), recovery)
    staged = staged.withColumn("recovered", second)
    stage = (F.when(F.col("primary").isNotNull(), "primary").when(F.col("recovered").isNotNull(), "recovered")
             .otherwise("failed"))
    error = F.when(stage == "failed", F.when(s.isNull(), "missing date").otherwise("unparsable date"))
    return staged.select("event_id", "start_date", F.coalesce("primary", "recovered").alias("start_date_parsed"),
                         stage.alias("stage"), error.alias("error"))


def recover_event_start_dates(spark: SparkSession, root: str) -> DataFrame:
    return recovered_start_dates(read_table(spark, root, "event_schedule", ["event_id", "start_date"]))


DATE_CELLS = ["start_date", "end_date", "registration_deadline"]


def resolved_event_dates(df: DataFrame) -> DataFrame:
    """Parse three date cells, then use the known gaps between them to settle day/month ambiguity.

    Rules: end is 1..30 days after start; the deadline is 7..60 days before
    start.  All combinations of the cells' candidate dates are tried at once
    with array functions, per row, so the job stays a single projection.
    """
    cands = {c: candidate_dates(F.col(c)) for c in DATE_CELLS}
    staged = df.select("event_id", *DATE_CELLS, *[cands[c].alias(f"{c}_c") for c in DATE_CELLS])

    def options(c):
        arr = F.col(f"{c}_c")
        return F.when(F.size(arr) > 0, arr).otherwise(F.array(F.lit(None).cast("date")))

    combos = F.flatten(F.transform(options("start_date"), lambda s: F.flatten(F.transform(
        options("end_date"), lambda e: F.transform(
            options("registration_deadline"), lambda d: F.struct(s.alias("s"), e.alias("e"), d.alias("d")))))))

    def ok(x):
        end_gap = F.datediff(x["e"], x["s"])
        dl_gap = F.datediff(x["s"], x["d"])
        return (F.coalesce((end_gap >= 1) & (end_gap <= 30), F.lit(True))
                & F.coalesce((dl_gap >= 7) & (dl_gap <= 60), F.lit(True)))

    staged = staged.withColumn("_surv", F.filter(combos, ok))
    out = staged
    fields = {"start_date": "s", "end_date": "e", "registration_deadline": "d"}
    for c, f in fields.items():
        agreed = F.array_distinct(F.array_compact(F.transform(F.col("_surv"), lambda x: x[f])))
        values = F.when(F.size("_surv") > 0, agreed).otherwise(F.col(f"{c}_c"))
        out = out.withColumn(f"_{c}_v", values)
    ambiguous = F.array_compact(F.array(*[F.when(F.size(f"_{c}_v") > 1, F.lit(c)) for c in DATE_CELLS]))
    unparsed = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & (F.size(f"{c}_c") == 0), F.lit(c))
                                         for c in DATE_CELLS]))
    return out.select("event_id", *[F.when(F.size(f"_{c}_v") == 1, F.col(f"_{c}_v")[0]).alias(c) for c in DATE_CELLS],
                      ambiguous.alias("ambiguous"), unparsed.alias("unparsed"))


def normalize_event_dates(spark: SparkSession, root: str) -> DataFrame:
    return resolved_event_dates(read_table(spark, root, "event_schedule", ["event_id", *DATE_CELLS]))


# --- encoding and keys ----------------------------------------------------------

def fix_contact_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Drop control characters and map literal NULL tokens to NULL; every script and emoji stays."""
    df = read_table(spark, root, "contacts", ["contact_id", "first_name", "last_name", "company"])
    return df.select("contact_id", *[fix_encoding(F.col(c)).alias(c) for c in ["first_name", "last_name", "company"]])


def canonical_refs(df: DataFrame, col: str = "order_ref") -> DataFrame:
    ref = F.col(col)
    parsed = T.digits_int(ref)
    route = F.when(ref.isNull() | parsed.isNotNull(), "ok").otherwise("rejected")
    return df.select(col, parsed.alias("order_id"), route.alias("route"))


def canonicalize_order_refs(spark: SparkSession, root: str) -> DataFrame:
    """Padded or plain digit strings to integer order ids; anything else rejected."""
    return canonical_refs(read_table(spark, root, "payment_strings", ["order_ref"]))


# Reference SQL (DuckDB dialect, tables as views).
CANONICALIZE_ORDER_REFS_SQL = """
SELECT order_ref,
       CASE WHEN regexp_full_match(order_ref, '[0-9]+') THEN TRY_CAST(order_ref AS BIGINT) END AS order_id,
       CASE WHEN order_ref IS NULL OR (regexp_full_match(order_ref, '[0-9]+') AND TRY_CAST(order_ref AS BIGINT) IS NOT NULL)
            THEN 'ok' ELSE 'rejected' END AS route
FROM payment_strings
"""

REFERENCE_SQL = {"canonicalize_order_refs": CANONICALIZE_ORDER_REFS_SQL}

REPAIR_ORDER_REFERENCES_SQL = """
WITH f AS (
  SELECT order_id, customer_id, product_id,
         customer_id IS NOT NULL AND customer_id NOT IN
           (SELECT customer_id FROM customer_records WHERE customer_id IS NOT NULL) AS cb,
         product_id IS NOT NULL AND product_id NOT IN
           (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) AS pb
  FROM order_feed),
b AS (SELECT *, list_filter([CASE WHEN cb THEN 'customer_id' END, CASE WHEN pb THEN 'product_id' END],
                            lambda x: x IS NOT NULL) AS broken FROM f)
SELECT order_id, 'quarantine' AS policy, customer_id, product_id,
       CASE WHEN cb OR pb THEN 'quarantine' ELSE 'clean' END AS route, broken FROM b
UNION ALL
SELECT order_id, 'null', CASE WHEN cb THEN NULL ELSE customer_id END, CASE WHEN pb THEN NULL ELSE product_id END,
       'clean', broken FROM b
UNION ALL
SELECT order_id, 'placeholder', CASE WHEN cb THEN 0 ELSE customer_id END, CASE WHEN pb THEN 0 ELSE product_id END,
       'clean', broken FROM b
"""

REFERENCE_SQL.update({"repair_order_references": REPAIR_ORDER_REFERENCES_SQL})


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{T.UNICODE_SPACE_CLASS_SQL}*'))"


ROUTE_MISSING_CUSTOMER_FIELDS_SQL = f"""
SELECT row_id, CASE WHEN len(m) > 0 THEN 'rejected' ELSE 'clean' END AS route, m AS missing,
       coalesce(phone, 'unknown') AS phone, coalesce(created_at, TIMESTAMP '2025-07-01 00:00:00') AS created_at
FROM (SELECT *, list_filter([CASE WHEN {_blank_sql('first_name')} THEN 'first_name' END,
                             CASE WHEN {_blank_sql('last_name')} THEN 'last_name' END,
                             CASE WHEN {_blank_sql('email')} THEN 'email' END], lambda x: x IS NOT NULL) AS m
      FROM customer_records)
"""

FIX_CONTACT_ENCODING_SQL = "SELECT contact_id, " + ", ".join(
    f"CASE WHEN regexp_replace({c}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F]', '', 'g') IN ('NULL', 'null') THEN NULL "
    f"ELSE regexp_replace({c}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F]', '', 'g') END AS {c}"
    for c in ["first_name", "last_name", "company"]) + " FROM contacts"

REFERENCE_SQL["route_missing_customer_fields"] = ROUTE_MISSING_CUSTOMER_FIELDS_SQL
REFERENCE_SQL["fix_contact_encoding"] = FIX_CONTACT_ENCODING_SQL


def _recover_sql() -> str:
    from sluice.functions.dates import first_date_sql

    primary = first_date_sql("start_date", STANDARD_DATE_FORMATS)
    extra = first_date_sql("start_date", EXTRA_DATE_FORMATS)
    return f"""
SELECT event_id, start_date, coalesce(p, r) AS start_date_parsed,
       CASE WHEN p IS NOT NULL THEN 'primary' WHEN r IS NOT NULL THEN 'recovered' ELSE 'failed' END AS stage,
       CASE WHEN p IS NULL AND r IS NULL THEN CASE WHEN start_date IS NULL THEN 'missing date' ELSE 'unparsable date' END END
         AS error
FROM (SELECT event_id, start_date, {primary} AS p, CASE WHEN {primary} IS NULL THEN {extra} END AS r FROM event_schedule)
"""


RECOVER_EVENT_START_DATES_SQL = _recover_sql()
REFERENCE_SQL["recover_event_start_dates"] = RECOVER_EVENT_START_DATES_SQL
