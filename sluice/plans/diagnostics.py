"""Diagnostic reports over the raw tables.

Each report reads only the columns it needs (so the Parquet scan is pruned)
and ends in one aggregation or a distributed top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import ALL_DATE_FORMATS, matching_formats
from sluice.functions.text import digits_int
from sluice.operators import diagnose as D
from sluice.plans import AS_OF_DATE
from sluice.plans.cleaning import VALIDATE_CONTACT_EMAILS_SQL, triaged_sales, validated_emails
from sluice.sources.schemas import RAW_TABLE_DDL, RAW_TABLES
from sluice.sources.tables import broadcast_if_small, read_table


def duplicate_customer_rows(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Customer rows whose id, names and email repeat exactly, most frequent first."""
    df = read_table(spark, root, "customer_records")
    return D.repeated_groups(df, ["customer_id", "first_name", "last_name", "email"], k)


def duplicate_customer_keys(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Business keys (customer_id, email) on more than one row, ignoring the load row id."""
    df = read_table(spark, root, "customer_records")
    return D.repeated_groups(df, ["customer_id", "email"], k, count_name="occurrences")


def order_orphan_flags(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "order_feed", ["order_id", "customer_id", "product_id"])
    customers = read_table(spark, root, "customer_records", ["customer_id"])
    products = broadcast_if_small(read_table(spark, root, "product_catalog", ["product_id"]))
    return D.orphan_flags(orders, {"customer_id": customers, "product_id": products})


def order_orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer or product key is NULL or has no parent, per foreign key."""
    flagged = order_orphan_flags(spark, root)
    agg = flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("customer_id_orphan").alias("c"),
                      F.count_if("product_id_orphan").alias("p"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("customer_id").alias("fk"), F.col("c").alias("orphans"), F.col("rows").alias("rows")),
        F.struct(F.lit("product_id").alias("fk"), F.col("p").alias("orphans"), F.col("rows").alias("rows")),
    )).alias("r")).select("r.*")


def payment_value_frequencies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Commonest raw spellings of the payment date and amount columns."""
    df = read_table(spark, root, "payment_strings", ["transaction_date", "amount"])
    return D.value_frequencies(df, ["transaction_date", "amount"], k)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts for every column of every raw table."""
    out = None
    for name in RAW_TABLES:
        part = D.null_counts(read_table(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def event_date_formats(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Commonest start-date strings and every format each could be read in."""
    df = read_table(spark, root, "event_schedule", ["start_date"])
    top = (df.groupBy("start_date").agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.desc("count"), F.asc_nulls_first("start_date")).limit(k))
    return top.select("start_date", "count", matching_formats(F.col("start_date"), ALL_DATE_FORMATS).alias("formats"))


def contact_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Countries written in more than one casing."""
    df = read_table(spark, root, "contacts", ["country"]).filter(F.col("country").isNotNull())
    return (df.groupBy(F.lower("country").alias("normalized_country"))
            .agg(F.count_distinct("country").alias("case_variations"), F.count(F.lit(1)).alias("total_records"))
            .filter(F.col("case_variations") > 1))


def stock_whitespace_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Distinct SKUs padded with U+0020 spaces, with lengths before and after a plain trim."""
    skus = read_table(spark, root, "stock_list", ["sku"]).filter(F.length("sku") != F.length(F.trim("sku"))).distinct()
    out = skus.select("sku", F.length("sku").alias("length_with_whitespace"),
                      F.length(F.trim("sku")).alias("length_trimmed"))
    out = out.withColumn("whitespace_chars", F.col("length_with_whitespace") - F.col("length_trimmed"))
    return out.orderBy(F.desc("whitespace_chars"), F.asc("sku")).limit(k)


def malformed_contact_emails(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Commonest email values that are NULL, empty or lack '@'."""
    e = F.col("email")
    df = read_table(spark, root, "contacts", ["email"]).filter(e.isNull() | (e == "") | ~e.contains("@"))
    return (df.groupBy("email").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("email")).limit(k))


def sale_range_counts(df: DataFrame, as_of_date: str = AS_OF_DATE) -> DataFrame:
    """One pass of conditional counts; here age 0 passes (the diagnostic rule set)."""
    c = F.col
    return df.agg(
        F.count_if(c("unit_price") < 0).alias("negative_prices"),
        F.count_if(c("quantity") < 0).alias("negative_quantities"),
        F.count_if(c("discount_percent") > 100).alias("impossible_discounts"),
        F.count_if(c("sale_date") > F.lit(as_of_date).cast("date")).alias("future_dates"),
        F.count_if((c("customer_age") < 0) | (c("customer_age") > 120)).alias("impossible_ages"),
        F.count_if((c("rating") < 1) | (c("rating") > 5)).alias("invalid_ratings"),
    )


def sale_range_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return sale_range_counts(read_table(spark, root, "sale_records"))


def article_tag_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Articles per number of packed tags (commas plus one)."""
    tags = F.col("tags")
    df = read_table(spark, root, "article_feed", ["tags"]).filter(tags.isNotNull() & (tags != ""))
    n = (F.length(tags) - F.length(F.replace(tags, F.lit(","), F.lit(""))) + 1).cast("int")
    return df.groupBy(n.alias("num_tags")).agg(F.count(F.lit(1)).alias("article_count"))


def contact_encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Name values holding U+FFFD, a line feed or a tab."""
    df = read_table(spark, root, "contacts", ["first_name", "last_name"])
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("first_name").alias("column_name"), F.col("first_name").alias("value")),
        F.struct(F.lit("last_name").alias("column_name"), F.col("last_name").alias("value")))).alias("s")).select("s.*")
    v = F.col("value")
    hit = v.contains("\ufffd") | v.contains("\n") | v.contains("\t")
    return (stacked.filter(hit).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "value", F.length("value").alias("length"), "rows"))


def wide_order_redundancy(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """How often the same customer details repeat across the wide export."""
    df = read_table(spark, root, "wide_orders", ["customer_id", "customer_email", "order_id"])
    return (df.groupBy("customer_id", "customer_email")
            .agg(F.count(F.lit(1)).alias("times_repeated"), F.count_distinct("order_id").alias("unique_orders"))
            .orderBy(F.desc("times_repeated"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_email"))
            .limit(k))


def login_leaders(df: DataFrame, as_of_date: str = AS_OF_DATE, days: int = 7, k: int = 10) -> DataFrame:
    """Users with the most successful logins strictly after midnight ``days`` before ``as_of``."""
    start = (dt.date.fromisoformat(as_of_date) - dt.timedelta(days=days)).isoformat() + " 00:00:00"
    recent = df.filter(F.col("created_at") > F.lit(start).cast("timestamp_ntz"))
    hits = recent.filter((F.lower("action_type") == "login") & (F.lower("status") == "success"))
    return (hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("user_id")).limit(k)
            .select("user_id", F.lit("login").alias("action_type"), "count"))


def recent_login_leaders(spark: SparkSession, root: str) -> DataFrame:
    return login_leaders(read_table(spark, root, "audit_trail", ["user_id", "action_type", "status", "created_at"]))


def payment_order_join(spark: SparkSession, root: str) -> DataFrame:
    """Join string order references to integer order ids by numeric value, padded or not."""
    pay = read_table(spark, root, "payment_strings", ["order_ref", "amount"])
    pay = pay.withColumn("_key", digits_int(F.col("order_ref"))).filter(F.col("_key").isNotNull())
    orders = read_table(spark, root, "order_feed", ["order_id", "customer_id"])
    joined = pay.join(orders, pay["_key"] == orders["order_id"], "inner")
    return joined.select(F.col("order_id").alias("int_id"), F.col("order_ref").alias("str_id"), "amount", "customer_id")


def padded_order_ref_count(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose order reference starts with '0' and so breaks a direct join."""
    df = read_table(spark, root, "payment_strings", ["order_ref"])
    return df.agg(F.count_if(F.col("order_ref").startswith("0")).alias("problematic_transactions"))


def approx_column_profile(spark: SparkSession, root: str, table: str = "audit_trail", rsd: float = 0.02) -> DataFrame:
    """Exact row and NULL counts and approximate distinct counts of every column, in one pass."""
    df = read_table(spark, root, table)
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"d{i}").alias("approx_distinct")) for i, c in enumerate(cols)])).alias("s")).select("s.*")


# Tables the full diagnosis covers.
DIAGNOSED_TABLES = ["customer_records", "order_feed", "product_catalog", "payment_strings", "contacts",
                    "stock_list", "sale_records", "article_feed", "event_schedule", "wide_orders", "audit_trail"]


def diagnose_all(spark: SparkSession, root: str, as_of_date: str = AS_OF_DATE) -> DataFrame:
    """Every standard defect check over every raw table, as (table_name, check, metric, value)."""
    c = F.col
    e = c("email")
    extras = {
        "contacts": {"bad_email": ("bad_emails", "count", e.isNull() | (e == "") | ~e.contains("@"))},
        "stock_list": {"padded": ("padded", "sku", c("sku") != F.trim("sku"))},
        "sale_records": {
            "r0": ("range", "negative_price", c("unit_price") < 0),
            "r1": ("range", "negative_quantity", c("quantity") < 0),
            "r2": ("range", "discount_over_100", c("discount_percent") > 100),
            "r3": ("range", "future_date", c("sale_date") > F.lit(as_of_date).cast("date")),
            "r4": ("range", "invalid_age", (c("customer_age") < 0) | (c("customer_age") > 120)),
            "r5": ("range", "invalid_rating", (c("rating") < 1) | (c("rating") > 5)),
        },
        "payment_strings": {"padded_keys": ("padded_keys", "order_ref", c("order_ref").startswith("0"))},
    }
    out = None
    for name in DIAGNOSED_TABLES:
        part = D.profile_table(read_table(spark, root, name), name, extras.get(name))
        out = part if out is None else out.unionByName(part)
    flagged = order_orphan_flags(spark, root)
    orphans = D.metrics_to_rows(
        flagged.agg(F.count_if("customer_id_orphan").alias("c"), F.count_if("product_id_orphan").alias("p")),
        {"c": ("orphans", "customer_id"), "p": ("orphans", "product_id")}, "order_feed")
    return out.unionByName(orphans)


def reject_rates(routed: DataFrame, passed: str, date: str) -> DataFrame:
    """(month, rows, rejected, reject_rate, previous_rate) of rows with a ``route``; all but ``passed`` is rejected.

    The previous rate is that of the latest earlier month with rows.  Rows
    without a date form a group of their own, which precedes nothing.
    """
    months = routed.groupBy(F.trunc(F.to_date(date), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("route") != passed).alias("rejected"))
    rate = F.col("rejected") / F.col("rows")
    # one row per month is left here
    earlier = Window.partitionBy(F.col("month").isNull()).orderBy("month")
    return months.withColumn("reject_rate", rate).withColumn("previous_rate", F.lag("reject_rate").over(earlier))


def monthly_reject_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of rejected contacts and sales per month beside the month before, to see when a feed gets worse."""
    contacts = validated_emails(read_table(spark, root, "contacts", ["contact_id", "email", "subscribed_at"]), keep=["subscribed_at"])
    sales = triaged_sales(read_table(spark, root, "sale_records"), keep=["sale_date"])
    jobs = {"validate_contact_emails": reject_rates(contacts, "valid", "subscribed_at"),
            "validate_sale_ranges": reject_rates(sales, "clean", "sale_date")}
    named = [rates.select(F.lit(job).alias("job"), "*") for job, rates in jobs.items()]
    return named[0].unionByName(named[1])


# Reference SQL (DuckDB dialect, tables as views) stating what each report returns.
DUPLICATE_CUSTOMER_ROWS_SQL = """
SELECT customer_id, first_name, last_name, email, count(*) AS count
FROM customer_records GROUP BY customer_id, first_name, last_name, email HAVING count(*) > 1
ORDER BY count DESC, customer_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
         email ASC NULLS FIRST
LIMIT 20
"""

DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, email, count(*) AS occurrences
FROM customer_records GROUP BY customer_id, email HAVING count(*) > 1
ORDER BY occurrences DESC, customer_id ASC NULLS FIRST, email ASC NULLS FIRST
LIMIT 20
"""

ORDER_ORPHAN_COUNTS_SQL = """
SELECT 'customer_id' AS fk,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
             (SELECT customer_id FROM customer_records WHERE customer_id IS NOT NULL)) AS orphans,
       count(*) AS rows
FROM order_feed
UNION ALL
SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
             (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)), count(*)
FROM order_feed
"""

CONTACT_CASE_VARIANTS_SQL = """
SELECT lower(country) AS normalized_country, count(DISTINCT country) AS case_variations, count(*) AS total_records
FROM contacts WHERE country IS NOT NULL GROUP BY lower(country) HAVING count(DISTINCT country) > 1
"""

STOCK_WHITESPACE_REPORT_SQL = """
SELECT sku, length(sku) AS length_with_whitespace, length(trim(sku, ' ')) AS length_trimmed,
       length(sku) - length(trim(sku, ' ')) AS whitespace_chars
FROM (SELECT DISTINCT sku FROM stock_list) s
WHERE length(sku) <> length(trim(sku, ' '))
ORDER BY whitespace_chars DESC, sku ASC
LIMIT 20
"""

MALFORMED_CONTACT_EMAILS_SQL = """
SELECT email, count(*) AS count FROM contacts
WHERE email IS NULL OR email = '' OR position('@' IN email) = 0
GROUP BY email ORDER BY count DESC, email ASC NULLS FIRST LIMIT 20
"""

SALE_RANGE_VIOLATION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE unit_price < 0) AS negative_prices,
       count(*) FILTER (WHERE quantity < 0) AS negative_quantities,
       count(*) FILTER (WHERE discount_percent > 100) AS impossible_discounts,
       count(*) FILTER (WHERE sale_date > DATE '2025-07-01') AS future_dates,
       count(*) FILTER (WHERE customer_age < 0 OR customer_age > 120) AS impossible_ages,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS invalid_ratings
FROM sale_records
"""

ARTICLE_TAG_COUNT_HISTOGRAM_SQL = """
SELECT CAST(length(tags) - length(replace(tags, ',', '')) + 1 AS INTEGER) AS num_tags, count(*) AS article_count
FROM article_feed WHERE tags IS NOT NULL AND tags <> '' GROUP BY 1
"""

WIDE_ORDER_REDUNDANCY_SQL = """
SELECT customer_id, customer_email, count(*) AS times_repeated, count(DISTINCT order_id) AS unique_orders
FROM wide_orders GROUP BY customer_id, customer_email
ORDER BY times_repeated DESC, customer_id ASC NULLS FIRST, customer_email ASC NULLS FIRST
LIMIT 10
"""

RECENT_LOGIN_LEADERS_SQL = """
SELECT user_id, 'login' AS action_type, count(*) AS count FROM audit_trail
WHERE created_at > TIMESTAMP '2025-06-24 00:00:00' AND lower(action_type) = 'login' AND lower(status) = 'success'
GROUP BY user_id ORDER BY count DESC, user_id ASC NULLS FIRST LIMIT 10
"""

PAYMENT_ORDER_JOIN_SQL = """
SELECT o.order_id AS int_id, p.order_ref AS str_id, p.amount, o.customer_id
FROM payment_strings p JOIN order_feed o
  ON regexp_full_match(p.order_ref, '[0-9]+') AND length(ltrim(p.order_ref, '0')) <= 18
 AND TRY_CAST(p.order_ref AS BIGINT) = o.order_id
"""

PADDED_ORDER_REF_COUNT_SQL = """
SELECT count(*) FILTER (WHERE starts_with(order_ref, '0')) AS problematic_transactions FROM payment_strings
"""

REFERENCE_SQL = {
    "duplicate_customer_rows": DUPLICATE_CUSTOMER_ROWS_SQL,
    "duplicate_customer_keys": DUPLICATE_CUSTOMER_KEYS_SQL,
    "order_orphan_counts": ORDER_ORPHAN_COUNTS_SQL,
    "contact_case_variants": CONTACT_CASE_VARIANTS_SQL,
    "stock_whitespace_report": STOCK_WHITESPACE_REPORT_SQL,
    "malformed_contact_emails": MALFORMED_CONTACT_EMAILS_SQL,
    "sale_range_violation_counts": SALE_RANGE_VIOLATION_COUNTS_SQL,
    "article_tag_count_histogram": ARTICLE_TAG_COUNT_HISTOGRAM_SQL,
    "wide_order_redundancy": WIDE_ORDER_REDUNDANCY_SQL,
    "recent_login_leaders": RECENT_LOGIN_LEADERS_SQL,
    "payment_order_join": PAYMENT_ORDER_JOIN_SQL,
    "padded_order_ref_count": PADDED_ORDER_REF_COUNT_SQL,
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c.split()[0]}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE \"{c.split()[0]}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE \"{c.split()[0]}\" IS NULL) / count(*) AS null_share FROM {t}"
    for t, ddl in RAW_TABLE_DDL.items() for c in ddl.split(", "))

REFERENCE_SQL.update({"null_profile": NULL_PROFILE_SQL})


def _event_formats_sql() -> str:
    from sluice.functions.dates import parse_date_sql

    formats = ", ".join(f"CASE WHEN {parse_date_sql('start_date', f)} IS NOT NULL THEN '{f}' END" for f in ALL_DATE_FORMATS)
    return f"""
SELECT start_date, count, list_filter([{formats}], lambda x: x IS NOT NULL) AS formats FROM (
  SELECT start_date, count(*) AS count FROM event_schedule GROUP BY start_date
  ORDER BY count DESC, start_date ASC NULLS FIRST LIMIT 30)
"""


EVENT_DATE_FORMATS_SQL = _event_formats_sql()

PAYMENT_VALUE_FREQUENCIES_SQL = """
SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST)
       AS INTEGER) AS rank FROM (
  (SELECT 'transaction_date' AS column_name, transaction_date AS value, count(*) AS count FROM payment_strings
   GROUP BY transaction_date ORDER BY count DESC, value ASC NULLS FIRST LIMIT 20)
  UNION ALL
  (SELECT 'amount', amount, count(*) AS count FROM payment_strings GROUP BY amount ORDER BY count DESC, amount ASC NULLS FIRST
   LIMIT 20))
"""

CONTACT_ENCODING_REPORT_SQL = """
SELECT column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS rows FROM (
  SELECT 'first_name' AS column_name, first_name AS value FROM contacts
  UNION ALL SELECT 'last_name', last_name FROM contacts)
WHERE contains(value, chr(65533)) OR contains(value, chr(10)) OR contains(value, chr(9))
GROUP BY column_name, value
"""

REFERENCE_SQL.update({"event_date_formats": EVENT_DATE_FORMATS_SQL,
                      "payment_value_frequencies": PAYMENT_VALUE_FREQUENCIES_SQL,
                      "contact_encoding_report": CONTACT_ENCODING_REPORT_SQL})


MONTHLY_REJECT_RATES_SQL = f"""
WITH routed AS (
  SELECT 'validate_contact_emails' AS job, date_trunc('month', subscribed_at)::DATE AS month, route <> 'valid' AS bad
  FROM ({VALIDATE_CONTACT_EMAILS_SQL}) JOIN contacts USING (contact_id)
  UNION ALL
  SELECT 'validate_sale_ranges', date_trunc('month', sale_date)::DATE,
         coalesce(unit_price < 0, false) OR coalesce(quantity < 0, false) OR coalesce(discount_percent > 100, false)
         OR coalesce(sale_date > DATE '{AS_OF_DATE}', false) OR coalesce(customer_age NOT BETWEEN 1 AND 120, false)
         OR coalesce(rating NOT BETWEEN 1 AND 5, false)
  FROM sale_records),
rates AS (SELECT job, month, count(*) AS rows, count(*) FILTER (WHERE bad) AS rejected, count(*) FILTER (WHERE bad) / count(*) AS reject_rate
          FROM routed GROUP BY job, month)
SELECT r.*, (SELECT arg_max(e.reject_rate, e.month) FROM rates e WHERE e.job = r.job AND e.month < r.month) AS previous_rate FROM rates r
"""

REFERENCE_SQL["monthly_reject_rates"] = MONTHLY_REJECT_RATES_SQL
