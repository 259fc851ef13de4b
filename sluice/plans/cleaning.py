"""The cleaning jobs: each turns one raw table into clean and rejected outputs.

Every job is one scan and one projection (plus a pre-aggregated shuffle where
rows must be deduplicated), and returns a tagged union whose ``route`` column
names the destination.  The ``*_job`` style functions with ``(spark, root)``
write their destinations and return what they wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.functions.dates import STANDARD_DATE_FORMATS, first_date
from sluice.operators import clean as C
from sluice.operators.keys import keep_first, nulls_last
from sluice.operators.routing import dead_letter_columns, switch
from sluice.plans import AS_OF, AS_OF_DATE
from sluice.sources.sinks import fan_out, publish, run_concurrently
from sluice.sources.tables import read_table, shared_root
from sluice.sources.versions import commit, committed

PARSE_FAILURE = "Failed to parse one or more fields"


# --- payments -------------------------------------------------------------------

def type_payments(df: DataFrame, as_of: str = AS_OF, keep=()) -> DataFrame:
    """Typed payments and parse failures in one pass.

    Only an unparsable id or amount rejects a row; a bad date falls back to
    ``as_of`` and a bad quantity or age to 0, so downstream jobs always get a
    value.  Rejected rows carry the source row as JSON.  ``keep`` names columns
    that pass through.
    """
    src = [F.col(c) for c in df.columns if c not in keep]
    tid = T.whole_int(F.col("transaction_id"))
    amount = C.parse_amount(F.col("amount"))
    failed = tid.isNull() | amount.isNull()
    ok = ~failed
    parsed_date = first_date(F.col("transaction_date"), STANDARD_DATE_FORMATS).cast("timestamp_ntz")
    return df.select(
        F.when(failed, "rejected").otherwise("typed").alias("route"),
        F.when(ok, tid).alias("transaction_id"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, F.coalesce(parsed_date, F.lit(as_of).cast("timestamp_ntz"))).alias("transaction_date"),
        F.when(ok, C.int_or_zero(F.col("quantity"))).alias("quantity"),
        F.when(ok, C.parse_boolean(F.col("is_refund"))).alias("is_refund"),
        F.when(ok, C.int_or_zero(F.col("customer_age"))).alias("customer_age"),
        *dead_letter_columns(src, PARSE_FAILURE, as_of, failed),
        *keep,
    )


def fix_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments plus the parse-failure dead letter, written and read back."""
    out, _ = publish(type_payments(read_table(spark, root, "payment_strings")), "payments_typed")
    return out


# --- customers ------------------------------------------------------------------

def first_signups(df: DataFrame) -> DataFrame:
    """First row per (customer_id, lower(email)) by created_at (NULL last), then row_id."""
    order = nulls_last(F.col("created_at")) + [F.col("row_id")]
    return keep_first(df, [F.col("customer_id"), F.lower(F.col("email"))], order)


def repeated_signups(df: DataFrame) -> int:
    """Rows beyond the first of their (customer_id, lower(email))."""
    groups = df.groupBy("customer_id", F.lower("email")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]


def dedupe_customers(spark: SparkSession, root: str) -> DataFrame:
    out, _ = publish(first_signups(read_table(spark, root, "customer_records")), "users_unique", route_col=None)
    return out


# --- contacts -------------------------------------------------------------------

CONTACT_COLUMNS = ["contact_id", "first_name", "last_name", "email", "company", "country"]


def contact_case_exprs() -> dict:
    """Names and company title case, email lower case, country upper case."""
    return {"first_name": T.title_case(F.col("first_name")), "last_name": T.title_case(F.col("last_name")),
            "company": T.title_case(F.col("company")), "email": F.lower(F.col("email")),
            "country": F.upper(F.col("country"))}


def normalized_contacts(df: DataFrame) -> DataFrame:
    rules = contact_case_exprs()
    return df.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in CONTACT_COLUMNS])


def normalize_contact_casing(spark: SparkSession, root: str) -> DataFrame:
    out, _ = publish(normalized_contacts(read_table(spark, root, "contacts")), "contacts_normalized", route_col=None)
    return out


def contact_case_flags(df: DataFrame) -> DataFrame:
    """Contacts in normalized casing, with a flag per column that says whether its cell changed; NULL never changes."""
    rules = contact_case_exprs()
    flags = [F.coalesce(F.col(c) != rules[c], F.lit(False)).alias(c) for c in CONTACT_COLUMNS if c in rules]
    return df.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in CONTACT_COLUMNS],
                     F.struct(*flags).alias("normalization_applied"))


def audit_case_flags(spark: SparkSession, root: str) -> DataFrame:
    """What the casing job changed, cell by cell, beside its result."""
    return contact_case_flags(read_table(spark, root, "contacts", CONTACT_COLUMNS))


#: ISO 3166 codes and English names of the member states of the European Union.
EU_COUNTRIES = {
    "AT": "Austria", "BE": "Belgium", "BG": "Bulgaria", "HR": "Croatia", "CY": "Cyprus", "CZ": "Czechia", "DK": "Denmark",
    "EE": "Estonia", "FI": "Finland", "FR": "France", "DE": "Germany", "GR": "Greece", "HU": "Hungary", "IE": "Ireland",
    "IT": "Italy", "LV": "Latvia", "LT": "Lithuania", "LU": "Luxembourg", "MT": "Malta", "NL": "Netherlands", "PL": "Poland",
    "PT": "Portugal", "RO": "Romania", "SK": "Slovakia", "SI": "Slovenia", "ES": "Spain", "SE": "Sweden"}
#: Code of each spelling in lower case.
EU_SPELLINGS = {s.lower(): code for code, name in EU_COUNTRIES.items() for s in (code, name)} | {"czech republic": "CZ"}


def with_region(df: DataFrame) -> DataFrame:
    """Adds ``region`` (eu, other or unknown) and, for the first, ``country_code``, from a free-text ``country``."""
    country = F.lower(T.trim_unicode(F.col("country")))
    code = F.create_map(*[F.lit(x) for pair in EU_SPELLINGS.items() for x in pair])[country]
    region = F.when(F.coalesce(country, F.lit("")) == "", "unknown").when(code.isNotNull(), "eu").otherwise("other")
    return df.withColumns({"region": region, "country_code": code})


def route_contacts_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Contacts written whole to one table per region, so that those of the European Union lie in a store of their own."""
    written, _ = publish(with_region(read_table(spark, root, "contacts")), "contacts_by_region", route_col="region")
    return written.select("contact_id", "region", "country_code")


def validated_emails(df: DataFrame, as_of: str = AS_OF, keep=()) -> DataFrame:
    """Valid subscribers with lower-cased email, invalid ones with the first failing reason; ``keep`` adds columns."""
    reason = C.email_rejection(F.col("email"))
    bad = reason.isNotNull()
    return df.select(
        "contact_id",
        F.when(bad, "invalid").otherwise("valid").alias("route"),
        F.when(~bad, F.lower("email")).alias("email"),
        F.col("email").alias("original_email"),
        reason.alias("rejection_reason"),
        F.when(bad, F.lit(as_of).cast("timestamp_ntz")).alias("rejected_at"),
        *keep,
    )


def validate_contact_emails(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers and invalid addresses, written with the rest of each contact."""
    rest = ["first_name", "last_name", "company", "country", "subscribed_at"]
    out, _ = publish(validated_emails(read_table(spark, root, "contacts"), keep=rest), "subscribers")
    return out.drop(*rest)


# --- inventory ------------------------------------------------------------------

STOCK_TEXT_COLUMNS = ["sku", "product_name", "category", "supplier", "warehouse_location"]


def trimmed_stock(df: DataFrame) -> DataFrame:
    return C.normalize_whitespace(df.select(*STOCK_TEXT_COLUMNS), STOCK_TEXT_COLUMNS)


def trim_stock_whitespace(spark: SparkSession, root: str) -> DataFrame:
    out, _ = publish(trimmed_stock(read_table(spark, root, "stock_list")), "inventory_trimmed", route_col=None)
    return out


# --- sales ----------------------------------------------------------------------

SALE_COLUMNS = ["sale_id", "product_name", "unit_price", "quantity", "discount_percent", "sale_date",
                "customer_age", "rating"]


def triaged_sales(df: DataFrame, as_of: str = AS_OF, as_of_date: str = AS_OF_DATE,
                  id_col: str = "sale_id", keep=()) -> DataFrame:
    """Rule violations, severity and destination per sale; rejected rows keep the source as JSON.

    ``keep`` adds columns of the sale.
    """
    rules = C.sale_rules(as_of_date)
    src = [F.col(c) for c in SALE_COLUMNS if c in df.columns]
    staged = df.withColumn("validation_errors", C.violated(rules)).withColumn(
        "severity", C.severity_of_count(C.violation_count(rules)))
    rejected = F.col("severity") != "none"
    return staged.select(
        id_col,
        C.severity_route(F.col("severity")).alias("route"),
        "severity",
        "validation_errors",
        F.when(rejected, F.array_join("validation_errors", ",")).alias("error_list"),
        F.when(rejected, T.json_of(*src)).alias("original_data"),
        F.when(rejected, F.lit(as_of).cast("timestamp_ntz")).alias("rejected_at"),
        *keep,
    )


def validate_sale_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Sales graded by their rule violations, written whole and apart by destination."""
    out, _ = publish(triaged_sales(read_table(spark, root, "sale_records"), keep=SALE_COLUMNS[1:]), "sales_validated")
    return out.drop(*SALE_COLUMNS[1:])


# --- articles -------------------------------------------------------------------

def article_tables(df: DataFrame) -> DataFrame:
    """Articles plus tag, category and relation link rows, as one tagged union.

    Every article unfolds into its own rows in one projection, so nothing is
    shuffled.  ``article_id`` must be unique, as links are only distinct within
    a row.
    """
    def row(kind: str, **values: Column) -> Column:
        types = {"title": "string", "author": "string", "value": "string", "related_article_id": "bigint"}
        return F.struct(F.lit(kind).alias("kind"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    def links(kind: str, items: Column, name: str = "value") -> Column:
        return F.transform(F.array_distinct(items), lambda x: row(kind, **{name: x}))

    related = F.filter(C.item_ids(C.split_items(F.col("related_ids"))), lambda x: x > 0)
    rows = F.concat(F.array(row("article", title=F.col("title"), author=F.col("author"))),
                    links("tag", C.split_items(F.col("tags"))), links("category", C.split_items(F.col("categories"))),
                    links("relation", related, "related_article_id"))
    return df.select("article_id", F.explode(rows).alias("r")).select(
        "r.kind", "article_id", "r.title", "r.author", "r.value", "r.related_article_id")


def normalize_article_lists(spark: SparkSession, root: str) -> DataFrame:
    out, _ = publish(article_tables(read_table(spark, root, "article_feed")), "articles", route_col="kind")
    return out


# --- wide orders ----------------------------------------------------------------

CUSTOMER_FIELDS = ["first_name", "last_name", "email", "phone", "address_line1", "address_line2", "city",
                   "state", "zip", "country", "created_at"]
PRODUCT_FIELDS = ["name", "description", "category", "subcategory", "unit_price", "cost", "brand"]
ORDER_FIELDS = ["date", "status", "total", "shipping_cost", "tax"]
SHIPPING_FIELDS = ["shipping_carrier", "shipping_tracking", "shipping_method", "estimated_delivery",
                   "actual_delivery"]


def wide_order_entities(df: DataFrame) -> dict[str, DataFrame]:
    """Customers, products and orders from their first wide row (smallest id), plus all line items.

    Each takes its own columns before rows are compared, so that only those are
    read and shuffled.
    """
    def first(key: str, *columns: Column | str) -> DataFrame:
        return keep_first(df.select(key, *columns, F.col("id").alias("source_id")), [key], ["source_id"])

    return {
        "customers": first("customer_id", *[F.col(f"customer_{c}").alias(c) for c in CUSTOMER_FIELDS]),
        "products": first("product_id", *[F.col(f"product_{c}").alias(c) for c in PRODUCT_FIELDS]),
        "orders": first("order_id", "customer_id", "order_date", *[F.col(f"order_{c}").alias(c) for c in ORDER_FIELDS[1:]],
                        *SHIPPING_FIELDS),
        "lines": df.select("id", "order_id", "product_id", "quantity", F.col("product_unit_price").alias("unit_price"), "line_total")}


def wide_order_summary(df: DataFrame) -> DataFrame:
    """One row per entity with its first wide row and whether its key has conflicting attributes."""
    def differs(c):
        return F.coalesce(F.min(c) != F.max(c), F.lit(False))

    customers = df.groupBy("customer_id").agg(F.min("id").alias("source_id"), differs("customer_email").alias("conflict"))
    products = df.groupBy("product_id").agg(F.min("id").alias("source_id"))
    orders = df.groupBy("order_id").agg(F.min("id").alias("source_id"), differs("customer_id").alias("conflict"))
    return (customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("entity_id"), "source_id", "conflict")
            .unionByName(products.select(F.lit("product").alias("kind"), F.col("product_id").alias("entity_id"),
                                         "source_id", F.lit(False).alias("conflict")))
            .unionByName(orders.select(F.lit("order").alias("kind"), F.col("order_id").alias("entity_id"),
                                       "source_id", "conflict"))
            .unionByName(df.select(F.lit("line").alias("kind"), F.col("id").alias("entity_id"),
                                   F.col("id").alias("source_id"), F.lit(False).alias("conflict"))))


#: Written table of each entity.
WIDE_ORDER_SINKS = {"customers": "customers_normalized", "products": "products_normalized", "orders": "orders_normalized",
                    "lines": "order_line_items"}


def normalize_wide_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the four entity tables and return the per-entity summary with conflict flags.

    The tables have few columns in common, so each reads its own ones from the
    export; that takes half the time of keeping whole rows for all of them.
    """
    wide = read_table(spark, root, "wide_orders")
    run_concurrently({name: (lambda n=name, t=table: publish(t, f"wide_{n}", route_col=None))
                      for name, table in wide_order_entities(wide).items()})
    return wide_order_summary(wide)


def fan_out_wide_orders(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Feed four normalized tables from one scan of the wide export; one row per table with its rows.

    The tables have lasting names below ``base`` (by default a fixed folder of
    the shared one).  One commit replaces all four, so ``current_table`` never
    gives tables of different runs.  Files of earlier runs stay until someone
    removes them.
    """
    base = base or f"{shared_root(spark)}/sluice/wide_orders"
    run, rows = f"run-{uuid.uuid4().hex[:12]}", {}

    def sink(entity: str, name: str):
        def write(wide: DataFrame) -> None:
            table = wide_order_entities(wide)[entity]
            rows[name] = publish(table, name, route_col=None, path=f"{base}/{run}/{name}", metrics={"rows": F.count(F.lit(1))})[1]["rows"]
        return write

    fan_out(read_table(spark, root, "wide_orders"), {name: sink(entity, name) for entity, name in WIDE_ORDER_SINKS.items()})
    commit(spark, base, committed(spark, base)[0] + 1, {name: [f"{run}/{name}"] for name in rows})
    return spark.createDataFrame(list(rows.items()), "sink string, rows bigint")


# --- refunds --------------------------------------------------------------------

def switch_payment_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments with refunds negated and other zero amounts flagged; the first case that holds applies."""
    typed = type_payments(read_table(spark, root, "payment_strings")).filter("route = 'typed'").select(
        "transaction_id", "amount", "transaction_date", "quantity", "is_refund", "customer_age", F.lit(None).cast("string").alias("flag"))
    return switch(typed, [(F.col("is_refund"), {"amount": (-F.col("amount")).cast("decimal(10,2)")}),
                          (F.col("amount") == 0, {"flag": F.lit("zero amount")})])


# Reference SQL (DuckDB dialect, tables as views).
VALIDATE_CONTACT_EMAILS_SQL = """
SELECT contact_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS route,
       CASE WHEN reason IS NULL THEN lower(email) END AS email, email AS original_email,
       reason AS rejection_reason,
       CASE WHEN reason IS NOT NULL THEN TIMESTAMP '2025-07-01 00:00:00' END AS rejected_at
FROM (SELECT contact_id, email,
        CASE WHEN email IS NULL OR email = '' THEN 'Email is empty or null'
             WHEN lower(email) IN ('n/a', 'none', 'null', '-', 'test') THEN 'Email is a placeholder value'
             WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')
               THEN 'Email does not match valid format pattern'
        END AS reason
      FROM contacts)
"""

REFERENCE_SQL = {"validate_contact_emails": VALIDATE_CONTACT_EMAILS_SQL}

DEDUPE_CUSTOMERS_SQL = """
SELECT row_id, customer_id, first_name, last_name, email, phone, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, lower(email) ORDER BY created_at ASC NULLS LAST, row_id) AS rn
  FROM customer_records) WHERE rn = 1
"""

NORMALIZE_WIDE_ORDERS_SQL = """
SELECT 'customer' AS kind, customer_id AS entity_id, min(id) AS source_id,
       count(DISTINCT customer_email) > 1 AS conflict FROM wide_orders GROUP BY customer_id
UNION ALL SELECT 'product', product_id, min(id), false FROM wide_orders GROUP BY product_id
UNION ALL SELECT 'order', order_id, min(id), count(DISTINCT customer_id) > 1 FROM wide_orders GROUP BY order_id
UNION ALL SELECT 'line', id, id, false FROM wide_orders
"""

REFERENCE_SQL.update({"dedupe_customers": DEDUPE_CUSTOMERS_SQL, "normalize_wide_orders": NORMALIZE_WIDE_ORDERS_SQL})


def _title_sql(c: str) -> str:
    """Title case split on U+0020 only, as the casing rules define it."""
    return f"array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"


NORMALIZE_CONTACT_CASING_SQL = f"""
SELECT contact_id, {_title_sql('first_name')} AS first_name, {_title_sql('last_name')} AS last_name,
       lower(email) AS email, {_title_sql('company')} AS company, upper(country) AS country
FROM contacts
"""

REFERENCE_SQL["normalize_contact_casing"] = NORMALIZE_CONTACT_CASING_SQL


TRIM_STOCK_WHITESPACE_SQL = "SELECT " + ", ".join(
    f"regexp_replace({T.trim_unicode_sql(c)}, '[\\t\\n\\r]+', ' ', 'g') AS {c}" for c in STOCK_TEXT_COLUMNS) + " FROM stock_list"

REFERENCE_SQL["trim_stock_whitespace"] = TRIM_STOCK_WHITESPACE_SQL


def payment_sql(payments: str = "payment_strings", keep: str = "") -> str:
    """SQL that types a table of payments; ``keep`` adds select items, each behind a comma."""
    from sluice.functions.dates import first_date_sql

    amount = "replace(replace(amount, '$', ''), ',', '')"
    return f"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_id, '-?[0-9]+') THEN TRY_CAST(transaction_id AS BIGINT) END AS tid,
    TRY_CAST(round(CASE WHEN regexp_full_match({amount}, '-?[0-9]+(\\.[0-9]+)?')
                        THEN TRY_CAST({amount} AS DECIMAL(38,18)) END, 2) AS DECIMAL(10,2)) AS amt
  FROM {payments}),
q AS (SELECT *, tid IS NOT NULL AND amt IS NOT NULL AS ok FROM p)
SELECT CASE WHEN ok THEN 'typed' ELSE 'rejected' END AS route,
  CASE WHEN ok THEN tid END AS transaction_id, CASE WHEN ok THEN amt END AS amount,
  CASE WHEN ok THEN coalesce(CAST({first_date_sql('transaction_date', STANDARD_DATE_FORMATS)} AS TIMESTAMP),
                             TIMESTAMP '2025-07-01 00:00:00') END AS transaction_date,
  CASE WHEN ok THEN coalesce(CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END, 0) END
    AS quantity,
  CASE WHEN ok THEN coalesce(lower(is_refund) IN ('true', '1', 'yes'), false) END AS is_refund,
  CASE WHEN ok THEN coalesce(CASE WHEN regexp_full_match(customer_age, '-?[0-9]+') THEN TRY_CAST(customer_age AS INTEGER) END, 0)
    END AS customer_age,
  CASE WHEN NOT ok THEN to_json({{'transaction_id': transaction_id, 'order_ref': order_ref, 'amount': amount,
      'transaction_date': transaction_date, 'quantity': quantity, 'is_refund': is_refund, 'customer_age': customer_age}}) END
    AS original_data,
  CASE WHEN NOT ok THEN 'Failed to parse one or more fields' END AS rejection_reason,
  CASE WHEN NOT ok THEN TIMESTAMP '2025-07-01 00:00:00' END AS rejected_at{keep}
FROM q
"""


FIX_PAYMENT_TYPES_SQL = payment_sql()
REFERENCE_SQL["fix_payment_types"] = FIX_PAYMENT_TYPES_SQL


def _article_sql() -> str:
    def items(col):
        return f"CASE WHEN {col} IS NULL OR {col} = '' THEN [] ELSE string_split({col}, ',') END"

    trimmed = T.trim_unicode_sql("x")
    return f"""
SELECT 'article' AS kind, article_id, title, author, CAST(NULL AS VARCHAR) AS value,
       CAST(NULL AS BIGINT) AS related_article_id FROM article_feed
UNION ALL
SELECT DISTINCT 'tag', article_id, NULL, NULL, {trimmed}, NULL FROM article_feed, unnest({items('tags')}) AS t(x)
UNION ALL
SELECT DISTINCT 'category', article_id, NULL, NULL, {trimmed}, NULL FROM article_feed, unnest({items('categories')}) AS t(x)
UNION ALL
SELECT DISTINCT 'relation', article_id, NULL, NULL, NULL, r FROM (
  SELECT article_id, coalesce(CASE WHEN regexp_full_match({trimmed}, '-?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END, 0) AS r
  FROM article_feed, unnest({items('related_ids')}) AS t(x)) WHERE r > 0
"""


NORMALIZE_ARTICLE_LISTS_SQL = _article_sql()
REFERENCE_SQL["normalize_article_lists"] = NORMALIZE_ARTICLE_LISTS_SQL


FAN_OUT_WIDE_ORDERS_SQL = """
SELECT 'customers_normalized' AS sink, count(*) AS rows FROM (SELECT DISTINCT customer_id FROM wide_orders)
UNION ALL SELECT 'products_normalized', count(*) FROM (SELECT DISTINCT product_id FROM wide_orders)
UNION ALL SELECT 'orders_normalized', count(*) FROM (SELECT DISTINCT order_id FROM wide_orders)
UNION ALL SELECT 'order_line_items', count(*) FROM wide_orders
"""

SWITCH_PAYMENT_REFUNDS_SQL = f"""
SELECT transaction_id, CAST(CASE WHEN is_refund THEN -amount ELSE amount END AS DECIMAL(10,2)) AS amount, transaction_date,
       quantity, is_refund, customer_age, CASE WHEN NOT is_refund AND amount = 0 THEN 'zero amount' END AS flag
FROM ({FIX_PAYMENT_TYPES_SQL}) WHERE route = 'typed'
"""

REFERENCE_SQL.update({"fan_out_wide_orders": FAN_OUT_WIDE_ORDERS_SQL, "switch_payment_refunds": SWITCH_PAYMENT_REFUNDS_SQL})


AUDIT_CASE_FLAGS_SQL = f"""
SELECT n.contact_id, n.first_name, n.last_name, n.email, n.company, n.country,
       struct_pack({", ".join(f"{c} := coalesce(n.{c} <> r.{c}, false)" for c in CONTACT_COLUMNS[1:])}) AS normalization_applied
FROM ({NORMALIZE_CONTACT_CASING_SQL}) n JOIN contacts r USING (contact_id)
"""

ROUTE_CONTACTS_BY_REGION_SQL = f"""
WITH spellings(spelling, code) AS (VALUES {", ".join(f"('{s}', '{code}')" for s, code in EU_SPELLINGS.items())}),
c AS (SELECT contact_id, lower({T.trim_unicode_sql('country')}) AS country FROM contacts)
SELECT contact_id, CASE WHEN country IS NULL OR country = '' THEN 'unknown' WHEN code IS NULL THEN 'other' ELSE 'eu' END AS region,
       code AS country_code
FROM c LEFT JOIN spellings ON country = spelling
"""

REFERENCE_SQL.update({"audit_case_flags": AUDIT_CASE_FLAGS_SQL, "route_contacts_by_region": ROUTE_CONTACTS_BY_REGION_SQL})
