"""Contract enforcement jobs for the cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import constraints as K
from sluice.operators.keys import left_join_by_key, nulls_last
from sluice.plans import AS_OF_DATE
from sluice.plans.cleaning import wide_order_entities
from sluice.sources.sinks import publish
from sluice.sources.tables import broadcast_if_small, read_table


def sale_contract(as_of_date: str = AS_OF_DATE) -> list:
    """Column contract of the validated-sales table, in reporting order."""
    c = F.col
    return [
        K.not_null("sale_id"), K.not_null("product_name"),
        K.fails("product_name_length", F.length("product_name") > 200),
        K.not_null("unit_price"), K.fails("unit_price_min", c("unit_price") < 0),
        K.not_null("quantity"), K.fails("quantity_min", c("quantity") <= 0),
        K.fails("discount_range", (c("discount_percent") < 0) | (c("discount_percent") > 100)),
        K.not_null("sale_date"), K.fails("sale_date_max", c("sale_date") > F.lit(as_of_date).cast("date")),
        K.fails("customer_age_range", (c("customer_age") < 1) | (c("customer_age") > 120)),
        K.fails("rating_range", (c("rating") < 1) | (c("rating") > 5)),
    ]


def check_sale_columns(spark: SparkSession, root: str) -> DataFrame:
    """Not-null, length and range constraints of sales; passing and failing rows written apart."""
    sales = read_table(spark, root, "sale_records")
    written, _ = publish(K.check_columns(sales, sale_contract(), sales.columns), "sales_contract", route_col="passed")
    return written.select("sale_id", "passed", "violations")


def check_customer_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Primary key on customer_id and unique email; the first row by created_at, row_id wins."""
    df = read_table(spark, root, "customer_records")
    order = nulls_last(F.col("created_at")) + [F.col("row_id")]
    return K.check_unique(df, {"duplicate_customer_id": "customer_id", "duplicate_email": "email"}, order,
                          ["row_id", "customer_id", "email"])


def check_order_references(spark: SparkSession, root: str) -> DataFrame:
    """Order foreign keys to customers and products; NULL keys pass."""
    orders = read_table(spark, root, "order_feed", ["order_id", "customer_id", "product_id"])
    customers = read_table(spark, root, "customer_records", ["customer_id"])
    products = broadcast_if_small(read_table(spark, root, "product_catalog", ["product_id"]))
    return K.check_references(orders, {"customer_id": ("customer_fk", customers),
                                       "product_id": ("product_fk", products)}, ["order_id"])


def ruled(entities: DataFrame, broken: Column, parent_ok: Column | None = None) -> DataFrame:
    """Adds ``passed`` and ``reason``: an own rule broken, else a parent rejected or absent."""
    reason = F.when(F.coalesce(broken, F.lit(False)), "own")
    if parent_ok is not None:
        reason = reason.when(~F.coalesce(parent_ok, F.lit(False)), "parent_rejected")
    return entities.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())


def enforce_wide_order_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Checks the entities of the wide export, parents first: a rejected or absent parent rejects its children.

    Each entity table is written whole, passing and rejected rows apart, before
    its children are checked against it.
    """
    tables = wide_order_entities(read_table(spark, root, "wide_orders"))
    c = F.col

    def written(kind: str, checked: DataFrame) -> DataFrame:
        return publish(checked, f"wide_{kind}_checked", route_col="passed")[0]

    def outcome_of(parents: DataFrame, key: str, name: str) -> DataFrame:
        return parents.select(key, c("passed").alias(name))

    customers = written("customer", ruled(tables["customers"], c("first_name").isNull() | c("last_name").isNull() | c("email").isNull()))
    products = written("product", ruled(tables["products"], c("name").isNull()))
    orders = left_join_by_key(tables["orders"], outcome_of(customers, "customer_id", "customer_ok"), "customer_id")
    orders = written("order", ruled(orders, c("customer_id").isNull() | c("order_date").isNull(), c("customer_ok")).drop("customer_ok"))
    lines = left_join_by_key(tables["lines"], outcome_of(orders, "order_id", "order_ok"), "order_id")
    lines = left_join_by_key(lines, outcome_of(products, "product_id", "product_ok"), "product_id")
    broken = c("order_id").isNull() | c("product_id").isNull() | c("quantity").isNull() | (c("quantity") <= 0)
    lines = written("line", ruled(lines, broken, c("order_ok") & c("product_ok")).drop("order_ok", "product_ok"))

    out = None
    for kind, key, table in (("customer", "customer_id", customers), ("product", "product_id", products),
                             ("order", "order_id", orders), ("line", "id", lines)):
        part = table.select(F.lit(kind).alias("kind"), c(key).alias("entity_id"), "passed", "reason")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect, tables as views).
CHECK_ORDER_REFERENCES_SQL = """
SELECT order_id, len(v) = 0 AS passed, v AS violations FROM (
  SELECT order_id, list_filter([
      CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN
               (SELECT customer_id FROM customer_records WHERE customer_id IS NOT NULL) THEN 'customer_fk' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN
               (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) THEN 'product_fk' END],
      lambda x: x IS NOT NULL) AS v
  FROM order_feed)
"""

REFERENCE_SQL = {"check_order_references": CHECK_ORDER_REFERENCES_SQL}

CHECK_CUSTOMER_UNIQUENESS_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM customer_records),
ranked AS (
  SELECT row_id, customer_id, email,
         row_number() OVER (PARTITION BY customer_id ORDER BY created_at NULLS LAST, row_id, rid) AS rn_id,
         row_number() OVER (PARTITION BY email ORDER BY created_at NULLS LAST, row_id, rid) AS rn_email
  FROM numbered)
SELECT row_id, customer_id, email, len(v) = 0 AS passed, v AS violations FROM (
  SELECT row_id, customer_id, email,
         list_filter([CASE WHEN rn_id > 1 THEN 'duplicate_customer_id' END,
                      CASE WHEN email IS NOT NULL AND rn_email > 1 THEN 'duplicate_email' END],
                     lambda x: x IS NOT NULL) AS v
  FROM ranked)
"""

CHECK_SALE_COLUMNS_SQL = """
SELECT sale_id, len(v) = 0 AS passed, v AS violations FROM (
  SELECT sale_id, list_filter([
      CASE WHEN sale_id IS NULL THEN 'sale_id_not_null' END,
      CASE WHEN product_name IS NULL THEN 'product_name_not_null' END,
      CASE WHEN length(product_name) > 200 THEN 'product_name_length' END,
      CASE WHEN unit_price IS NULL THEN 'unit_price_not_null' END,
      CASE WHEN unit_price < 0 THEN 'unit_price_min' END,
      CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
      CASE WHEN quantity <= 0 THEN 'quantity_min' END,
      CASE WHEN discount_percent < 0 OR discount_percent > 100 THEN 'discount_range' END,
      CASE WHEN sale_date IS NULL THEN 'sale_date_not_null' END,
      CASE WHEN sale_date > DATE '2025-07-01' THEN 'sale_date_max' END,
      CASE WHEN customer_age < 1 OR customer_age > 120 THEN 'customer_age_range' END,
      CASE WHEN rating < 1 OR rating > 5 THEN 'rating_range' END], lambda x: x IS NOT NULL) AS v
  FROM sale_records)
"""

REFERENCE_SQL.update({"check_customer_uniqueness": CHECK_CUSTOMER_UNIQUENESS_SQL, "check_sale_columns": CHECK_SALE_COLUMNS_SQL})

ENFORCE_WIDE_ORDER_CONTRACTS_SQL = """
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id) AS rc,
            row_number() OVER (PARTITION BY product_id ORDER BY id) AS rp,
            row_number() OVER (PARTITION BY order_id ORDER BY id) AS ro
  FROM wide_orders),
cust AS (SELECT customer_id AS k, customer_first_name IS NULL OR customer_last_name IS NULL OR customer_email IS NULL AS own
         FROM firsts WHERE rc = 1),
prod AS (SELECT product_id AS k, product_name IS NULL AS own FROM firsts WHERE rp = 1),
ord AS (SELECT f.order_id AS k, f.customer_id IS NULL OR f.order_date IS NULL AS own, coalesce(NOT c.own, false) AS parent_ok
        FROM firsts f LEFT JOIN cust c ON f.customer_id = c.k WHERE f.ro = 1),
line AS (SELECT w.id AS k, w.order_id IS NULL OR w.product_id IS NULL OR w.quantity IS NULL OR w.quantity <= 0 AS own,
                coalesce(NOT o.own AND o.parent_ok, false) AND coalesce(NOT p.own, false) AS parent_ok
         FROM wide_orders w LEFT JOIN ord o ON w.order_id = o.k LEFT JOIN prod p ON w.product_id = p.k)
SELECT 'customer' AS kind, k AS entity_id, NOT own AS passed, CASE WHEN own THEN 'own' END AS reason FROM cust
UNION ALL SELECT 'product', k, NOT own, CASE WHEN own THEN 'own' END FROM prod
UNION ALL SELECT 'order', k, NOT own AND parent_ok, CASE WHEN own THEN 'own' WHEN NOT parent_ok THEN 'parent_rejected' END FROM ord
UNION ALL SELECT 'line', k, NOT own AND parent_ok, CASE WHEN own THEN 'own' WHEN NOT parent_ok THEN 'parent_rejected' END FROM line
"""

REFERENCE_SQL["enforce_wide_order_contracts"] = ENFORCE_WIDE_ORDER_CONTRACTS_SQL

