"""Enrichment and grouping jobs: catalog lookups, customer order lists, audit sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.enrich import lookup, nest
from sluice.sources.files import read_files, write_files
from sluice.sources.tables import new_run_dir, read_table


def enrich_orders_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its product's name and price, or a fallback when the product is unknown."""
    orders = read_table(spark, root, "order_feed", ["order_id", "product_id"])
    catalog = read_table(spark, root, "product_catalog", ["product_id", "product_name", "price"])
    out = lookup(orders, catalog, "product_id", ["product_name", "price"],
                 defaults={"product_name": "unknown product", "price": None}, found="product_known")
    return out.select("order_id", "product_id", "product_name", F.col("price").cast("decimal(10,2)"), "product_known")


ORDER_FIELDS = ["order_id", "product_id", "quantity", "order_date"]


def attach_orders_to_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with the list of its orders, sorted by date (NULL last) then id."""
    customers = read_table(spark, root, "customer_records", ["customer_id"]).filter(
        F.col("customer_id").isNotNull()).distinct()
    orders = read_table(spark, root, "order_feed", ["customer_id", *ORDER_FIELDS]).filter(F.col("customer_id").isNotNull())
    order = [F.col("order_date").isNull(), F.col("order_date"), F.col("order_id")]
    lists = nest(orders, "customer_id", ORDER_FIELDS, order, "orders")
    out = customers.join(lists, "customer_id", "left")
    empty = F.array().cast(lists.schema["orders"].dataType)
    orders_col = F.coalesce(F.col("orders"), empty)
    return out.select("customer_id", orders_col.alias("orders"), F.size(orders_col).cast("bigint").alias("n_orders"))


EVENT_FIELDS = ["log_id", "action_type", "status", "created_at"]


def group_audit_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Per session: events in time order, counts, failures, span and user."""
    df = read_table(spark, root, "audit_trail", ["session_id", "user_id", *EVENT_FIELDS]).filter(
        F.col("session_id").isNotNull())
    stats = df.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n_events"),
        F.count_if(~F.coalesce(F.col("status") == "success", F.lit(False))).alias("n_failures"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.collect_list(F.struct(F.struct(F.col("created_at").alias("a"), F.col("log_id").alias("b")).alias("k"),
                                F.struct(*EVENT_FIELDS).alias("p"))).alias("_items"))
    return stats.select("session_id", "user_id", "n_events", "n_failures", "first_at", "last_at",
                        F.transform(F.array_sort("_items"), lambda x: x["p"]).alias("events"))


#: Fields of an order document's parts, with their columns in the wide export.
DOCUMENT_CUSTOMER = {c: f"customer_{c}" for c in ("first_name", "last_name", "email", "country")}
DOCUMENT_SHIPPING = {c: f"shipping_{c}" for c in ("carrier", "method", "tracking")}
DOCUMENT_LINE = {"id": "id", "product_id": "product_id", "product_name": "product_name", "quantity": "quantity",
                 "unit_price": "product_unit_price", "line_total": "line_total"}


def order_documents(wide: DataFrame) -> DataFrame:
    """One nested document per order: customer, shipping, lines by id, and totals of the lines with 10 percent on top.

    Different orders share order ids, so customer and date are part of the key.
    What belongs to the whole order comes from its first line; no shipping
    data at all gives NULL.
    """
    part = lambda fields: F.struct(*(F.col(column).alias(name) for name, column in fields.items()))
    shipped = F.coalesce(*DOCUMENT_SHIPPING.values()).isNotNull()
    head = F.struct("id", F.col("order_status").alias("status"), part(DOCUMENT_CUSTOMER).alias("customer"),
                    F.when(shipped, part(DOCUMENT_SHIPPING)).alias("shipping"))
    key = ["order_id", "customer_id", "order_date"]
    orders = wide.groupBy(*key).agg(F.min(head).alias("head"), F.array_sort(F.collect_list(part(DOCUMENT_LINE))).alias("lines"),
                                    F.sum("line_total").cast("decimal(20,2)").alias("items_total"))
    return orders.select(*key, "head.status", "head.customer", "head.shipping", "lines", "items_total",
                         F.round(F.col("items_total") * F.lit("1.1").cast("decimal(2,1)"), 2).cast("decimal(20,2)").alias("order_total"))


def build_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """The order documents, written as JSON with one per line and read back."""
    documents = order_documents(read_table(spark, root, "wide_orders"))
    path = new_run_dir(spark, "order_documents")
    write_files(documents, path, "json")
    return read_files(spark, [(path, "json")], documents.schema).drop("format", "file")


# Reference SQL (DuckDB dialect, tables as views) stating what the lookup returns.
ENRICH_ORDERS_WITH_PRODUCTS_SQL = """
SELECT o.order_id, o.product_id, coalesce(c.product_name, 'unknown product') AS product_name,
       CAST(c.price AS DECIMAL(10,2)) AS price, c.product_id IS NOT NULL AS product_known
FROM order_feed o
LEFT JOIN (SELECT product_id, min(product_name) AS product_name,
                  first(price ORDER BY product_name, price) AS price
           FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id) c
  ON o.product_id = c.product_id
"""

REFERENCE_SQL = {"enrich_orders_with_products": ENRICH_ORDERS_WITH_PRODUCTS_SQL}

ATTACH_ORDERS_TO_CUSTOMERS_SQL = """
SELECT c.customer_id, coalesce(o.orders, []) AS orders, CAST(len(coalesce(o.orders, [])) AS BIGINT) AS n_orders
FROM (SELECT DISTINCT customer_id FROM customer_records WHERE customer_id IS NOT NULL) c
LEFT JOIN (
  SELECT customer_id,
         list({'order_id': order_id, 'product_id': product_id, 'quantity': quantity, 'order_date': order_date}
              ORDER BY order_date NULLS LAST, order_id) AS orders
  FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id) o USING (customer_id)
"""

GROUP_AUDIT_BY_SESSION_SQL = """
SELECT session_id, min(user_id) AS user_id, count(*) AS n_events,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS n_failures,
       min(created_at) AS first_at, max(created_at) AS last_at,
       list({'log_id': log_id, 'action_type': action_type, 'status': status, 'created_at': created_at}
            ORDER BY created_at, log_id) AS events
FROM audit_trail WHERE session_id IS NOT NULL GROUP BY session_id
"""

REFERENCE_SQL.update({"attach_orders_to_customers": ATTACH_ORDERS_TO_CUSTOMERS_SQL, "group_audit_by_session": GROUP_AUDIT_BY_SESSION_SQL})


BUILD_ORDER_DOCUMENTS_SQL = """
SELECT order_id, customer_id, order_date, first(order_status ORDER BY id) AS status,
  first({'first_name': customer_first_name, 'last_name': customer_last_name, 'email': customer_email, 'country': customer_country} ORDER BY id) AS customer,
  first(CASE WHEN coalesce(shipping_carrier, shipping_method, shipping_tracking) IS NOT NULL
        THEN {'carrier': shipping_carrier, 'method': shipping_method, 'tracking': shipping_tracking} END ORDER BY id) AS shipping,
  list({'id': id, 'product_id': product_id, 'product_name': product_name, 'quantity': quantity, 'unit_price': product_unit_price,
        'line_total': line_total} ORDER BY id) AS lines,
  CAST(sum(line_total) AS DECIMAL(20,2)) AS items_total, CAST(round(sum(line_total) * 1.1, 2) AS DECIMAL(20,2)) AS order_total
FROM wide_orders GROUP BY order_id, customer_id, order_date
"""

REFERENCE_SQL["build_order_documents"] = BUILD_ORDER_DOCUMENTS_SQL
