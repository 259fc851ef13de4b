"""Declared schemas of the raw tables the cleaning jobs read.

Raw tables are always read with these schemas, never with an inferred one, so
a file whose columns or types drift is noticed instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_TABLE_DDL = {
    "product_catalog": "product_id bigint, product_name string, price decimal(10,2)",
    "customer_records": "row_id bigint, customer_id bigint, first_name string, last_name string, "
                        "email string, phone string, created_at timestamp_ntz",
    "order_feed": "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date timestamp_ntz",
    "payment_strings": "transaction_id string, order_ref string, amount string, transaction_date string, "
                       "quantity string, is_refund string, customer_age string",
    "contacts": "contact_id bigint, first_name string, last_name string, email string, company string, "
                "country string, subscribed_at timestamp_ntz",
    "stock_list": "sku string, product_name string, category string, supplier string, warehouse_location string",
    "sale_records": "sale_id bigint, product_name string, unit_price decimal(10,2), quantity int, "
                    "discount_percent decimal(5,2), sale_date date, customer_age int, rating decimal(3,1)",
    "article_feed": "article_id bigint, title string, author string, tags string, categories string, related_ids string",
    "event_schedule": "event_id bigint, event_name string, start_date string, end_date string, "
                      "registration_deadline string",
    "wide_orders": "id bigint, customer_id bigint, customer_first_name string, customer_last_name string, "
                   "customer_email string, customer_phone string, customer_address_line1 string, "
                   "customer_address_line2 string, customer_city string, customer_state string, "
                   "customer_zip string, customer_country string, customer_created_at timestamp_ntz, "
                   "order_id bigint, order_date timestamp_ntz, order_status string, order_total decimal(10,2), "
                   "order_shipping_cost decimal(10,2), order_tax decimal(10,2), product_id bigint, "
                   "product_name string, product_description string, product_category string, "
                   "product_subcategory string, product_unit_price decimal(10,2), product_cost decimal(10,2), "
                   "product_brand string, quantity int, line_total decimal(10,2), shipping_carrier string, "
                   "shipping_tracking string, shipping_method string, estimated_delivery date, actual_delivery date",
    "audit_trail": "log_id bigint, user_id bigint, action_type string, resource_type string, resource_id bigint, "
                   "ip_address string, user_agent string, created_at timestamp_ntz, session_id string, status string",
    "log_lines": "line_id bigint, source string, received_at timestamp, value string",
}

RAW_TABLES = list(RAW_TABLE_DDL)


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_TABLE_DDL[name])
