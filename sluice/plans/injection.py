"""Test-data jobs: corrupt clean tables reproducibly, and check the cleaners undo it.

The injectors run over whole tables as single projections.  The round-trip
jobs feed an injector's output through the matching cleaner and count, per
spelling, how many values come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import STANDARD_DATE_FORMATS, first_date
from sluice.functions.draws import composite_key, draw
from sluice.operators import clean as C
from sluice.operators import inject as G
from sluice.operators.keys import keep_first
from sluice.plans.cleaning import triaged_sales
from sluice.sources.tables import broadcast_if_small, read_table

SEED = 42


def inject_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return G.exact_duplicates(read_table(spark, root, "orders", spread=True), "o_orderkey", SEED, 0.1)


def inject_orphans(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"], spread=True)
    return G.orphan_keys(orders, "o_orderkey", "o_custkey", SEED, 0.3)


def string_typed_orders(spark: SparkSession, root: str, with_choices: bool = False) -> DataFrame:
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_totalprice", "o_orderdate", "o_orderstatus"], spread=True)
    out = G.string_types(orders.withColumn("amount", F.col("o_totalprice")).withColumn("order_date", F.col("o_orderdate")),
                         "o_orderkey", "amount", "order_date", F.col("o_orderstatus") == "F", SEED, with_choices)
    return out.withColumnRenamed("_flag", "is_final")


def inject_string_types(spark: SparkSession, root: str) -> DataFrame:
    return string_typed_orders(spark, root).select("o_orderkey", "amount", "order_date", "is_final")


def inject_nulls(spark: SparkSession, root: str) -> DataFrame:
    rates = {"c_name": 0.10, "c_nationkey": 0.15, "c_acctbal": 0.20, "c_mktsegment": 0.25}
    df = read_table(spark, root, "customer", ["c_custkey", *rates], spread=True)
    return G.nulls(df, "c_custkey", rates, SEED)


def inject_entity_duplicates(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "customer", ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"], spread=True)
    return G.entity_duplicates(df, "c_custkey", SEED, 0.5, 3)


def inject_date_formats(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "orders", ["o_orderkey", "o_orderdate"], spread=True).withColumn("order_date", F.col("o_orderdate"))
    return G.date_spellings(df, "o_orderkey", "order_date", seed=SEED).select("o_orderkey", "order_date", "format_index")


def inject_casing(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "customer", ["c_custkey", "c_name", "c_mktsegment"], spread=True)
    return G.casing(df, "c_custkey", ["c_name", "c_mktsegment"], SEED)


def inject_whitespace(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "part", ["p_partkey", "p_name", "p_brand", "p_type"], spread=True)
    return G.whitespace(df, "p_partkey", ["p_name", "p_brand", "p_type"], SEED, 0.4)


def inject_bad_emails(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "customer", ["c_custkey", "c_name"], spread=True)
    base = F.concat(F.regexp_replace(F.lower("c_name"), "[^a-z0-9]", ""), F.lit("@example.test"))
    return G.bad_emails(df, "c_custkey", base, SEED, 0.3).select("c_custkey", "email", "kind")


def lineitem_key() -> F.Column:
    """The line-item row key: order, line number, part, supplier and ship date."""
    return composite_key(F.col("l_orderkey"), F.col("l_linenumber"), F.col("l_partkey"), F.col("l_suppkey"),
                         F.to_date("l_shipdate").cast("string"))


def sales_from_lineitems(lineitem: DataFrame, as_of_date: str = "2002-01-01", seed=SEED, rate: float = 0.2) -> DataFrame:
    """Derive one sale per line item and give a share of them one rule violation."""
    k = lineitem_key()
    price = F.round(F.try_divide(F.col("l_extendedprice"), F.col("l_quantity")).cast("decimal(38,10)"), 2).cast("decimal(10,2)")
    sales = lineitem.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", F.to_date("l_shipdate").alias("ship_date"),
        price.alias("unit_price"), F.col("l_quantity").cast("int").alias("quantity"),
        F.round((F.col("l_discount") * 100).cast("decimal(38,10)"), 2).cast("decimal(5,2)").alias("discount_percent"),
        F.to_date("l_shipdate").alias("sale_date"),
        (18 + F.floor(draw(seed, "age", k) * 70)).cast("int").alias("customer_age"),
        ((10 + F.floor(draw(seed, "rating", k) * 41)) / 10).cast("decimal(3,1)").alias("rating"),
        k.alias("_key"))
    return G.out_of_range(sales, F.col("_key"), as_of_date, seed, rate).drop("_key")


def inject_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    cols = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount",
            "l_shipdate"]
    return sales_from_lineitems(read_table(spark, root, "lineitem", cols, spread=True))


def lineitem_sales_triage_counts(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end: derive sales, inject violations, validate, grade and count per destination."""
    as_of_date = "2002-01-01"
    cols = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount",
            "l_shipdate"]
    sales = sales_from_lineitems(read_table(spark, root, "lineitem", cols, spread=True), as_of_date)
    graded = triaged_sales(sales, f"{as_of_date} 00:00:00", as_of_date, id_col="l_orderkey")
    return graded.groupBy("route", "severity").agg(F.count(F.lit(1)).alias("rows"))


def inject_delimited_lists(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "part", ["p_partkey", "p_name", "p_type"], spread=True)
    return G.delimited_lists(df, "p_partkey", "p_name", "p_type", SEED).select("p_partkey", "tags", "categories", "related_ids")


def inject_special_text(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "customer", ["c_custkey", "c_name"], spread=True)
    return G.special_text(df, "c_custkey", "c_name", SEED, 0.3)


def inject_padded_keys(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"], spread=True)
    return G.padded_keys(df, "o_orderkey", "o_custkey", "custkey_str", SEED, 0.4, 10).select("o_orderkey", "custkey_str", "padded")


def denormalized_orders(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame,
                        part: DataFrame) -> DataFrame:
    """Flatten line items with order, customer, nation and part; a missing match never drops a line."""
    wide = (lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"], "left")
            .join(customer, F.col("o_custkey") == customer["c_custkey"], "left")
            .join(broadcast_if_small(nation, 10_000), F.col("c_nationkey") == nation["n_nationkey"], "left")
            .join(part, lineitem["l_partkey"] == part["p_partkey"], "left"))
    unit = F.round(F.col("p_retailprice").cast("decimal(38,10)"), 2).cast("decimal(10,2)")
    qty = F.col("l_quantity").cast("int")
    line_total = (unit * qty).cast("decimal(12,2)")
    return wide.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate", "o_custkey", "o_orderdate",
        "o_orderstatus", "c_name", "c_mktsegment", "n_name", "p_name", "p_brand", unit.alias("unit_price"),
        qty.alias("quantity"), line_total.alias("line_total"),
        F.round(line_total * F.lit(1.1).cast("decimal(2,1)"), 2).cast("decimal(12,2)").alias("order_total"),
        F.round(line_total * F.lit(0.08).cast("decimal(3,2)"), 2).cast("decimal(12,2)").alias("order_tax"))


def _star(spark: SparkSession, root: str):
    return (read_table(spark, root, "lineitem", ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate", "l_quantity"]),
            read_table(spark, root, "orders", ["o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus"]),
            read_table(spark, root, "customer", ["c_custkey", "c_name", "c_mktsegment", "c_nationkey"]),
            read_table(spark, root, "nation", ["n_nationkey", "n_name"]),
            read_table(spark, root, "part", ["p_partkey", "p_name", "p_brand", "p_retailprice"]))


def denormalize_orders(spark: SparkSession, root: str) -> DataFrame:
    return denormalized_orders(*_star(spark, root))


def roundtrip_string_types(spark: SparkSession, root: str) -> DataFrame:
    """Per field and spelling: how many injected strings parse back to the original value."""
    df = string_typed_orders(spark, root, with_choices=True)
    p = F.round(F.col("o_totalprice").cast("decimal(38,10)"), 2)
    amount_back = C.parse_amount(F.col("amount"))
    expected_amount = F.when(F.col("amount_spelling") == 3, F.round(p, 0)).otherwise(p)
    date_back = first_date(F.col("order_date"), STANDARD_DATE_FORMATS)
    flag_back = C.parse_boolean(F.col("is_final"))
    checks = df.select(F.explode(F.array(
        F.struct(F.lit("amount").alias("field"), F.col("amount_spelling").alias("spelling"),
                 F.coalesce(amount_back == expected_amount, F.lit(False)).alias("ok")),
        F.struct(F.lit("order_date").alias("field"), F.col("date_spelling").alias("spelling"),
                 F.coalesce(date_back == F.to_date("o_orderdate"), F.lit(False)).alias("ok")),
        F.struct(F.lit("is_final").alias("field"), F.col("flag_spelling").alias("spelling"),
                 (flag_back == F.coalesce(F.col("o_orderstatus") == "F", F.lit(False))).alias("ok")),
    )).alias("c")).select("c.*")
    return checks.groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("rows"), F.count_if("ok").alias("recovered"))


def roundtrip_wide_orders(spark: SparkSession, root: str) -> DataFrame:
    """Normalize the denormalized table again and count entities equal to their source rows."""
    lineitem, orders, customer, nation, part = _star(spark, root)
    wide = denormalized_orders(lineitem, orders, customer, nation, part)
    got_orders = keep_first(wide.filter(F.col("o_orderdate").isNotNull()), ["l_orderkey"],
                            [F.col("l_linenumber"), F.col("l_partkey")])
    o = got_orders.join(orders, got_orders["l_orderkey"] == orders["o_orderkey"], "left")
    o_match = (F.col("o_custkey").eqNullSafe(orders["o_custkey"]) & F.col("o_orderdate").eqNullSafe(orders["o_orderdate"])
               & F.col("o_orderstatus").eqNullSafe(orders["o_orderstatus"]))
    got_orders = got_orders.select("l_orderkey", F.col("o_custkey").alias("x_custkey"),
                                   F.col("o_orderdate").alias("x_orderdate"), F.col("o_orderstatus").alias("x_status"))
    o = got_orders.join(orders, got_orders["l_orderkey"] == orders["o_orderkey"], "left")
    o_match = (F.col("x_custkey").eqNullSafe(F.col("o_custkey")) & F.col("x_orderdate").eqNullSafe(F.col("o_orderdate"))
               & F.col("x_status").eqNullSafe(F.col("o_orderstatus")) & F.col("o_orderkey").isNotNull())
    got_parts = keep_first(wide.filter(F.col("p_name").isNotNull()).select("l_partkey", "p_name", "p_brand"),
                           ["l_partkey"], [F.col("p_name"), F.col("p_brand")])
    got_parts = got_parts.select("l_partkey", F.col("p_name").alias("x_name"), F.col("p_brand").alias("x_brand"))
    pj = got_parts.join(part, got_parts["l_partkey"] == part["p_partkey"], "left")
    p_match = (F.col("x_name").eqNullSafe(F.col("p_name")) & F.col("x_brand").eqNullSafe(F.col("p_brand"))
               & F.col("p_partkey").isNotNull())
    return (o.agg(F.lit("order").alias("kind"), F.count(F.lit(1)).alias("entities"), F.count_if(o_match).alias("matching"))
            .unionByName(pj.agg(F.lit("part").alias("kind"), F.count(F.lit(1)).alias("entities"),
                                F.count_if(p_match).alias("matching"))))


# Reference SQL (DuckDB dialect, tables as views).  u(S) is the draw rule:
# the first 15 hex digits of md5('42:S:' || key) as an integer, over 16^15.
INJECT_EXACT_DUPLICATES_SQL = """
SELECT o.* FROM orders o, range(CASE WHEN CAST(('0x' || substr(md5('42:dup:' || CAST(o_orderkey AS VARCHAR)), 1, 15))
                                     AS BIGINT) / 1152921504606846976.0 < 0.1 THEN 2 ELSE 1 END)
"""

INJECT_ORPHANS_SQL = """
SELECT o_orderkey,
       CASE WHEN u < 0.3 THEN 900000000 + CAST(floor(v * 100000) AS BIGINT) ELSE o_custkey END AS o_custkey,
       u < 0.3 AS orphaned
FROM (SELECT o_orderkey, o_custkey,
        CAST(('0x' || substr(md5('42:orphan:' || CAST(o_orderkey AS VARCHAR)), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u,
        CAST(('0x' || substr(md5('42:orphan_value:' || CAST(o_orderkey AS VARCHAR)), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS v
      FROM orders)
"""

INJECT_NULLS_SQL = """
SELECT c_custkey,
  CASE WHEN CAST(('0x' || substr(md5('42:null_c_name:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT)
            / 1152921504606846976.0 >= 0.10 THEN c_name END AS c_name,
  CASE WHEN CAST(('0x' || substr(md5('42:null_c_nationkey:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT)
            / 1152921504606846976.0 >= 0.15 THEN c_nationkey END AS c_nationkey,
  CASE WHEN CAST(('0x' || substr(md5('42:null_c_acctbal:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT)
            / 1152921504606846976.0 >= 0.20 THEN c_acctbal END AS c_acctbal,
  CASE WHEN CAST(('0x' || substr(md5('42:null_c_mktsegment:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT)
            / 1152921504606846976.0 >= 0.25 THEN c_mktsegment END AS c_mktsegment
FROM customer
"""

INJECT_PADDED_KEYS_SQL = """
SELECT o_orderkey,
       CASE WHEN pad THEN lpad(CAST(o_custkey AS VARCHAR), 10, '0') ELSE CAST(o_custkey AS VARCHAR) END AS custkey_str,
       coalesce(pad, false) AS padded
FROM (SELECT o_orderkey, o_custkey,
        CAST(('0x' || substr(md5('42:pad:' || CAST(o_orderkey AS VARCHAR)), 1, 15)) AS BIGINT) / 1152921504606846976.0 < 0.4
        AND length(CAST(o_custkey AS VARCHAR)) < 10 AS pad
      FROM orders)
"""

REFERENCE_SQL = {
    "inject_exact_duplicates": INJECT_EXACT_DUPLICATES_SQL,
    "inject_orphans": INJECT_ORPHANS_SQL,
    "inject_nulls": INJECT_NULLS_SQL,
    "inject_padded_keys": INJECT_PADDED_KEYS_SQL,
}


def dirty_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The whole dirty dataset, derived from the clean tables by the injectors: one table per defect class."""
    return {
        "orders_exact_duplicates": inject_exact_duplicates(spark, root),
        "orders_orphan_keys": inject_orphans(spark, root),
        "orders_string_types": inject_string_types(spark, root),
        "customers_nulls": inject_nulls(spark, root),
        "customers_entity_duplicates": inject_entity_duplicates(spark, root),
        "orders_date_formats": inject_date_formats(spark, root),
        "customers_casing": inject_casing(spark, root),
        "parts_whitespace": inject_whitespace(spark, root),
        "customers_bad_emails": inject_bad_emails(spark, root),
        "sales_out_of_range": inject_out_of_range(spark, root),
        "parts_packed_lists": inject_delimited_lists(spark, root),
        "customers_special_text": inject_special_text(spark, root),
        "orders_denormalized": denormalize_orders(spark, root),
        "orders_padded_keys": inject_padded_keys(spark, root),
    }


def build_dirty_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write every dirty table to a fresh folder and report rows per table, counted during the write."""
    from sluice.sources.sinks import publish
    from sluice.sources.tables import new_run_dir

    from sluice.sources.sinks import run_concurrently

    base = new_run_dir(spark, "dirty_dataset")

    def write(name, df):
        return publish(df, name, route_col=None, path=f"{base}/{name}", metrics={"rows": F.count(F.lit(1))})[1]["rows"]

    counts = run_concurrently({name: (lambda n=name, d=df: write(n, d)) for name, df in dirty_tables(spark, root).items()})
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")

INJECT_ENTITY_DUPLICATES_SQL = """
SELECT 4 * c_custkey + r.j AS row_id, c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment
FROM (SELECT *, CASE WHEN u1 < 0.5 THEN 1 + CAST(floor(u2 * 3) AS BIGINT) ELSE 0 END AS k
      FROM (SELECT *,
              CAST(('0x' || substr(md5('42:edup:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u1,
              CAST(('0x' || substr(md5('42:edup_n:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u2
            FROM customer)) t, range(t.k + 1) AS r(j)
"""

INJECT_BAD_EMAILS_SQL = """
WITH b AS (
  SELECT c_custkey, regexp_replace(lower(c_name), '[^a-z0-9]', '', 'g') || '@example.test' AS base,
         CAST(('0x' || substr(md5('42:email:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u,
         CAST(floor(CAST(('0x' || substr(md5('42:email_kind:' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT)
                    / 1152921504606846976.0 * 14) AS INTEGER) AS k
  FROM customer),
p AS (SELECT c_custkey, base, split_part(base, '@', 1) AS loc, split_part(base, '@', 2) AS dom,
             CASE WHEN u < 0.3 THEN k END AS kind FROM b)
SELECT c_custkey,
  CASE kind WHEN 0 THEN '' WHEN 1 THEN 'n/a' WHEN 2 THEN replace(base, '@', '') WHEN 3 THEN replace(base, '@', '@@')
    WHEN 4 THEN '@' || dom WHEN 5 THEN loc || '@' || replace(dom, '.', '') WHEN 6 THEN base || '.'
    WHEN 7 THEN '.' || base WHEN 8 THEN loc || '@.' || dom WHEN 9 THEN loc || ' @' || dom
    WHEN 10 THEN regexp_replace(base, '\\.test$', '') WHEN 11 THEN base || chr(10) WHEN 12 THEN ' ' || base || ' '
    WHEN 13 THEN '555-0100' ELSE base END AS email,
  kind
FROM p
"""

REFERENCE_SQL.update({"inject_entity_duplicates": INJECT_ENTITY_DUPLICATES_SQL, "inject_bad_emails": INJECT_BAD_EMAILS_SQL})

# A row's sale key and draws, shared by the sales reference queries below.
_SALES_DRAWS_SQL = """
WITH k AS (
  SELECT *, coalesce(CAST(l_orderkey AS VARCHAR), '') || ':' || coalesce(CAST(l_linenumber AS VARCHAR), '') || ':'
            || coalesce(CAST(l_partkey AS VARCHAR), '') || ':' || coalesce(CAST(l_suppkey AS VARCHAR), '') || ':'
            || coalesce(strftime(CAST(l_shipdate AS DATE), '%Y-%m-%d'), '') AS key
  FROM lineitem),
u AS (
  SELECT *,
    CAST(('0x' || substr(md5('42:age:' || key), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u_age,
    CAST(('0x' || substr(md5('42:rating:' || key), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u_rating,
    CAST(('0x' || substr(md5('42:bad:' || key), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u_bad,
    CAST(('0x' || substr(md5('42:rule:' || key), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS u_rule,
    CAST(('0x' || substr(md5('42:value:' || key), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS v
  FROM k),
s AS (
  SELECT *, CASE WHEN u_bad < 0.2 THEN CAST(floor(u_rule * 6) AS INTEGER) END AS violation,
         CAST(round(CAST(l_extendedprice / l_quantity AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price0,
         CAST(round(CAST(l_discount * 100 AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS discount0,
         CAST(l_shipdate AS DATE) AS ship_date
  FROM u),
sales AS (
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, ship_date,
    CASE WHEN violation = 0 THEN -price0 ELSE price0 END AS unit_price,
    CASE WHEN violation = 1 THEN -CAST(l_quantity AS INTEGER) ELSE CAST(l_quantity AS INTEGER) END AS quantity,
    CASE WHEN violation = 2 THEN CAST(101 + floor(v * 400) AS DECIMAL(5,2)) ELSE discount0 END AS discount_percent,
    CASE WHEN violation = 3 THEN CAST(DATE '2002-01-01' + CAST(1 + floor(v * 365) AS INTEGER) AS DATE)
         ELSE ship_date END AS sale_date,
    CASE WHEN violation = 4 THEN [-5, 0, 150, 999][CAST(floor(v * 4) AS INTEGER) + 1]
         ELSE CAST(18 + floor(u_age * 70) AS INTEGER) END AS customer_age,
    CASE WHEN violation = 5 THEN CAST([-1, 0, 6, 10][CAST(floor(v * 4) AS INTEGER) + 1] AS DECIMAL(3,1))
         ELSE CAST((10 + floor(u_rating * 41)) / 10 AS DECIMAL(3,1)) END AS rating,
    violation
  FROM s)
"""

INJECT_OUT_OF_RANGE_SQL = _SALES_DRAWS_SQL + "SELECT * FROM sales"

LINEITEM_SALES_TRIAGE_COUNTS_SQL = _SALES_DRAWS_SQL + """
, graded AS (
  SELECT CAST(coalesce(unit_price < 0, false) AS INTEGER) + CAST(coalesce(quantity < 0, false) AS INTEGER)
       + CAST(coalesce(discount_percent > 100, false) AS INTEGER) + CAST(coalesce(sale_date > DATE '2002-01-01', false) AS INTEGER)
       + CAST(coalesce(customer_age < 1 OR customer_age > 120, false) AS INTEGER)
       + CAST(coalesce(rating < 1 OR rating > 5, false) AS INTEGER) AS n
  FROM sales)
SELECT CASE WHEN n = 0 THEN 'clean' WHEN n >= 4 THEN 'high_priority' ELSE 'review' END AS route,
       CASE WHEN n = 0 THEN 'none' WHEN n = 1 THEN 'low' WHEN n <= 3 THEN 'medium' ELSE 'high' END AS severity,
       count(*) AS rows
FROM graded GROUP BY 1, 2
"""

INJECT_DATE_FORMATS_SQL = """
SELECT o_orderkey,
  CASE i WHEN 0 THEN strftime(d, '%Y-%m-%d') WHEN 1 THEN strftime(d, '%m/%d/%Y') WHEN 2 THEN strftime(d, '%d-%m-%Y')
    WHEN 3 THEN strftime(d, '%B %d, %Y') WHEN 4 THEN strftime(d, '%Y%m%d') WHEN 5 THEN strftime(d, '%d/%m/%Y')
    WHEN 6 THEN strftime(d, '%Y/%m/%d') WHEN 7 THEN strftime(d, '%m-%d-%Y') WHEN 8 THEN strftime(d, '%b %d, %Y')
    WHEN 9 THEN strftime(d, '%d %B %Y') ELSE strftime(d, '%d.%m.%Y') END AS order_date,
  i AS format_index
FROM (SELECT o_orderkey, CAST(o_orderdate AS DATE) AS d,
        CAST(floor(CAST(('0x' || substr(md5('42:date_fmt:' || CAST(o_orderkey AS VARCHAR)), 1, 15)) AS BIGINT)
                   / 1152921504606846976.0 * 11) AS INTEGER) AS i
      FROM orders)
"""

REFERENCE_SQL.update({"inject_out_of_range": INJECT_OUT_OF_RANGE_SQL,
                      "lineitem_sales_triage_counts": LINEITEM_SALES_TRIAGE_COUNTS_SQL,
                      "inject_date_formats": INJECT_DATE_FORMATS_SQL})


def _u_sql(salt: str, key: str) -> str:
    """The draw rule u(salt) in DuckDB SQL for a key column."""
    return (f"(CAST(('0x' || substr(md5('42:{salt}:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"
            " / 1152921504606846976.0)")


INJECT_STRING_TYPES_SQL = f"""
WITH d AS (
  SELECT o_orderkey, o_orderdate, o_orderstatus, round(CAST(o_totalprice AS DECIMAL(38,10)), 2) AS p,
         CAST(floor({_u_sql('amount', 'o_orderkey')} * 4) AS INTEGER) AS a,
         CAST(floor({_u_sql('date', 'o_orderkey')} * 5) AS INTEGER) AS dd,
         CAST(floor({_u_sql('bool', 'o_orderkey')} * 4) AS INTEGER) AS b
  FROM orders)
SELECT o_orderkey,
  CASE a WHEN 0 THEN CAST(CAST(p AS DECIMAL(38,2)) AS VARCHAR) WHEN 1 THEN '$' || CAST(CAST(p AS DECIMAL(38,2)) AS VARCHAR)
         WHEN 2 THEN CAST(CAST(p AS DECIMAL(38,4)) AS VARCHAR) ELSE CAST(CAST(round(p, 0) AS BIGINT) AS VARCHAR) END AS amount,
  CASE dd WHEN 0 THEN strftime(o_orderdate, '%Y-%m-%d') WHEN 1 THEN strftime(o_orderdate, '%m/%d/%Y')
          WHEN 2 THEN strftime(o_orderdate, '%d-%m-%Y') WHEN 3 THEN strftime(o_orderdate, '%B %d, %Y')
          ELSE strftime(o_orderdate, '%Y%m%d') END AS order_date,
  CASE WHEN o_orderstatus = 'F' THEN ['true', 'True', '1', 'yes'][b + 1] ELSE ['false', 'False', '0', 'no'][b + 1] END
    AS is_final
FROM d
"""

INJECT_DELIMITED_LISTS_SQL = f"""
WITH d AS (
  SELECT p_partkey, p_name, p_type,
         1 + CAST(floor({_u_sql('ntags', 'p_partkey')} * 5) AS INTEGER) AS nt,
         1 + CAST(floor({_u_sql('ncat', 'p_partkey')} * 3) AS INTEGER) AS nc,
         CAST(floor({_u_sql('nrel', 'p_partkey')} * 6) AS INTEGER) AS m,
         {_u_sql('reldup', 'p_partkey')} AS ud
  FROM part)
SELECT p_partkey,
  array_to_string(string_split(p_name, ' ')[1:nt], ',') AS tags,
  array_to_string(string_split(p_type, ' ')[1:nc], ', ') AS categories,
  CASE WHEN m = 0 THEN '' ELSE array_to_string(
    CASE WHEN m >= 2 AND ud < 0.2 THEN list_concat(generate_series(p_partkey + 1, p_partkey + m - 1), [p_partkey + 1])
         ELSE generate_series(p_partkey + 1, p_partkey + m) END, ',') END AS related_ids
FROM d
"""

_PADS_SQL = "[" + ", ".join("''" if p == "" else " || ".join(f"chr({ord(ch)})" for ch in p) for p in G.PADS) + "]"


def _padded_sql(col: str) -> str:
    left = (f"CASE WHEN {_u_sql('ws_left_' + col, 'p_partkey')} < 0.4 THEN {_PADS_SQL}"
            f"[CAST(floor({_u_sql('ws_left_pad_' + col, 'p_partkey')} * 7) AS INTEGER) + 1] ELSE '' END")
    right = (f"CASE WHEN {_u_sql('ws_right_' + col, 'p_partkey')} < 0.4 THEN {_PADS_SQL}"
             f"[CAST(floor({_u_sql('ws_right_pad_' + col, 'p_partkey')} * 7) AS INTEGER) + 1] ELSE '' END")
    return f"{left} || {col} || {right} AS {col}"


INJECT_WHITESPACE_SQL = ("SELECT p_partkey, " + ", ".join(_padded_sql(c) for c in ["p_name", "p_brand", "p_type"])
                         + " FROM part")

REFERENCE_SQL.update({"inject_string_types": INJECT_STRING_TYPES_SQL,
                      "inject_delimited_lists": INJECT_DELIMITED_LISTS_SQL,
                      "inject_whitespace": INJECT_WHITESPACE_SQL})


def _title_sql(c: str) -> str:
    """Title case split on U+0020 only, as the casing rules define it."""
    return f"array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"


def _cased_sql(col: str) -> str:
    style = f"CAST(floor({_u_sql('case_' + col, 'c_custkey')} * 5) AS INTEGER)"
    per_char = (f"array_to_string(list_transform(range(1, length({col}) + 1), lambda i: CASE WHEN "
                f"(CAST(('0x' || substr(md5('42:case_{col}:' || CAST(i AS VARCHAR) || ':' || CAST(c_custkey AS VARCHAR)), 1, 15))"
                f" AS BIGINT) / 1152921504606846976.0) < 0.5 THEN upper(substr({col}, i, 1)) ELSE lower(substr({col}, i, 1)) END), '')")
    return (f"CASE {style} WHEN 0 THEN lower({col}) WHEN 1 THEN upper({col}) WHEN 2 THEN {_title_sql(col)} "
            f"WHEN 3 THEN CASE WHEN length({col}) = 0 THEN {col} ELSE {per_char} END ELSE {col} END AS {col}")


INJECT_CASING_SQL = "SELECT c_custkey, " + ", ".join(_cased_sql(c) for c in ["c_name", "c_mktsegment"]) + " FROM customer"

REFERENCE_SQL["inject_casing"] = INJECT_CASING_SQL


ROUNDTRIP_STRING_TYPES_SQL = f"""
WITH d AS (
  SELECT CAST(floor({_u_sql('amount', 'o_orderkey')} * 4) AS INTEGER) AS a,
         CAST(floor({_u_sql('date', 'o_orderkey')} * 5) AS INTEGER) AS dd,
         CAST(floor({_u_sql('bool', 'o_orderkey')} * 4) AS INTEGER) AS b, o_totalprice, o_orderdate
  FROM orders)
SELECT 'amount' AS field, a AS spelling, count(*) AS rows, count(o_totalprice) AS recovered FROM d GROUP BY a
UNION ALL SELECT 'order_date', dd, count(*), count(o_orderdate) FROM d GROUP BY dd
UNION ALL SELECT 'is_final', b, count(*), count(*) FROM d GROUP BY b
"""

REFERENCE_SQL.update({"roundtrip_string_types": ROUNDTRIP_STRING_TYPES_SQL})
