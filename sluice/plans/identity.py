"""Keys over whole tables: dense sequences, content keys, round-robin buckets
and identity groups, all without a single-task global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import is_blank, json_of, trim_unicode
from sluice.operators.keys import connected_components, dense_sequence, nulls_oldest
from sluice.sources.sinks import publish
from sluice.sources.tables import read_table


def with_sequence_and_content_key(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    content = F.sha2(json_of(*[F.col(c) for c in df.columns if c != id_col]), 256)
    narrow = df.select(*dict.fromkeys([id_col, *order_cols]), content.alias("content_key"))
    return dense_sequence(narrow, order_cols, "seq")


def add_audit_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1..n sequence in (created_at, log_id) order, plus a SHA-256 content key."""
    df = read_table(spark, root, "audit_trail")
    return with_sequence_and_content_key(df, ["created_at", "log_id"], "log_id").select("log_id", "seq", "content_key")


def round_robin(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Deal rows to n buckets in ``order_col`` order: bucket = (rank - 1) mod n."""
    ranked = dense_sequence(df.select(order_col), [order_col], "_rank")
    return ranked.select(order_col, F.pmod(F.col("_rank") - 1, F.lit(n)).cast("int").alias("bucket"))


def split_audit_round_robin(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Four outputs of audit rows, dealt evenly in log-id order."""
    out, _ = publish(round_robin(read_table(spark, root, "audit_trail", ["log_id"]), "log_id", n),
                     "audit_buckets", route_col="bucket")
    return out


def customer_persons(signups: DataFrame) -> DataFrame:
    """(customer_id, component): ids linked through shared normalized emails, transitively; the smallest names the person."""
    email = F.lower(trim_unicode(F.col("email")))
    edges = signups.filter(F.col("customer_id").isNotNull()).select("customer_id", F.when(email != "", email).alias("email_key"))
    return connected_components(edges, "customer_id", "email_key")


def resolve_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked through shared normalized emails, grouped transitively."""
    comp = customer_persons(read_table(spark, root, "customer_records", ["customer_id", "email"]))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select("customer_id", F.col("component").alias("person_id"), "group_size")


PROFILE_FIELDS = ["first_name", "last_name", "email", "phone"]


def merged_profiles(signups: DataFrame) -> DataFrame:
    """One best record per person from all of their sign-ups.

    Each field comes from the latest sign-up that has it, so a record can mix
    several; blank texts don't count.  The choice is a maximum per field, which
    is combined before rows are shuffled, however many belong to one person.
    """
    def latest(field: str) -> F.Column:
        when = F.struct(*(c.alias(f"o{i}") for i, c in enumerate([*nulls_oldest(F.col("created_at")), F.col("row_id")])), F.col(field).alias("value"))
        return F.max(F.when(~is_blank(F.col(field)), when))["value"].alias(field)

    persons = customer_persons(signups).withColumnRenamed("component", "person_id")
    return signups.join(persons, "customer_id").groupBy("person_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"), *map(latest, PROFILE_FIELDS),
        F.min("created_at").alias("first_seen"), F.countDistinct("row_id").alias("n_rows"))


def merge_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The merged customer table, written and read back."""
    out, _ = publish(merged_profiles(read_table(spark, root, "customer_records")), "customer_profiles", route_col=None)
    return out


# Reference SQL (DuckDB dialect, tables as views).
SPLIT_AUDIT_ROUND_ROBIN_SQL = """
SELECT log_id, CAST((row_number() OVER (ORDER BY log_id) - 1) % 4 AS INTEGER) AS bucket FROM audit_trail
"""

REFERENCE_SQL = {"split_audit_round_robin": SPLIT_AUDIT_ROUND_ROBIN_SQL}
