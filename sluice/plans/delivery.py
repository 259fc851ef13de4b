"""Delivery jobs: snapshots with upserts, clustered layouts, fallback sinks,
and log files written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import UNICODE_SPACE_CLASS_SQL
from sluice.operators.clean import EMAIL_PATTERN
from sluice.operators.keys import nulls_oldest
from sluice.plans.cleaning import normalized_contacts
from sluice.sources.files import read_files
from sluice.sources.schemas import declared_schema
from sluice.sources.sinks import read_back, upsert_snapshot, write_with_fallback
from sluice.sources.tables import new_run_dir, read_table

def signup_order() -> list:
    """Latest sign-up last: created_at with NULL oldest, then row_id."""
    return nulls_oldest(F.col("created_at")) + [F.col("row_id")]


def apply_batches(spark: SparkSession, batches: list[DataFrame], base: str, keys=("customer_id",),
                  order_by=None, on_conflict: str = "update") -> DataFrame:
    """Apply batches in turn; each snapshot version is written to ``base/v<n>`` and read back."""
    snapshot, schema = None, batches[0].schema
    order_by = order_by or signup_order()
    for n, batch in enumerate(batches, start=1):
        merged = upsert_snapshot(snapshot, batch, list(keys), order_by, on_conflict)
        path = f"{base}/v{n}"
        merged.write.mode("overwrite").parquet(path)
        snapshot = read_back(spark, path, schema)
    return snapshot


def upsert_customers(spark: SparkSession, root: str, on_conflict: str = "update") -> DataFrame:
    """Sign-ups merged into a customer snapshot in two batches."""
    rows = read_table(spark, root, "customer_records")
    early = F.coalesce(F.col("created_at") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"), F.lit(True))
    first, second = rows.filter(early), rows.filter(~early)
    return apply_batches(spark, [first, second], new_run_dir(spark, "customer_snapshot"),
                         on_conflict=on_conflict).select("customer_id", *[c for c in rows.columns if c != "customer_id"])


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_cols: list[str], partitions: int | None = None) -> None:
    """Partition folders by ``partition_col``; files hold rows sorted by ``sort_cols``.

    Range partitioning on (partition, sort...) splits a hot partition value
    across several tasks and files instead of one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [partition_col, *sort_cols]
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def cluster_audit_layout(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail rewritten by event day, sorted by user and time within files, read back."""
    df = read_table(spark, root, "audit_trail").withColumn("event_date", F.to_date("created_at"))
    path = new_run_dir(spark, "audit_clustered")
    write_clustered(df, path, "event_date", ["user_id", "created_at"])
    return read_back(spark, path, df.schema)


class RefusedBatch(ValueError):
    """A sink declined a batch because it breaks the sink's contract."""


def contract_sink(path: str, required: dict):
    """A sink that accepts a batch only when every row meets ``required`` (name -> predicate; NULL fails)."""
    def write(df: DataFrame, fallback_error: str | None) -> None:
        counts = df.agg(*[F.count_if(~F.coalesce(p, F.lit(False))).alias(n) for n, p in required.items()]).first()
        broken = {n: counts[n] for n in required if counts[n]}
        if broken:
            raise RefusedBatch(f"contract broken: {broken}")
        df.write.mode("overwrite").parquet(path)
    return write


def parquet_sink(path: str):
    def write(df: DataFrame, fallback_error: str | None) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def dead_letter_sink(path: str):
    def write(df: DataFrame, fallback_error: str | None) -> None:
        (df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("original_data"),
                   F.lit(fallback_error).alias("fallback_error"))
         .write.mode("overwrite").json(path))
    return write


def deliver_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Normalized contacts go to a strict subscriber table, else the clean zone, else a dead letter.

    The strict table requires a valid email on every row, so a batch with bad
    addresses falls through to the next sink with the reason attached.
    """
    base = new_run_dir(spark, "delivery")
    batch = normalized_contacts(read_table(spark, root, "contacts"))
    sinks = [
        ("subscribers_strict", contract_sink(f"{base}/subscribers_strict",
                                             {"email_valid": F.col("email").rlike(EMAIL_PATTERN)})),
        ("clean_zone", parquet_sink(f"{base}/clean_contacts")),
        ("dead_letter", dead_letter_sink(f"{base}/dead_letter")),
    ]
    attempts = write_with_fallback(batch, sinks)
    rows = batch.count()
    return spark.createDataFrame([(s, ok, err, rows if ok else 0) for s, ok, err in attempts],
                                 "sink string, accepted boolean, error string, rows bigint")


def load_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts from the files in ``csv``, ``json`` and ``parquet`` below a folder, with format and file name.

    All are read with the declared schema; no value changes.
    """
    return read_files(spark, [(f"{folder}/{fmt}", fmt) for fmt in ("csv", "json", "parquet")], declared_schema("contacts"))


def is_event_source(source: F.Column) -> F.Column:
    return source.endswith(".xml")


def write_logs(df: DataFrame, path: str, compression: str | None = None, partitions: int | None = None) -> None:
    """Text files per source in ``line_id`` order: syslog one record per line, events each followed by a blank line."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    xml = is_event_source(F.col("source"))
    ordered = df.repartitionByRange(n, "source", "line_id").sortWithinPartitions("source", "line_id")
    writer = ordered.select(F.when(xml, "events").otherwise("lines").alias("kind"), "source",
                            F.when(xml, F.concat(F.col("value"), F.lit("\n"))).otherwise(F.col("value")).alias("value"))
    writer = writer.write.mode("overwrite").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy("kind", "source").text(path)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Line files give one record per non-blank line; event files one per block between blank lines."""
    blank = r"(?U)^\s*\z"

    def records(kind: str, end: str) -> DataFrame:
        text = spark.read.schema("value string, kind string, source string").option("lineSep", end).text(path)
        return text.filter(F.col("kind") == kind).select("source", "value")

    return records("lines", "\n").unionByName(records("events", "\n\n")).filter(~F.col("value").rlike(blank))


def write_log_files(spark: SparkSession, root: str, compression: str | None = None) -> DataFrame:
    """Write log_lines as text per source; report records and UTF-8 bytes per source."""
    df = read_table(spark, root, "log_lines", ["line_id", "source", "value"])
    write_logs(df, new_run_dir(spark, "log_files"), compression)
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("records"),
                                    F.sum(F.octet_length("value")).cast("bigint").alias("bytes"))


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Write log_lines as files, then read every file back into (source, value) records."""
    path = new_run_dir(spark, "log_files")
    write_logs(read_table(spark, root, "log_lines", ["line_id", "source", "value"]), path)
    return read_logs(spark, path)


# Reference SQL (DuckDB dialect, tables as views).

UPSERT_CUSTOMERS_SQL = """
SELECT customer_id, row_id, first_name, last_name, email, phone, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, row_id DESC) AS rn
  FROM customer_records) WHERE rn = 1
"""

REFERENCE_SQL = {"upsert_customers": UPSERT_CUSTOMERS_SQL}


CLUSTER_AUDIT_LAYOUT_SQL = "SELECT *, CAST(created_at AS DATE) AS event_date FROM audit_trail"

WRITE_LOG_FILES_SQL = """
SELECT source, count(*) AS records, CAST(sum(octet_length(encode(value))) AS BIGINT) AS bytes FROM log_lines GROUP BY source
"""

READ_LOG_FILES_SQL = f"""
SELECT source, value FROM log_lines
WHERE NOT regexp_full_match(value, '{UNICODE_SPACE_CLASS_SQL}*') AND (ends_with(source, '.xml') OR NOT contains(value, chr(10)))
"""

REFERENCE_SQL.update({"cluster_audit_layout": CLUSTER_AUDIT_LAYOUT_SQL, "write_log_files": WRITE_LOG_FILES_SQL, "read_log_files": READ_LOG_FILES_SQL})
