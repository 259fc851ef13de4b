"""Second attempts at rejected rows, after a rule was relaxed.

Typed payments and their dead letter are two tables with common commits.  A
replay writes every rejected row once, by its new outcome, and one commit moves
the recovered ones over, so no payment is ever in both tables or in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import trim_unicode, trim_unicode_sql
from sluice.plans.cleaning import payment_sql, type_payments
from sluice.sources.schemas import RAW_TABLE_DDL, declared_schema
from sluice.sources.sinks import publish
from sluice.sources.tables import new_run_dir, read_table
from sluice.sources.versions import commit, committed, read_part

#: Columns of the two tables, with their types.
TYPED = {"transaction_id": "bigint", "amount": "decimal(10,2)", "transaction_date": "timestamp_ntz", "quantity": "int",
         "is_refund": "boolean", "customer_age": "int"}
REJECTED = {"original_data": "string", "rejection_reason": "string", "rejected_at": "timestamp_ntz"}


def load_payments(raw: DataFrame, base: str) -> None:
    """Types the payment feed into the tables ``typed`` and ``rejected`` at ``base``."""
    _, rows = publish(type_payments(raw), "payments", path=f"{base}/load", metrics={r: F.count_if(F.col("route") == r) for r in ("typed", "rejected")})
    commit(raw.sparkSession, base, 1, {r: [f"load/route={r}"] for r, n in rows.items() if n})


def read_payments(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The current rows of ``typed`` or ``rejected``."""
    columns = TYPED if table == "typed" else REJECTED
    return read_part(spark, base, committed(spark, base)[1].get(table, []), ", ".join(f"{c} {t}" for c, t in columns.items()))


def relaxed(payments: DataFrame) -> DataFrame:
    """Ids and amounts without white space around them, and ids without a leading 'TX-'."""
    return payments.withColumns({"transaction_id": F.regexp_replace(trim_unicode(F.col("transaction_id")), "^[Tt][Xx]-", ""),
                                 "amount": trim_unicode(F.col("amount"))})


def replay_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Types the rejected payments at ``base`` again and moves those that parse now to the typed table.

    One row per payment that was rejected before: its raw id and amount, the
    outcome ``recovered`` or ``rejected``, and the typed values.  Where nothing
    is recovered the tables stay as they are.
    """
    version, parts = committed(spark, base)
    source = F.from_json("original_data", declared_schema("payment_strings"))
    dead = read_payments(spark, base, "rejected").withColumn("source", source)
    # the old dead letter stays beside the new typing, as rows that still fail keep it unchanged
    retried = relaxed(dead.select("source.*", F.struct("source", *REJECTED).alias("dead")))
    typed = type_payments(retried, keep=["dead"]).select(
        F.when(F.col("route") == "typed", "recovered").otherwise("rejected").alias("outcome"), *TYPED,
        *(F.col(f"dead.{c}").alias(c) for c in REJECTED),
        F.col("dead.source.transaction_id").alias("raw_transaction_id"), F.col("dead.source.amount").alias("raw_amount"))
    folder = f"replay-{version + 1}"
    replayed, rows = publish(typed, "payment_replay", route_col="outcome", path=f"{base}/{folder}",
                             metrics={o: F.count_if(F.col("outcome") == o) for o in ("recovered", "rejected")})
    if rows["recovered"]:
        commit(spark, base, version + 1, {"typed": [*parts.get("typed", []), f"{folder}/outcome=recovered"],
                                          "rejected": [f"{folder}/outcome=rejected"] if rows["rejected"] else []})
    return replayed.select("raw_transaction_id", "raw_amount", "outcome", *TYPED)


def replay_rejected_payments(spark: SparkSession, root: str) -> DataFrame:
    """Types the payment feed, then replays its dead letter by the relaxed rules."""
    base = new_run_dir(spark, "payments")
    load_payments(read_table(spark, root, "payment_strings"), base)
    return replay_rejected(spark, base)


# Reference SQL (DuckDB dialect, tables as views).
_PAYMENT_FIELDS = [field.split()[0] for field in RAW_TABLE_DDL["payment_strings"].split(", ")]
_REJECTED_SQL = payment_sql(keep="".join(f", {c} AS raw_{c}" for c in _PAYMENT_FIELDS))
_RELAXED = {"transaction_id": f"regexp_replace({trim_unicode_sql('raw_transaction_id')}, '^[Tt][Xx]-', '')", "amount": trim_unicode_sql("raw_amount")}
_RELAXED_SQL = f"""(SELECT {", ".join(f"{_RELAXED.get(c, f'raw_{c}')} AS {c}" for c in _PAYMENT_FIELDS)}, raw_transaction_id, raw_amount
  FROM ({_REJECTED_SQL}) WHERE route = 'rejected')"""

REPLAY_REJECTED_PAYMENTS_SQL = f"""
SELECT raw_transaction_id, raw_amount, CASE route WHEN 'typed' THEN 'recovered' ELSE 'rejected' END AS outcome,
       transaction_id, amount, transaction_date, quantity, is_refund, customer_age
FROM ({payment_sql(_RELAXED_SQL, keep=", raw_transaction_id, raw_amount")})
"""

REFERENCE_SQL = {"replay_rejected_payments": REPLAY_REJECTED_PAYMENTS_SQL}
