"""Profiling operators that find defects without changing any data.

Each is generic over column names.  Counts are single aggregations (one scan,
map-side combined); top-k reports use ``orderBy().limit()``, which Spark plans
as a distributed top-k (``TakeOrderedAndProject``) instead of a global sort.
Every ordering ends in a tie-break so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.keys import left_join_by_key


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def repeated_groups(df: DataFrame, cols, k: int | None = 20, count_name: str = "count") -> DataFrame:
    """Value combinations seen more than once, most frequent first (NULL equals NULL)."""
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)
    ordered = grouped.orderBy(F.desc(count_name), *[F.asc_nulls_first(c) for c in cols])
    return ordered.limit(k) if k else ordered


def value_frequencies(df: DataFrame, cols, k: int = 20) -> DataFrame:
    """Per column, the k commonest exact values (NULL is a value) with their rank."""
    parts = []
    for c in cols:
        top = (df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
               .orderBy(F.desc("count"), F.asc_nulls_first("value")).limit(k))
        parts.append(top.select(F.lit(c).alias("column_name"), "value", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_first("value")))
    return out.select("column_name", "value", "count", rank.alias("rank"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, null_share) for every column, in one scan."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("s"))
    return stacked.select(F.lit(table_name).alias("table_name"), "s.column_name", F.col("_rows").alias("rows"),
                          "s.nulls", F.try_divide(F.col("s.nulls").cast("double"), F.col("_rows")).alias("null_share"))


def metrics_to_rows(agg_row: DataFrame, labels: dict[str, tuple[str, str]], table_name: str) -> DataFrame:
    """Turn a one-row aggregate into (table_name, check, metric, value) rows."""
    return agg_row.select(F.explode(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(metric).alias("metric"), F.col(name).cast("bigint").alias("value"))
        for name, (check, metric) in labels.items()])).alias("m")).select(
        F.lit(table_name).alias("table_name"), "m.check", "m.metric", "m.value")


def profile_table(df: DataFrame, table_name: str, extra: dict[str, tuple[str, str, Column]] | None = None) -> DataFrame:
    """Row count, per-column NULL counts, extra conditional counts and the exact-duplicate
    count (rows minus distinct rows) of one table, from a single scan.

    Rows are first grouped on all columns (map-side combined, so repeated rows
    shrink before the shuffle); every metric is then a sum over the groups
    weighted by their size.
    """
    extra = extra or {}
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    aggs = [F.sum(n).alias("rows"), F.sum(n - 1).alias("dupes")]
    labels = {"rows": ("rows", "count")}
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.when(F.col(c).isNull(), n).otherwise(0)).alias(f"null{i}"))
        labels[f"null{i}"] = ("nulls", c)
    for name, (check, metric, pred) in extra.items():
        aggs.append(F.sum(F.when(F.coalesce(pred, F.lit(False)), n).otherwise(0)).alias(name))
        labels[name] = (check, metric)
    labels["dupes"] = ("exact_duplicates", "count")
    totals = grouped.agg(*aggs).select(*[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in labels])
    return metrics_to_rows(totals, labels, table_name)


def orphan_flags(child: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Add ``<fk>_orphan``: the key is NULL or matches no parent key.

    ``references`` maps a child column to a one-column DataFrame of parent
    keys (repeats allowed).  Parents are reduced to distinct keys before the
    join, so repeated parents never multiply child rows.
    """
    out = child
    for fk, parents in references.items():
        keys = (parents.select(F.col(parents.columns[0]).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
                .withColumn(f"_{fk}_hit", F.lit(True)))
        out = left_join_by_key(out, keys, fk)
        out = out.withColumn(f"{fk}_orphan", F.col(f"_{fk}_hit").isNull()).drop(f"_{fk}_hit")
    return out
