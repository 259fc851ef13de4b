"""Lookups and nesting: enrich rows from a key/value table, attach child rows
as arrays, and group events into nested lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.keys import left_join_by_key
from sluice.sources.tables import broadcast_if_small


def lookup(df: DataFrame, table: DataFrame, key: str, values: list[str], defaults: dict | None = None,
           found: str = "found", max_broadcast_rows: int = 100_000) -> DataFrame:
    """Left-join ``values`` from ``table`` by ``key`` with fallbacks; ``found`` says whether the key exists.

    The table is reduced to one row per key first (its smallest row), so a
    repeated key never multiplies the input, and it is broadcast only after
    its size is checked.
    """
    defaults = defaults or {}
    one = (table.filter(F.col(key).isNotNull()).groupBy(key)
           .agg(F.min(F.struct(*values)).alias("_v")).select(key, "_v.*", F.lit(True).alias("_hit")))
    joined = left_join_by_key(df, broadcast_if_small(one, max_broadcast_rows), key)
    out = joined.withColumn(found, F.coalesce(F.col("_hit"), F.lit(False)))
    for v in values:
        if v in defaults:
            out = out.withColumn(v, F.when(F.col(found), F.col(v)).otherwise(F.lit(defaults[v])))
    return out.drop("_hit")


def nest(df: DataFrame, key: str, fields: list[str], order: list[Column], name: str) -> DataFrame:
    """One row per key with all its rows as an ordered array of structs.

    The group's rows travel as a single array, so a key's rows must fit one
    task's memory; partial aggregation merges them map-side first.
    """
    item = F.struct(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("k"),
                    F.struct(*fields).alias("p"))
    grouped = df.groupBy(key).agg(F.collect_list(item).alias("_items"))
    return grouped.select(key, F.transform(F.array_sort("_items"), lambda x: x["p"]).alias(name))
