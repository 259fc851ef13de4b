"""Routing rows to destinations, dead letters and in-flight metrics.

A multi-destination job returns one DataFrame with a ``route`` column (a
tagged union); writing it with ``partitionBy("route")`` gives one folder per
destination from a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sluice.functions.text import json_of


def dead_letter_columns(source_cols, reason, as_of, failed: Column) -> list[Column]:
    """``original_data``, ``rejection_reason`` and ``rejected_at`` for failed rows, NULL otherwise."""
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return [
        F.when(failed, json_of(*source_cols)).alias("original_data"),
        F.when(failed, reason_col).alias("rejection_reason"),
        F.when(failed, F.lit(as_of).cast("timestamp_ntz")).alias("rejected_at"),
    ]


def drop_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def split_route(df: DataFrame, route_col: str = "route") -> dict[str, DataFrame]:
    """Lazily split a tagged union into one DataFrame per route value present."""
    values = [r[0] for r in df.select(route_col).distinct().collect()]
    return {v: df.filter(F.col(route_col) == v) for v in values}


def write_routes(df: DataFrame, path: str, route_col: str = "route", fmt: str = "parquet") -> None:
    """One scan, one folder per destination."""
    df.write.mode("overwrite").partitionBy(route_col).format(fmt).save(path)


def observe_counts(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, collected during the next action on ``df``."""
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(k) for k, expr in metrics.items()]), obs


def map_columns(df: DataFrame, assignments: dict[str, Column], keep: bool = False, drop=(),
                sequential: bool = False) -> DataFrame:
    """Build or amend rows from column expressions.

    As a mapping (the default) every expression reads the original input row,
    and only the assigned columns are kept unless ``keep``.  As a mutation
    (``sequential``) each assignment sees the ones before it.
    """
    if sequential:
        out = df
        for name, expr in assignments.items():
            out = out.withColumn(name, expr)
        return out.drop(*drop)
    if keep:
        return df.withColumns(assignments).drop(*drop)
    return df.select(*[expr.alias(name) for name, expr in assignments.items()]).drop(*drop)


def branch(df: DataFrame, into: str, fields: dict[str, Column], when: Column | None = None) -> DataFrame:
    """Attach a derived sub-record as a struct column; the row count never changes."""
    sub = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.withColumn(into, sub if when is None else F.when(when, sub))


def switch(df: DataFrame, cases: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """Apply the assignments of the first matching case; other rows pass through unchanged."""
    first = F.lit(None).cast("int")
    for i in range(len(cases) - 1, -1, -1):
        first = F.when(F.coalesce(cases[i][0], F.lit(False)), F.lit(i)).otherwise(first)
    staged = df.withColumn("_case", first)
    out = {}
    for c in dict.fromkeys(c for _, assigns in cases for c in assigns):
        expr = F.col(c) if c in df.columns else F.lit(None)
        for i, (_, assigns) in enumerate(cases):
            if c in assigns:
                expr = F.when(F.col("_case") == i, assigns[c]).otherwise(expr)
        out[c] = expr
    return staged.withColumns(out).drop("_case")


def route(df: DataFrame, cases: list[tuple[str, Column, bool]], default: str | None = None,
          strict: bool = False, route_col: str = "route") -> DataFrame:
    """Pick destinations per row: the first matching case wins, unless it is marked
    ``continue`` (third item True), in which case later matches are added too.

    Unmatched rows go to ``default``; without one they are dropped, or, when
    ``strict``, the job fails on the first such row.
    """
    picks = []
    stop = F.lit(False)
    for name, cond, cont in cases:
        hit = F.coalesce(cond, F.lit(False)) & ~stop
        picks.append(F.when(hit, F.lit(name)))
        if not cont:
            stop = stop | F.coalesce(cond, F.lit(False))
    routes = F.array_compact(F.array(*picks))
    if default is not None:
        routes = F.when(F.size(routes) == 0, F.array(F.lit(default))).otherwise(routes)
    elif strict:
        routes = F.when(F.size(routes) == 0, F.raise_error(F.lit("row matched no route"))).otherwise(routes)
    return df.withColumn(route_col, F.explode(routes))
