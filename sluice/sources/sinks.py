"""Writing job outputs: routed tables, fan-out, fallback chains and snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.sources.tables import new_run_dir


def read_back(spark, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def publish(df: DataFrame, name: str, route_col: str | list[str] | None = "route",
            path: str | None = None, metrics: dict | None = None) -> tuple[DataFrame, dict]:
    """Write ``df`` (one folder per route) and return it read back, plus any metrics.

    ``metrics`` maps names to aggregate Columns that are observed while the
    write runs, so counts need no second pass over the data.
    """
    spark = df.sparkSession
    path = path or new_run_dir(spark, name)
    observed, obs = df, None
    if metrics:
        obs = Observation(name)
        observed = df.observe(obs, *[m.alias(k) for k, m in metrics.items()])
    writer = observed.write.mode("overwrite")
    if route_col:
        writer = writer.partitionBy(*([route_col] if isinstance(route_col, str) else route_col))
    writer.parquet(path)
    values = dict(obs.get) if obs is not None else {}
    return read_back(spark, path, df.schema), values


def fan_out(df: DataFrame, sinks: dict[str, Callable[[DataFrame], None]]) -> None:
    """Send every row to every sink, each with its own transform and writer.

    The input is persisted once so the sinks share one scan; transforms must
    be deterministic because a lost cached partition is recomputed.
    """
    cached = df.persist()
    try:
        for write in sinks.values():
            write(cached)
    finally:
        cached.unpersist()


def write_with_fallback(df: DataFrame, sinks: list[tuple[str, Callable[[DataFrame, str | None], None]]]):
    """Write the whole batch to the first sink that accepts it.

    Each sink is called with the batch and the previous sink's failure reason
    (``fallback_error``).  Returns one record per attempt: (sink, accepted,
    error).  Raises when every sink refuses.
    """
    attempts, reason = [], None
    for name, write in sinks:
        try:
            write(df, reason)
            attempts.append((name, True, None))
            return attempts
        except Exception as exc:  # a sink may refuse for any reason; pass it on
            reason = f"{type(exc).__name__}: {exc}"
            attempts.append((name, False, reason))
    raise RuntimeError(f"every sink refused the batch; last error: {reason}")


def upsert_snapshot(snapshot: DataFrame | None, updates: DataFrame, keys: list[str], order_by,
                    on_conflict: str = "update") -> DataFrame:
    """Merge ``updates`` into ``snapshot`` by ``keys``.

    ``update`` keeps the last row per key by ``order_by``; ``ignore`` keeps the
    first.  Both are an associative max/min per key, so applying batches one
    at a time, in any split, or twice gives the same snapshot.
    """
    from sluice.operators.keys import keep_first

    if on_conflict not in ("update", "ignore"):
        raise ValueError(f"on_conflict must be 'update' or 'ignore', not {on_conflict!r}")
    merged = updates if snapshot is None else snapshot.unionByName(updates)
    return keep_first(merged, keys, order_by, last=(on_conflict == "update"))


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]


def write_lines(df: DataFrame, col: str, path: str, blank_line_after: bool = False,
                compression: str | None = None) -> None:
    """Write one text record per row; with ``blank_line_after`` each record is followed by an empty line."""
    value = F.concat(F.col(col), F.lit("\n")) if blank_line_after else F.col(col)
    writer = df.select(value.alias("value")).write.mode("overwrite").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions (name -> zero-argument callable) as concurrent jobs.

    Spark schedules jobs submitted from several threads of one session side by
    side, so many small writes overlap instead of queueing.  Results keep the
    order of ``tasks``; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
