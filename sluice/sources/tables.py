"""Table access and the scratch area for written intermediate results.

Tables are Parquet files named ``<root>/<name>.parquet``.  Written results go
under a shared folder taken from the session: ``spark.checkpoint.dir`` when the
cluster names one, else the SQL warehouse directory.  Every run writes into a
fresh sub-folder, so nothing an earlier run wrote is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """Path pattern of a table that a file stream can read, whether the table is one file or a folder of files."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str, columns=None, where: Column | None = None,
               schema=None, spread: bool = False) -> DataFrame:
    """Projected scan of one table; ``where`` and ``columns`` reach the Parquet reader.

    ``spread`` is for CPU-heavy per-row jobs: see ``spread_small_input``.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name))
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return spread_small_input(df) if spread else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin an input that scans as fewer partitions than the cluster has cores.

    CPU-bound per-row work (hashing, regex and XML parsing, rendering) would
    otherwise run on a handful of tasks; a large input already has many
    splits and passes through without an extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written results: the checkpoint dir, else the warehouse dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{shared_root(spark)}/sluice/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after proving the side is small; otherwise shuffle-join."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if bounded_rows(df, max_rows) else df
