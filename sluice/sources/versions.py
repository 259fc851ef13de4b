"""Tables that change in one step, by a list of the files that count.

A change writes new files beside the current ones and then one commit: a small
table of parts and their folders.  Readers follow the newest complete commit, so
they see all of a change or nothing, even where it touches several tables, and
a job that stops before its commit has changed nothing.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.keys import keep_first


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written ``v=<n>`` folders, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = {st.getPath().getName(): st.getPath() for st in fs.listStatus(path)}
    return sorted(int(n[2:]) for n, p in names.items() if n.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def committed(spark: SparkSession, base: str, before: int | None = None) -> tuple[int, dict[str, list[str]]]:
    """The newest commit, older than ``before`` if given, as its number and the folders of each part; 0 and none at first."""
    known = [v for v in versions(spark, f"{base}/commits") if before is None or v < before]
    if not known:
        return 0, {}
    parts: dict[str, list[str]] = {}
    for part, folder in spark.read.parquet(f"{base}/commits/v={known[-1]}").orderBy("part", "folder").collect():
        parts.setdefault(part, []).append(folder)
    return known[-1], parts


def commit(spark: SparkSession, base: str, version: int, parts: dict[str, list[str]]) -> None:
    """Makes these folders, given relative to ``base``, the contents of all parts."""
    rows = [(part, folder) for part, folders in parts.items() for folder in folders]
    spark.createDataFrame(rows, "part string, folder string").coalesce(1).write.mode("overwrite").parquet(f"{base}/commits/v={version}")


def read_part(spark: SparkSession, base: str, folders: list[str], schema: StructType | str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{base}/{folder}" for folder in folders))


def current_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` as the newest commit at ``base`` has it."""
    return spark.read.parquet(*(f"{base}/{folder}" for folder in committed(spark, base)[1][name]))


def merge_snapshot(base: str, updates: DataFrame, keys: list[str], order_by: list, version: int, buckets: int = 64) -> None:
    """Puts ``updates`` into the snapshot at ``base``: per key the last row by ``order_by`` stays.

    Rows lie in ``buckets`` by a hash of their key.  Only buckets that get an
    update are read and written anew; the others keep their files.  Merging the
    same version again starts from the one before it, so repeats change nothing.
    """
    spark, schema = updates.sparkSession, updates.schema
    _, parts = committed(spark, base, before=version)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = [str(r[0]) for r in updates.select(bucket).distinct().collect()]
    current = read_part(spark, base, [folder for b in touched for folder in parts.get(b, [])], schema)
    merged = keep_first(current.unionByName(updates), keys, order_by, last=True)
    merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{base}/rows/v={version}")
    commit(spark, base, version, parts | {b: [f"rows/v={version}/bucket={b}"] for b in touched})


def read_snapshot(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    _, parts = committed(spark, base)
    return read_part(spark, base, [folder for folders in parts.values() for folder in folders], schema)
