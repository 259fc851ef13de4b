"""The raw, clean and rejected zones as catalog databases.

Every zone lives under a folder the caller chooses.  Creating is idempotent and
refuses a database of that name that lies elsewhere; teardown drops only the
zones in the caller's folder, with their tables, and tolerates missing ones.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

ZONES = ["raw", "clean", "rejected"]

LISTING_SCHEMA = StructType([StructField("zone", StringType()), StructField("table_name", StringType()),
                             StructField("rows", LongType())])


def lies_in(spark: SparkSession, zone: str, base: str) -> bool:
    """Whether the existing database ``zone`` is the one that ``create_zones`` makes in ``base``."""
    return urlparse(spark.catalog.getDatabase(zone).locationUri).path == urlparse(f"{base}/{zone}.db").path


def create_zones(spark: SparkSession, base: str, zones=ZONES) -> None:
    taken = [z for z in zones if spark.catalog.databaseExists(z) and not lies_in(spark, z, base)]
    if taken:
        raise ValueError(f"databases of these names exist outside {base}: {', '.join(taken)}")
    for z in zones:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{z}` LOCATION '{base}/{z}.db'")


def drop_zones(spark: SparkSession, base: str, zones=ZONES) -> None:
    for z in zones:
        if spark.catalog.databaseExists(z) and lies_in(spark, z, base):
            spark.sql(f"DROP DATABASE IF EXISTS `{z}` CASCADE")


def save_to_zone(df: DataFrame, zone: str, table: str) -> None:
    df.write.mode("overwrite").format("parquet").saveAsTable(f"`{zone}`.`{table}`")


def list_zones(spark: SparkSession, zones=ZONES) -> list[tuple[str, str, int]]:
    """(zone, table, rows) for every table of every existing zone."""
    out = []
    for z in zones:
        if not spark.catalog.databaseExists(z):
            continue
        for t in spark.catalog.listTables(z):
            out.append((z, t.name, spark.table(f"`{z}`.`{t.name}`").count()))
    return out
