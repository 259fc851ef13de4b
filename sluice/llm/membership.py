"""Joins of wide rows with a list of ids that don't shuffle rows whose id isn't listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The listed ids set bits of a map of this size (8 MB at most), kept in pages of 2**15 bits.
MAP_BITS, PAGE_BITS = 26, 15


def mark_likely(rows: DataFrame, column: str, ids: DataFrame, mark: str = "_likely") -> DataFrame:
    """Adds ``mark``: false only where ``column`` isn't among ``ids``, a frame of one column.

    Ids share bits by chance, ever more of them the longer the list, so true
    needs a join to be sure.  The map has the same bounded size for any list.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(1 << MAP_BITS))
    listed = ids.select(place(F.col(ids.columns[0])).alias("_place"))
    pages = (listed.groupBy(F.shiftright("_place", PAGE_BITS).alias("_page"))
             .agg(F.bitmap_construct_agg(F.col("_place").bitwiseAND((1 << PAGE_BITS) - 1)).alias("_bits")))
    bit = F.col("_place").bitwiseAND((1 << PAGE_BITS) - 1)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (bit.bitwiseAND(7) + 1).cast("int"))) != 0
    return (rows.withColumn("_place", place(F.col(column))).withColumn("_page", F.shiftright("_place", PAGE_BITS))
            .join(F.broadcast(pages), "_page", "left").withColumn(mark, F.coalesce(is_set, F.lit(False)))
            .select(*rows.columns, mark))


def only_listed(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those that aren't among ``ids``; a join must follow."""
    return mark_likely(rows, column, ids).filter("_likely").drop("_likely")


def without_listed(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` isn't among ``ids``; NULL never is."""
    marked = mark_likely(rows, column, ids)
    doubtful = marked.filter("_likely").join(ids.select(F.col(ids.columns[0]).alias("_id")), F.col(column) == F.col("_id"), "left_anti")
    return marked.filter("not _likely").unionByName(doubtful).drop("_likely")
