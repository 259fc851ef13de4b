"""Key-level building blocks: first row per key, dense sequences, duplicate
flags and identity grouping.

All of them avoid one-task bottlenecks.  First-row selection is an aggregate
of ``min(struct(order..., row))``, which Spark pre-aggregates on the map side,
so a key holding a third of the table shrinks to one row per partition before
the shuffle.  Dense sequences are numbered per range partition and offset by a
tiny table of partition sizes instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.tables import materialize, new_run_dir


def _cols(items):
    return [F.col(c) if isinstance(c, str) else c for c in items]


def order_struct(order_by) -> Column:
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(_cols(order_by))])


def keep_first(df: DataFrame, keys, order_by, last: bool = False) -> DataFrame:
    """One row per key: the first (or last) row by ``order_by``, unchanged.

    ``keys`` may be names or Column expressions; ``order_by`` must be a total
    order over distinct rows (exact copies may tie).
    """
    cols = df.columns
    packed = F.struct(order_struct(order_by).alias("o"), F.struct(*cols).alias("row"))
    pick = F.max(packed) if last else F.min(packed)
    key_cols = [k.alias(f"_k{i}") if isinstance(k, Column) else F.col(k).alias(f"_k{i}")
                for i, k in enumerate(keys)]
    return df.groupBy(*key_cols).agg(pick.alias("_pick")).select("_pick.row.*")


def nulls_last(c: Column) -> list[Column]:
    """Ascending order with NULL after every value."""
    return [c.isNull(), c]


def nulls_oldest(c: Column) -> list[Column]:
    """Ascending order with NULL before every value."""
    return [c.isNotNull(), c]


def dense_sequence(df: DataFrame, order_cols: list[str], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..count in ``order_cols`` order over the whole table.

    Rows are range-partitioned on the order, sorted inside each partition and
    numbered there, and written once to the shared folder with their
    partition number.  Each partition's offset is the size of the partitions
    before it, from a table with one row per partition.  Writing first makes
    the partition contents a fixed fact: the sizes and the numbers come from
    the same copy.  ``order_cols`` must be unique so recomputed tasks number
    rows identically.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    numbered = materialize(ranged, new_run_dir(spark, "sequence"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_offset"))


def left_join_by_key(df: DataFrame, other: DataFrame, key: str, null_spread: int = 512) -> DataFrame:
    """Left join on ``key``.

    Rows with a NULL key can't match, so a hash of the row deals them over
    ``null_spread`` join partitions instead of one.
    """
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(null_spread))).otherwise(0)
    return (df.withColumn("_spread", spread)
            .join(other.withColumn("_spread", F.lit(0).cast("bigint")), [key, "_spread"], "left").drop("_spread"))


def later_occurrence_flags(df: DataFrame, checks: dict[str, str], order_by) -> DataFrame:
    """Flag each row whose key already appeared on an earlier row.

    ``checks`` maps a flag column name to a key column.  Rows are ordered by
    ``order_by`` (a total order over distinct rows); exact copies of a row come
    right after it, so only the first copy of the first row per key passes.
    NULL keys never collide.  Output has one row per input row, copies
    included.  Copies are counted by a pre-aggregated ``groupBy`` and the first
    row per key by ``min``, so hot keys and hot rows never land in one group.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = distinct_rows.withColumn("_ord", order_struct(order_by))
    out = distinct_rows
    for flag, key in checks.items():
        first = (distinct_rows.filter(F.col(key).isNotNull())
                 .groupBy(key).agg(F.min("_ord").alias(f"_first_{flag}")))
        out = left_join_by_key(out, first, key)
    out = expand_copies(out, "_copies", "_copy")
    for flag, key in checks.items():
        is_first = (F.col("_ord") == F.col(f"_first_{flag}")) & (F.col("_copy") == 1)
        out = out.withColumn(flag, F.col(key).isNotNull() & ~F.coalesce(is_first, F.lit(False)))
    return out.select(*cols, *checks.keys())


def expand_copies(df: DataFrame, count_col: str, index_col: str, chunk: int = 100_000) -> DataFrame:
    """One row per copy (``index_col`` = 1..count) of each row.

    Copies are generated in chunks of at most ``chunk``; rows with more copies
    than that are first spread over tasks by (row, chunk), so a row repeated a
    billion times is neither one huge array nor one task's work.
    """
    n = F.col(count_col)
    small = df.filter(n <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(1), n.cast("int"))))
    hot = df.filter(n > chunk).withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))))
    hot = hot.repartition(F.xxhash64(*df.columns, "_chunk"))
    first = F.col("_chunk").cast("bigint") * chunk + 1
    last = F.least(first + chunk - 1, n)
    hot = hot.withColumn(index_col, F.explode(F.sequence(first, last))).drop("_chunk")
    return small.unionByName(hot.withColumn(index_col, F.col(index_col).cast("int")))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Group ``node`` ids that share any ``link`` value, transitively.

    Returns (node, component) with component = the smallest node id of the
    group.  Each link value ties its nodes to its smallest one; NULL links tie
    nothing.  Rows without a link stay groups of their own.
    """
    pairs = edges.select(node, link).filter(F.col(link).isNotNull() & F.col(node).isNotNull()).distinct()
    leaders = pairs.groupBy(link).agg(F.min(node).alias("_leader"), F.count(F.lit(1)).alias("_n"))
    ties = (pairs.join(leaders.filter("_n > 1"), link).filter(F.col(node) != F.col("_leader"))
            .select(node, "_leader"))
    groups = linked_components(ties, node, "_leader").withColumnRenamed("node", node)
    return (edges.select(node).distinct().join(groups, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))


def linked_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an edge table: (node, component), component = smallest node id.

    Only nodes with an edge to another node appear.  Every round turns each
    neighbourhood into a star around its smallest member, first over the larger
    neighbours and then over the smaller ones, so a chain of n links settles in
    about log2(n) rounds.  Edges are rewritten to the shared folder each round,
    which cuts the lineage; the loop ends when a round changes no edge.
    """
    spark = edges.sparkSession
    run_dir = new_run_dir(spark, "components")
    current = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .filter("u <> v").distinct())
    current = materialize(current, f"{run_dir}/edges-0")
    mark, rnd = _edge_mark(current), 0
    while mark[0]:
        rnd += 1
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u")
                   .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                             F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                   .select("e.*").filter("u <> v").distinct())
        current = materialize(smaller, f"{run_dir}/edges-{rnd}")
        before, mark = mark, _edge_mark(current)
        if mark == before:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _edge_mark(edges: DataFrame) -> tuple:
    """Count and order-free fingerprint of an edge table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
