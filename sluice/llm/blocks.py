"""Vectors as matrices, and searches of query rows against bounded blocks of candidates."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query rows that one task takes against one block.
QUERY_ROWS = 4096


def is_whole(vector: str) -> Column:
    """The vector has components, and all are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def by_length(vectors: DataFrame, queries: DataFrame, vector: str, search: Callable[[DataFrame, DataFrame, int, int], DataFrame],
              schema: str) -> DataFrame:
    """``search(vectors, queries, length, rows)`` for the vectors of each length, as only these can be compared."""
    counts = vectors.groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy("size").collect()
    found = vectors.sparkSession.createDataFrame([], schema)
    for length, rows in counts:
        own = (df.filter(F.size(vector) == length) for df in (vectors, queries))
        part = search(*own, length, rows)
        found = part if len(counts) == 1 else found.unionByName(part)
    return found


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best scores of different ids stand, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def kth_best(ids: np.ndarray, scores: np.ndarray, k: int) -> float:
    """The ``k``-th best score of different ``ids``, which are sorted; minus infinity where there are fewer."""
    if len(ids) and (ids[1:] == ids[:-1]).any():
        scores = np.maximum.reduceat(scores, np.flatnonzero(np.append(True, ids[1:] != ids[:-1])))
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def meet_in_blocks(members: DataFrame, visits: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search(members, visits)`` for the rows of each ``block``.

    Many queries may visit one block; they are dealt into parts of bounded size
    and the block is repeated for each.
    """
    busy = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int")
    dealt = visits.join(busy, "block").withColumn("part", part).drop("parts")
    repeated = members.join(busy, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return repeated.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(search, schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best distinct rows per query, ties to the smaller vec_id."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
