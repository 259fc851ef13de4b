"""Exact search for the largest inner products, by buckets of vector length.

Vectors of like length share a bucket.  A query needs a bucket only if the
longest vector there could still reach the query's k-th best product so far,
which a first look at the longest vectors of all provides.  In a bucket that
product becomes a bound on the cosine; by how tight it is, either the lengths
or the largest coordinates of the query sort out candidates before the products
are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.blocks import best_rows, by_length, is_whole, kth_best, matrix, meet_in_blocks, ranked
from sluice.sources.tables import materialize, new_run_dir

#: Lengths in a bucket differ by this factor; larger buckets are cut into blocks of about so many rows.
LENGTH_RATIO, BLOCK_ROWS = 1.1, 4096
#: From this cosine bound on, coordinates sort out more than lengths do.
TIGHT = 0.7


def candidates(query: np.ndarray, size: float, rows: np.ndarray, sizes: np.ndarray, bar: float) -> np.ndarray:
    """Rows whose product with the query may reach ``bar``."""
    if bar <= 0 or size == 0:
        return np.arange(len(rows)) if bar <= 0 else np.zeros(0, np.int64)
    cosine = bar / (size * sizes.max()) if sizes.max() else math.inf
    if cosine > 1 + 1e-9:
        return np.zeros(0, np.int64)
    kept = np.flatnonzero(sizes * size >= bar * (1 - 1e-9))
    if cosine >= TIGHT:
        unit, cosine = query / size, min(1.0, cosine)
        for f in np.argsort(-np.abs(unit))[:3]:
            # what this coordinate gives, and the most that all others can add
            share = rows[kept, f] / sizes[kept]
            rest = np.sqrt(np.maximum(0.0, (1 - share ** 2) * (1 - unit[f] ** 2)))
            kept = kept[share * unit[f] + rest >= cosine - 1e-9]
    return kept


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    Both frames hold ``vec_id`` and ``vector``, an array of whole numbers whose
    products stay below 2**53; other columns are ignored.  A query isn't its own
    candidate; ties go to the smaller vec_id.  Vectors that are NULL or hold NULL
    take no part, nor do rows without vec_id.  Vectors of each length are searched
    among themselves.  Repeated rows count once; of several vectors under one
    vec_id the one with the largest product counts.
    """
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    usable = lambda df: (df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector"))
                         .filter(F.col("vec_id").isNotNull() & is_whole("vector")).withColumn("size", size))
    return by_length(usable(vectors).distinct(), usable(queries).distinct(), "vector",
                     lambda vectors, queries, length, rows: _search_buckets(vectors, queries, length, k), "query_id long, rank int, vec_id long, score long")


def _search_buckets(vectors: DataFrame, queries: DataFrame, length: int, k: int) -> DataFrame:
    spark = vectors.sparkSession
    bucket = F.when(F.col("size") > 0, F.floor(F.log("size") / math.log(LENGTH_RATIO))).otherwise(-1).cast("int")
    vectors = vectors.withColumn("bucket", bucket)
    buckets = vectors.groupBy("bucket").agg(F.max("size").alias("longest"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")).collect()
    head = sorted(vectors.orderBy(F.desc("size"), "vec_id").limit(BLOCK_ROWS).select("vec_id", "vector").collect())
    shared = spark.sparkContext.broadcast((np.array([r[0] for r in head], np.int64),
                                           np.array([r[1] for r in head], np.float64).reshape(len(head), max(length, 1)),
                                           [(b["bucket"], b["longest"], b["blocks"]) for b in buckets]))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, buckets = shared.value
        for batch in batches:
            row, block, bars = [], [], []
            for i, (query_id, vector, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("vec_id", "vector", "size")))):
                other = ids != query_id
                bar = kth_best(ids[other], (rows @ np.array(vector, np.float64))[other], k)
                for b, longest, blocks in buckets:
                    if size * longest >= bar * (1 - 1e-9):
                        row += [i] * blocks
                        block += [{"bucket": b, "block": n} for n in range(blocks)]
                        bars += [bar] * blocks
            picked = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(picked), batch.column("vector").take(picked),
                 pa.array(block, pa.struct([("bucket", pa.int32()), ("block", pa.int32())])), pa.array(bars, pa.float64())],
                ["query_id", "query", "block", "bar"])

    visits = materialize(queries.mapInArrow(visit, "query_id long, query array<long>, block struct<bucket:int,block:int>, bar double"),
                         new_run_dir(spark, "bucket-visits"))
    blocks = spark.createDataFrame([(b["bucket"], b["blocks"]) for b in buckets] or [(0, 1)], "bucket int, blocks int")
    members = (vectors.join(F.broadcast(blocks), "bucket")
               .select("vec_id", "vector", F.struct("bucket", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block")).alias("block")))

    def search(members: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(visits):
            members = members.sort_values("vec_id")
            ids, rows = members["vec_id"].to_numpy(), matrix(members["vector"])
            sizes = np.sqrt((rows * rows).sum(1))
            for query_id, query, bar in zip(visits["query_id"].tolist(), matrix(visits["query"]), visits["bar"].tolist()):
                kept = candidates(query, math.sqrt(query @ query), rows, sizes, bar)
                kept = kept[ids[kept] != query_id]
                scores = (rows if len(kept) > len(rows) // 2 else rows[kept]) @ query
                scores = scores[kept] if len(scores) != len(kept) else scores
                near = np.flatnonzero(scores >= max(bar, kth_best(ids[kept], scores, k)))
                best = near[best_rows(ids[kept[near]], scores[near], k)]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[kept[best]], "score": scores[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return ranked(meet_in_blocks(members, visits, search, "query_id long, vec_id long, score long"), k)
