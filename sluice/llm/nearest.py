"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves the vectors again and again along the direction between two
random ones.  A query walks all trees through one priority queue that holds the
nodes by their distance from the query, and opens leaves until these hold
enough distinct vectors, so that copies of one don't use up the search.  The
members of the opened leaves are then compared exactly.

The planes are fitted on a bounded sample; every row is indexed.  Vectors without
clusters leave a forest little to prune: for 9 in 10 true neighbours its leaves
must then hold about as many rows as the table.  ``share`` sets that effort.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.blocks import best_rows, by_length, is_whole, kth_best, matrix, meet_in_blocks, ranked
from sluice.sources.tables import materialize, new_run_dir

#: Rows that the planes are fitted on.
SAMPLE_ROWS = 20_000


def fit_planes(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and offsets of one tree's nodes; node i has the children 2i + 1 and 2i + 2."""
    rng = np.random.default_rng(seed)
    directions, offsets = np.zeros((2 ** depth - 1, sample.shape[1])), np.zeros(2 ** depth - 1)
    rows = {0: np.arange(len(sample))}
    for node in range(len(offsets)):
        inside = rows.pop(node)
        pair = sample[rng.choice(inside, 2)] if len(inside) else np.zeros((2, sample.shape[1]))
        line = pair[0] - pair[1]
        if not line.any():
            line = rng.normal(size=sample.shape[1])
        directions[node] = line / np.linalg.norm(line)
        along = sample[inside] @ directions[node]
        offsets[node] = np.median(along) if len(inside) else 0.0
        rows[2 * node + 1], rows[2 * node + 2] = inside[along <= offsets[node]], inside[along > offsets[node]]
    return directions, offsets


def leaves_of(units: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    directions, offsets = tree
    node = np.zeros(len(units), np.int64)
    while len(offsets) and node[0] < len(offsets):
        node = 2 * node + 1 + ((units * directions[node]).sum(1) > offsets[node])
    return node


def open_leaves(unit: np.ndarray, forest: list, sizes: dict[tuple[int, int], int], enough: int) -> list[tuple[int, int]]:
    """(tree, leaf) by distance over all trees until the leaves hold ``enough`` distinct vectors."""
    margins = [directions @ unit - offsets for directions, offsets in forest]
    queue = [(0.0, t, 0) for t in range(len(forest))]
    opened, held = [], 0
    while queue and held < enough:
        away, t, node = heapq.heappop(queue)
        if node >= len(margins[t]):
            if sizes.get((t, node)):
                opened.append((t, node))
                held += sizes[t, node]
            continue
        margin = margins[t][node]
        near, far = (2, 1) if margin > 0 else (1, 2)
        heapq.heappush(queue, (away, t, 2 * node + near))
        heapq.heappush(queue, (away + margin * margin, t, 2 * node + far))
    return opened


def row_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair; equal vectors give equal values wherever they lie."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 4, leaf_rows: int = 2048,
                    share: float = 1.3, least: int = 5000) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score.

    Both frames hold ``vec_id`` and ``embedding``; other columns are ignored.
    A query isn't its own neighbour.  Ties go to the smaller vec_id.  Leaves are
    opened until they hold ``share`` of the number of distinct vectors, and
    ``least`` of them; those in several trees count in each.
    Vectors that are NULL, zero or hold a NULL or non-finite component take no
    part, nor do rows without vec_id.  Vectors of each length are searched among
    themselves.  Repeated rows count once; of several vectors under one vec_id the
    nearest counts.
    """
    usable = lambda df: (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
                         .filter(F.col("vec_id").isNotNull() & is_whole("embedding") & F.exists("embedding", lambda x: x != 0)))

    def search(vectors: DataFrame, queries: DataFrame, length: int, rows: int) -> DataFrame:
        return _search_forest(vectors, queries, length, rows, k, trees, leaf_rows, share, least)

    return by_length(usable(vectors).distinct(), usable(queries).distinct(), "embedding", search, "query_id long, rank int, vec_id long, score double")


def _search_forest(vectors: DataFrame, queries: DataFrame, length: int, rows: int, k: int, trees: int, leaf_rows: int, share: float, least: int) -> DataFrame:
    spark = vectors.sparkSession
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int(min(1.0, SAMPLE_ROWS / max(1, rows)) * (1 << 20))
    sample = [r[0] for r in vectors.filter(drawn).orderBy("vec_id").select("embedding").collect()]
    sample = np.array(sample, np.float64).reshape(len(sample), length)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    depth = max(0, min(math.ceil(math.log2(max(1, rows) / leaf_rows)), int(math.log2(max(1, len(sample)) / 8))))
    forest = spark.sparkContext.broadcast([fit_planes(sample, depth, seed) for seed in range(trees)])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = np.array(batch.column("embedding").flatten()).reshape(batch.num_rows, -1)
                units = units / np.linalg.norm(units, axis=1, keepdims=True)
                for t, tree in enumerate(forest.value):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id"), batch.column("embedding"), pa.array([t] * len(units), pa.int32()),
                         pa.array(leaves_of(units, tree))], ["vec_id", "embedding", "tree", "leaf"])

    indexed = vectors.mapInArrow(index, "vec_id long, embedding array<double>, tree int, leaf long")
    leaves = (indexed.groupBy("tree", "leaf", F.xxhash64("embedding")).count()
              .groupBy("tree", "leaf").agg(F.sum("count"), F.count(F.lit(1))).collect())
    sizes = {(t, leaf): distinct for t, leaf, _, distinct in leaves}
    enough = max(least, int(share * sum(n for (t, _), n in sizes.items() if t == 0)))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_pylist(), batch.column("embedding")
            if not ids:
                continue
            units = np.array(vectors.flatten()).reshape(len(ids), -1)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            opened = [(i, *leaf) for i, unit in enumerate(units) for leaf in open_leaves(unit, forest.value, sizes, enough)]
            rows = pa.array([o[0] for o in opened], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(rows), vectors.take(rows), pa.array([o[1] for o in opened], pa.int32()),
                 pa.array([o[2] for o in opened], pa.int64())], ["query_id", "embedding", "tree", "leaf"])

    visits = queries.mapInArrow(visit, "query_id long, embedding array<double>, tree int, leaf long")
    # a leaf of many near vectors is kept in several blocks, and visited in all
    blocks = spark.createDataFrame([(t, leaf, -(-n // (2 * leaf_rows))) for t, leaf, n, _ in leaves] or [(0, 0, 1)],
                                   "tree int, leaf long, blocks int")
    name = lambda b: F.struct("tree", "leaf", b.cast("int").alias("block"))
    members = (indexed.join(F.broadcast(blocks), ["tree", "leaf"])
               .select("vec_id", "embedding", name(F.pmod(F.xxhash64("vec_id"), "blocks")).alias("block")))
    visits = (visits.join(F.broadcast(blocks), ["tree", "leaf"]).withColumn("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("query_id", F.col("embedding").alias("query"), name(F.col("b")).alias("block")))
    visits = materialize(visits, new_run_dir(spark, "leaf-visits"))

    def search(members: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(visits):
            members = members.sort_values("vec_id")
            ids, rows, wanted = members["vec_id"].to_numpy(), matrix(members["embedding"]), matrix(visits["query"])
            units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            for query_id, query in zip(visits["query_id"].tolist(), wanted):
                rough = np.where(ids == query_id, -np.inf, units @ (query / np.linalg.norm(query)))
                bar = kth_best(ids, rough, k)
                near = np.flatnonzero((rough >= bar - 1e-12) & (rough > -np.inf))
                exact = row_cosines(rows[near], query[None, :])
                best = best_rows(ids[near], exact, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return ranked(meet_in_blocks(members, visits, search, "query_id long, vec_id long, score double"), k)
