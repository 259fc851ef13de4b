"""Packing of tokenised documents into sequences of bounded length by a grouping genetic algorithm.

A candidate solution is a list of sequences.  Crossover injects well-filled
sequences of one parent into the other, removes the sequences that repeat their
documents, and places the displaced documents by best fit.  Pieces are dealt
evenly into shards of bounded size; several islands evolve each shard apart,
then pass their best solutions to the next island and go on.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.bpe import encode, load_encoding
from sluice.llm.shingles import text_batches
from sluice.sources.tables import materialize, new_run_dir

#: Pieces in one shard, on average.
SHARD_PIECES = 4096


class BestFit:
    """Open sequences by free room; the fullest one that still takes a piece is found in one step."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms, self.free = capacity, 0, [[] for _ in range(capacity + 1)]

    def add(self, items: list[int], room: int) -> None:
        self.free[room].append(items)
        self.rooms |= 1 << room

    def place(self, item: int, length: int) -> None:
        fitting = self.rooms >> length
        if not fitting:
            self.add([item], self.capacity - length)
            return
        room = length + (fitting & -fitting).bit_length() - 1
        items = self.free[room].pop()
        if not self.free[room]:
            self.rooms ^= 1 << room
        items.append(item)
        self.add(items, room - length)

    def sequences(self) -> list[list[int]]:
        return [items for same in self.free for items in same]


def fitness(plan: list[list[int]], lengths: list[int], capacity: int) -> tuple:
    """Fewer sequences first, then the more unevenly filled, as those leave room to combine."""
    return len(plan), -sum(sum(lengths[i] for i in s) ** 2 for s in plan)


def crossover(one: list[list[int]], other: list[list[int]], lengths: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """``one`` with some of the well-filled sequences of ``other``."""
    fills = [sum(lengths[i] for i in s) for s in other]
    good = [s for s, fill in zip(other, fills) if fill == capacity or fill >= 0.999 * capacity and rng.random() < 0.5]
    chosen = [s for s in good if rng.random() < 0.5]
    taken = {i for s in chosen for i in s}
    packed = BestFit(capacity)
    displaced = []
    worst = 0.99 * capacity
    for s in chosen:
        packed.add(list(s), capacity - sum(lengths[i] for i in s))
    for s in one:
        fill = sum(lengths[i] for i in s)
        if taken.isdisjoint(s) and fill >= worst:
            packed.add(list(s), capacity - fill)
        else:
            displaced += [i for i in s if i not in taken]
    for i in sorted(displaced, key=lambda i: -lengths[i]):
        packed.place(i, lengths[i])
    return packed.sequences()


def evolve(lengths: list[int], capacity: int, elites: list[list[list[int]]], seed: int,
           population: int = 4, generations: int = 12) -> list[list[int]]:
    """The best plan found; stops early where no plan can have fewer sequences."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    plans = list(elites)
    while len(plans) < population and (not plans or min(map(len, plans)) > least):
        noise = 0.0 if not plans else 0.1
        packed = BestFit(capacity)
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 - noise * rng.random())):
            packed.place(i, lengths[i])
        plans.append(packed.sequences())
    scored = sorted(((fitness(p, lengths, capacity), k, p) for k, p in enumerate(plans)), key=lambda x: x[:2])
    for k in range(generations):
        if scored[0][0][0] <= least or len(scored) < 2:
            break
        one, other = rng.sample(scored, 2)
        child = crossover(one[2], other[2], lengths, capacity, rng)
        scored.append((fitness(child, lengths, capacity), population + k, child))
        scored = sorted(scored, key=lambda x: x[:2])[:population]
    return scored[0][2]


def cut_pieces(docs: DataFrame, ranks_path: str, capacity: int, separator: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): ids of each text and a closing ``separator``, cut where too long.

    All pieces of a cut text but the first have ``capacity`` ids.
    """
    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in text_batches(batches):
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array(encode(encoding, text or "") + [separator], "<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, separator: int = 0,
                   islands: int = 2, epochs: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces of a sequence lie side by side from offset 0.  NULL and empty texts
    are a lone separator.  Repeated rows and rows without doc_id are packed
    like any other; further columns are ignored.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "packing")
    pieces = materialize(cut_pieces(docs, ranks_path, capacity, separator), f"{run_dir}/pieces")
    shards = -(-pieces.count() // SHARD_PIECES)
    # rows are few and their work is long, so they are dealt by number and not by size
    tasks = max(1, min(shards * islands, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, shards)))
    pieces = pieces.withColumn("shard", shard)

    def island(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = row.lengths.tolist()
                elites = [[s.tolist() for s in plan] for plan in row.elites]
                plan = evolve(lengths, capacity, elites, hash((row.shard, row.island, len(elites))))
                yield pd.DataFrame({"shard": [row.shard], "island": [row.island], "lengths": [row.lengths], "plan": [plan]})

    found = (pieces.groupBy("shard").agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("elites", F.array().cast("array<array<array<int>>>")))
    for epoch in range(epochs):
        if epoch:
            # the best plan of each island and of its neighbour
            guest = found.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("plan").alias("guest"))
            found = (found.join(guest, ["shard", "island"])
                     .select("shard", "lengths", "island", F.array("plan", "guest").alias("elites")))
        found = materialize(found.repartition(tasks, "shard", "island").mapInPandas(
            island, "shard long, island int, lengths array<long>, plan array<array<int>>"), f"{run_dir}/epoch-{epoch}")
    best = found.groupBy("shard").agg(F.min(F.struct(F.size("plan").alias("n"), "island", "lengths", "plan")).alias("best"))
    slots = (best.select("shard", "best.lengths", F.posexplode("best.plan").alias("sequence", "items"))
             .select("shard", "sequence", F.transform("items", lambda i: F.get("lengths", i)).alias("sizes"))
             .select("shard", "sequence", "sizes", F.posexplode("sizes").alias("place", "length"))
             .withColumn("offset", F.aggregate(F.slice("sizes", F.lit(1), F.col("place")), F.lit(0).cast("long"), lambda a, x: a + x)))
    # pieces of one length are interchangeable: the n-th of a shard takes the n-th slot of that length
    nth = lambda *order: F.row_number().over(Window.partitionBy("shard", "length").orderBy(*order))
    slots = slots.select("shard", "length", nth("sequence", "place").alias("nth"), "offset",
                         (F.col("shard") * (1 << 32) + F.col("sequence")).alias("sequence_id"))
    return (pieces.withColumn("nth", nth("doc_id", "piece", "ids_crc32")).join(slots, ["shard", "length", "nth"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
