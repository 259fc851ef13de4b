"""Similarity join of texts on their word shingles, with count vectors in an R-tree.

Every text is the set of its distinct word shingles.  Hashing the shingles into
groups gives a point, the count per group.  Two sets share at most the sum of
the smaller count of each group, so an R-tree over the points rejects whole
nodes and then pairs without looking at the sets; surviving pairs are compared
exactly.

Hashed counts of unrelated texts of like length are alike, so one tree over a
whole corpus would compare nearly all of them.  The corpus is therefore first
divided into cells of texts with a key in common, and a tree is built and
searched per cell.  Large cells are cut into blocks of near size that meet
pairwise in separate tasks.  Two kinds of keys serve high and low thresholds:

- Sets at or above a high threshold differ in few shingles.  Dealt into more
  groups than that, at least one group of theirs is equal in content, so no link
  is lost.
- Below ``GROUPS_FROM`` percent such groups hold so few shingles that any shared
  passage makes some equal.  There a key is the smallest shingles under several
  hash functions.  It takes so many keys that a link goes unseen with a
  probability of at most ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.membership import only_listed
from sluice.llm.shingles import mix, shingle_sets, sorted_groups, text_slices
from sluice.operators.keys import linked_components
from sluice.sources.tables import materialize, new_run_dir

#: Sizes of one class differ by this factor at most.
CLASS_RATIO = 1.5
#: Texts in one block; two blocks meet in one task.
BLOCK_ROWS = 128
#: Coordinates of a point, and entries of an R-tree node.
GROUPS, FANOUT = 64, 16
#: Threshold in percent from which groups of shingles make the keys.
GROUPS_FROM = 85
#: Smallest shingles in one key, and the chance that a pair right at the threshold has no key in common.
MINIMA, MISS = 6, 1e-9


def size_class(n: int) -> int:
    return int(math.log(n) / math.log(CLASS_RATIO) + 1e-9)


def largest_size(c: int) -> int:
    return math.ceil(CLASS_RATIO ** (c + 1) * (1 + 1e-9))


def class_groups(c: int, percent: int) -> tuple[int, int]:
    """Groups for class ``c`` and how many of them may be empty.

    The smaller set of a linked pair has at most ``largest_size(c)``
    shingles, so the two differ in ``(100 - percent) / percent`` of that at most.
    """
    differ = largest_size(c) * (100 - percent) // percent
    if not differ:
        return 0, 0
    spare = 2 + (differ + 1) // 64
    return differ + 1 + spare, spare


def group_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Content keys of the groups of one set; linked, unequal sets have one in common.

    A set takes part in its own size class and, where a smaller partner could
    lie in the class below, in that one too.  Empty groups say little, so they
    count only when a set has more of them than the groups held in reserve.
    """
    keys = []
    n = len(hashes)
    c = size_class(n) + 1 if n else 0
    while c > 0 and (c > size_class(n) or n * percent <= 100 * largest_size(c - 1)):
        c -= 1
        groups, spare = class_groups(c, percent)
        if not groups:
            continue
        salted = mix(hashes + np.uint64(c + 1))
        group = (salted >> np.uint64(33)).astype(np.int64) % groups
        order = np.argsort(group, kind="stable")
        ranked = group[order]
        first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        digest = np.add.reduceat(mix(salted ^ np.uint64(0x5851F42D4C957F2D))[order], first)
        present = ranked[first]
        if groups - len(present) > spare:
            missing = np.setdiff1d(np.arange(groups), present)
            present = np.concatenate((present, missing))
            digest = np.concatenate((digest, np.zeros(len(missing), np.uint64)))
        place = present.astype(np.uint64) * np.uint64(64) + np.uint64(c)
        keys.append(mix(digest + mix(place)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def minimum_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set from its smallest shingles under many hash functions."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    count = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** MINIMA))
    factors = mix(np.arange(1, count * MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (factors[:, None] * short[at:at + 512]).min(1), out=least)
    keys = np.arange(count, dtype=np.uint64)
    for column in least.reshape(count, MINIMA).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def points_of(sets: list[np.ndarray]) -> np.ndarray:
    """Count of shingles per hash group, one row per set."""
    return np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])


class CountTree:
    """Packed R-tree over count vectors: nodes keep the largest count per group and the smallest total."""

    def __init__(self, points: np.ndarray):
        totals = points.sum(1)
        widest = np.argsort(-points.var(0))[:2]
        slab = np.argsort(np.argsort(totals, kind="stable"), kind="stable") // (FANOUT * 4)
        self.order = np.lexsort((points[:, widest[-1]], points[:, widest[0]], slab))
        high, low = points[self.order], totals[self.order]
        self.levels = [(high, low)]
        while len(low) > 1:
            self._add_level()
            high, low = self.levels[-1]

    def _add_level(self) -> None:
        high, low = self.levels[-1]
        cuts = np.arange(0, len(low), FANOUT)
        self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(low, cuts)))

    def pairs(self, other: CountTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of points in both trees whose overlap bound allows a link."""
        height = max(2, len(self.levels), len(other.levels))
        for tree in (self, other):
            while len(tree.levels) < height:
                tree._add_level()
        stack = [(height - 2, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            i, j = i * FANOUT, j * FANOUT
            (ha, la), (hb, lb) = self.levels[level], other.levels[level]
            bound = np.minimum(ha[i:i + FANOUT, None], hb[None, j:j + FANOUT]).sum(2)
            x, y = np.nonzero(bound * (100 + percent) >= percent * (la[i:i + FANOUT, None] + lb[None, j:j + FANOUT]))
            if level:
                stack.extend((level - 1, p, q) for p, q in zip((i + x).tolist(), (j + y).tolist()))
            else:
                yield self.order[i + x], other.order[j + y]


def local_links(ids: list, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple]:
    """Links that connect the given texts as their exact similarities do, as few as suffice.

    ``sides`` tells the two blocks apart: 0 and 1 meet each other, equal sides
    meet only where the whole group is one side.
    """
    whole = [frozenset(s.tolist()) for s in sets]
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    points = points_of(sets)
    left = np.flatnonzero(sides == sides.min())
    right = np.flatnonzero(sides == sides.max())
    one, two = CountTree(points[left]), CountTree(points[right])
    links = []
    for xs, ys in one.pairs(two, percent):
        for i, j in zip(left[xs].tolist(), right[ys].tolist()):
            if i == j or (a := find(i)) == (b := find(j)):
                continue
            shared = len(whole[i] & whole[j])
            if shared * (100 + percent) >= percent * (len(whole[i]) + len(whole[j])):
                root[a] = b
                links.append((ids[i], ids[j]))
    return links


def text_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, near_keys) of every text; set_key is NULL for an empty set."""
    near_keys = group_keys if percent >= GROUPS_FROM else minimum_keys

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts):
                sets = shingle_sets(texts[part], words)
                keys = [np.array([mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1)))]).tobytes()
                        if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.start:part.stop], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()),
                     pa.array([near_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "near_keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        classify, "doc_id long, n_shingles long, set_key binary, near_keys array<long>")


def link_similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    Texts link when ``100 * shared >= percent * union`` over their distinct
    shingles of ``words`` words; component_id is the smallest doc_id reachable
    over links.  Texts with equal sets are one class from the start, whatever
    their number.  A NULL or empty text has no shingle and is its own component.
    Rows without doc_id follow their class, or get NULL if no other row is in
    it.  Other columns of ``docs`` are ignored.
    """
    run_dir = new_run_dir(docs.sparkSession, "shingle-join")
    classes = materialize(text_classes(docs, words, percent), f"{run_dir}/classes")
    heads = (classes.filter("set_key is not null").groupBy("set_key")
             .agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("copies")))
    keyed = (classes.filter("size(near_keys) > 0").join(heads, (classes.doc_id == heads["head"]) & (classes.set_key == heads.set_key))
             .select("head", "n_shingles", F.explode("near_keys").alias("key")))
    first = F.first("head").over(Window.partitionBy("key").orderBy("head"))
    near = keyed.select("head", first.alias("other")).filter("head <> other")
    cells = linked_components(near, "head", "other")
    members = cells.select("node", "component").unionByName(
        cells.select(F.col("component").alias("node"), "component").distinct())
    links = materialize(_cell_links(docs, classes, members, words, percent), f"{run_dir}/links")
    joined = linked_components(links, "a", "b")
    heads = materialize(heads.join(joined, heads["head"] == joined["node"], "left")
                        .select("set_key", "copies", F.coalesce("component", "head").alias("component_id")), f"{run_dir}/heads")
    # fewer than a thousand classes can each hold a thousandth of all rows; these don't meet in a shuffle
    is_common = F.col("copies") * 1000 > classes.count()
    common = heads.filter(is_common).select("set_key", F.struct("component_id").alias("common"))
    rows = classes.select("doc_id", "n_shingles", "set_key").join(F.broadcast(common), "set_key", "left")
    settled = F.col("common").isNotNull() | F.col("set_key").isNull()
    rare = rows.filter(~settled).join(heads.filter(~is_common), "set_key")
    return (rows.filter(settled).withColumn("component_id", F.col("common.component_id")).unionByName(rare.drop("copies"))
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _cell_links(docs: DataFrame, classes: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links (a, b) inside the cells."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(math.log(100 / percent) * 1.0001)).cast("int")
    sized = (members.join(classes.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
             .select("node", "component", band.alias("band")))
    sized = materialize(sized, new_run_dir(docs.sparkSession, "shingle-cells"))
    # blocks per size band of each cell; linked texts lie in one band or in neighbouring ones
    bands = sized.groupBy("component", "band").agg(F.count(F.lit(1)).alias("n"))
    counts = (bands.groupBy("component")
              .agg(F.sum("n").alias("rows"),
                   F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")))).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("band")]).cast("int")
    placed = sized.join(counts, "component").withColumn("own", own)
    number = lambda c: F.coalesce(F.try_element_at("blocks", c), F.lit(0))
    seq = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    name = lambda b1, s1, b2, s2: F.xxhash64("component", b1, s1, b2, s2)
    here, below, above = F.col("band"), F.col("band") - 1, F.col("band") + 1
    side = lambda key, s: F.struct(key.alias("task"), s.cast("int").alias("side"))
    tasks = F.when(F.col("rows") <= BLOCK_ROWS, F.array(side(F.xxhash64("component"), F.lit(0)))).otherwise(F.concat(
        F.transform(seq(number(here)), lambda s: side(
            name(here, F.least(s, F.col("own")), here, F.greatest(s, F.col("own"))), s < F.col("own"))),
        F.transform(seq(number(above)), lambda s: side(name(here, F.col("own"), above, s), F.lit(0))),
        F.transform(seq(number(below)), lambda s: side(name(below, s, here, F.col("own")), F.lit(1)))))
    placed = placed.select(F.col("node").alias("doc_id"), tasks.alias("tasks"))
    texts = only_listed(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", sized.select("node")).join(placed, "doc_id")
    spread = texts.select("doc_id", "text", F.explode("tasks").alias("t")).select("doc_id", "text", "t.*")

    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, "task"):
            if len(group) > 1:
                links = local_links(group["doc_id"].tolist(), shingle_sets(group["text"].tolist(), words),
                                    group["side"].to_numpy(), percent)
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    return spread.repartition("task").sortWithinPartitions("task").mapInPandas(verify, "a long, b long")
