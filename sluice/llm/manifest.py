"""A tree of digests over a whole dataset, with a proof for every row.

The rows of a group are the leaves of a tree in which every 16 neighbours have
one parent; the roots of all groups are the leaves of one more tree.  A tree is
cut into aligned blocks of four levels.  A block is one binary value that holds
its digests in van Emde Boas order: the upper half of the levels, then the
subtrees below it one after another, each laid out the same way.  The roots of a
tree's blocks are the leaves of the next layer of blocks, so a block is all that
one task holds, and a proof reads one block per layer.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.tables import materialize, new_run_dir

#: Children of a node, and levels of a block.
FAN_OUT, LEVELS = 16, 4
#: Leaves of a full block.
BLOCK = FAN_OUT ** (LEVELS - 1)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes and a colon, '-' for NULL."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def parent(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


@functools.lru_cache(maxsize=None)
def layout(levels: int) -> list[np.ndarray]:
    """Where a block keeps its nodes: one array of addresses per level, the root's first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = layout(levels // 2), layout(levels - levels // 2)
    subtrees = np.arange(FAN_OUT ** len(upper))[:, None]
    start = sum(map(len, upper)) + subtrees * sum(map(len, lower))
    return [*upper, *((start + places).ravel() for places in lower)]


def levels_of(total: int) -> int:
    """Levels of the blocks of a tree with ``total`` leaves: no more than it takes to get to one root."""
    levels = 1
    while levels < LEVELS and total > FAN_OUT ** (levels - 1):
        levels += 1
    return levels


def build_block(leaves: list[str], levels: int) -> bytes:
    """All digests of a block; places of missing nodes stay zero."""
    places = layout(levels)
    nodes = np.zeros((sum(map(len, places)), 32), np.uint8)
    row = leaves
    for level in reversed(range(levels)):
        nodes[places[level][:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        row = [parent("".join(row[i:i + FAN_OUT])) for i in range(0, len(row), FAN_OUT)]
    return nodes.tobytes()


def proofs(block: bytes, leaves: int, levels: int, above: list[tuple[str, str]]) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Each leaf of a block with its proof: the digests left and right of it and of its ancestors, up to the root.

    ``above`` is the proof of the block's own root.
    """
    nodes = np.frombuffer(block, np.uint8).reshape(-1, 32)
    known = [("", above)]
    for level, places in enumerate(layout(levels)):
        count = -(-leaves // FAN_OUT ** (levels - 1 - level))
        text = nodes[places[:count]].tobytes().hex()
        if level == 0:
            known = [(text, above)]
            continue
        below = []
        for i in range(count):
            first, last = i // FAN_OUT * FAN_OUT * 64, (i // FAN_OUT + 1) * FAN_OUT * 64
            below.append((text[i * 64:i * 64 + 64], [(text[first:i * 64], text[i * 64 + 64:last]), *known[i // FAN_OUT][1]]))
        known = below
    yield from known


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position``, from 0, and ``total`` within each ``group``.

    Rows are sorted over all tasks; what a task lacks to number its part of a
    group are the sizes of the parts before it, a table of a few rows per task.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranged = (rows.repartitionByRange(tasks, "group", *order).sortWithinPartitions("group", *order)
              .withColumn("_task", F.spark_partition_id()).withColumn("_place", place))
    ranged = materialize(ranged, new_run_dir(spark, "manifest-rows"))
    parts = ranged.groupBy("_task", "group").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("_rows").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_task", "group", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("total"))
    return ranged.join(parts, ["_task", "group"]).withColumn("position", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift")


def blocks_of(nodes: DataFrame) -> DataFrame:
    """(group, total, block, held, nodes, root): ``nodes`` with their digests, in blocks.

    ``held`` lists the other columns of the nodes.
    """
    held = [c for c in nodes.columns if c not in ("group", "total", "position", "digest")]
    packed = (nodes.groupBy("group", "total", F.expr(f"position div {BLOCK}").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("position", "digest", F.struct(F.lit(0).alias("_"), *held).alias("held")))).alias("leaves"))
              .select("group", "total", "block", F.col("leaves.held").alias("held"), F.col("leaves.digest").alias("digests")))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, total in enumerate(batch.column("total").to_pylist()):
                row = batch.slice(i, 1)
                block = build_block(row.column("digests")[0].as_py(), levels_of(total))
                yield pa.RecordBatch.from_arrays([*row.columns[:4], pa.array([block], pa.binary()), pa.array([block[:32].hex()], pa.string())],
                                                 ["group", "total", "block", "held", "nodes", "root"])

    held_type = packed.schema["held"].dataType.simpleString()
    return packed.mapInArrow(build, f"group string, total long, block long, held {held_type}, nodes binary, root string")


def layers_of(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """All blocks of the trees of ``nodes``, written layer by layer; in the last one each tree has a single block."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    layers = [materialize(blocks_of(nodes), f"{folder}/0")]
    while most > BLOCK:
        most = -(-most // BLOCK)
        roots = layers[-1].select("group", F.ceil(F.col("total") / BLOCK).cast("long").alias("total"), F.col("block").alias("position"), F.col("root").alias("digest"))
        layers.append(materialize(blocks_of(roots), f"{folder}/{len(layers)}"))
    return layers


PROOF, ROOTS = "array<struct<left:string,right:string>>", "struct<subroot:string,root:string>"


def node_proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(group, position, held, digest, above, roots): each node of a layer with its proof.

    The input ``above`` has the proof of each block's root by group and position,
    and the ``roots`` that the block's nodes inherit.
    """
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proof_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        for batch in batches:
            for i, (group, total, block) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("group", "total", "block")))):
                held = batch.column("held")[i].values
                over = [(p["left"], p["right"]) for p in batch.column("above")[i].as_py()]
                found = list(proofs(batch.column("nodes")[i].as_py(), len(held), levels_of(total), over))
                for a in range(0, len(found), 512):
                    part = found[a:a + 512]
                    same = pa.array([i] * len(part), pa.int32())
                    proof = [[{"left": left, "right": right} for left, right in p] for _, p in part]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("group").take(same), pa.array(range(block * BLOCK + a, block * BLOCK + a + len(part)), pa.int64()),
                         held[a:a + 512], pa.array([d for d, _ in part], pa.string()), pa.array(proof, proof_type), batch.column("roots").take(same)],
                        ["group", "position", "held", "digest", "above", "roots"])

    held_type = blocks.schema["held"].dataType.elementType.simpleString()
    return (blocks.join(above.withColumnRenamed("position", "block"), ["group", "block"])
            .mapInArrow(walk, f"group string, position long, held {held_type}, digest string, above {PROOF}, roots {ROOTS}"))


def descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the lowest nodes, from those of the highest blocks down."""
    for layer in reversed(layers):
        found = node_proofs(layer, above)
        above = found.select("group", "position", "above", "roots")
    return found


def fold(digest: Column, proof: Column) -> Column:
    """The root that a digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, p: F.sha2(F.concat(p["left"], below, p["right"]), 256))


def prove_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: where each one's ``digest`` stands in the tree of them all.

    Rows of one ``group`` are leaves in the order of ``key``, then digest.  NULL
    comes first in both; groups follow each other by the bytes of their names.
    ``proof`` lists the digests to the left and right of the row and of each of
    its ancestors, see ``fold``.  Repeated rows are leaves of their own, and a
    table without rows has no proofs.  All columns travel with the digests, so
    leave out large ones.  Columns named like the three new ones are replaced.
    """
    folder = new_run_dir(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "proof")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), "digest", F.col(key).alias("key"), F.struct(*rows.columns).alias("row"))
    trees = layers_of(numbered(leaves, ["key", "digest"]).drop("key"), f"{folder}/rows")
    subroots = trees[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest"))
    top = layers_of(numbered(subroots, ["name"]), f"{folder}/groups")

    roots = lambda subroot, root: F.struct(subroot.alias("subroot"), root.alias("root"))
    above = top[-1].select("group", F.col("block").alias("position"), F.array().cast(PROOF).alias("above"),
                           roots(F.lit(None).cast("string"), F.col("root")).alias("roots"))
    above = descend(top, above).select(F.col("held.name").alias("group"), F.lit(0).cast("long").alias("position"), "above",
                                       roots(F.col("digest"), F.col("roots.root")).alias("roots"))
    return descend(trees, above).select("held.row.*", "roots.*", F.col("above").alias("proof"))
