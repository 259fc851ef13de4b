"""Digest trees against a plain recursion over small tables."""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from sluice.llm import manifest
from sluice.llm.manifest import fold, prove_rows, row_digest

SCHEMA = "doc_id long, source string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves, at):
    """Root of a list of digests, and the siblings on the way from ``at``."""
    siblings = []
    while len(leaves) > 1:
        run = leaves[at // 16 * 16:at // 16 * 16 + 16]
        siblings += [*run[:at % 16], *run[at % 16 + 1:]]
        leaves, at = [sha("".join(leaves[i:i + 16])) for i in range(0, len(leaves), 16)], at // 16
    return leaves[0], siblings


def expected(rows):
    first = lambda v: (v is not None, v if v is not None else 0)
    source = lambda r: (r[1] is not None, (r[1] or "").encode())
    rows = sorted(rows, key=lambda r: (source(r), first(r[0]), leaf(r)))
    groups = [[leaf(r) for r in g] for _, g in groupby(rows, key=source)]
    subroots = [climb(g, 0)[0] for g in groups]
    out, at = [], 0
    for k, g in enumerate(groups):
        for i in range(len(g)):
            root, above = climb(subroots, k)
            out.append((rows[at][0], g[i], subroots[k], root, sha("".join(climb(g, i)[1] + above))))
            at += 1
    return sorted(out, key=repr)


def proved(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    df = df.select("doc_id", "source", row_digest(*(F.col(c) for c in ("doc_id", "source", "text"))).alias("digest"), F.lit("x").alias("root"))
    return prove_rows(df, "source", "doc_id")


def check(spark, rows):
    df = proved(spark, rows)
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    found = df.select("doc_id", "digest", "subroot", "root", F.sha2(siblings, 256), fold(F.col("digest"), F.col("proof")).alias("folded")).collect()
    assert all(r["folded"] == r["root"] for r in found)
    assert sorted((tuple(r)[:5] for r in found), key=repr) == expected(rows)


def test_groups_of_many_sizes(spark):
    rows = [(i, f"s{k}", f"text {i} é") for k, n in enumerate((1, 2, 15, 16, 17, 256, 257, 300)) for i in range(n)]
    rows += [(None, None, None), (5, None, ""), (5, None, ""), (6, "", "x" * 100_000), (None, "é", "a"), (3, "Z", None), (3, "a", None)]
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(7, "only", "text")])
    assert proved(spark, []).collect() == []


def test_trees_of_several_blocks(spark, monkeypatch):
    # one source of more than a full block, and more sources than one block takes
    check(spark, [(i, "big", "t") for i in range(manifest.BLOCK + 18)] + [(i, f"s{i}", "t") for i in range(40)])


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = proved(spark, [(i, "s", str(i)) for i in range(40)])
    assert df.filter(fold(F.sha2(F.lit("other"), 256), F.col("proof")) == F.col("root")).count() == 0


def test_blocks_use_every_address_once():
    for levels in range(1, manifest.LEVELS + 1):
        addresses = sorted(a for level in manifest.layout(levels) for a in level.tolist())
        assert addresses == list(range(len(addresses)))
    # four levels: the two upper ones, then 256 subtrees of two levels
    assert manifest.layout(4)[2][:2].tolist() == [17, 34] and manifest.layout(4)[3][:2].tolist() == [18, 19]
