"""Vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

import numpy as np

from sluice.llm import inner_product, nearest

NAN, INF = float("nan"), float("inf")


def vectors(seed, n=900, clusters=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 12))
    rows = centres[rng.integers(0, clusters, n)] + 0.3 * rng.normal(size=(n, 12))
    rows[100:140] = rows[100]
    return rows


def test_nearest_vectors(spark, monkeypatch):
    rows = vectors(1)
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [NAN] * 12), (2003, [None] * 12), (2004, [INF] * 12), (2005, [1.0]), (None, [1.0] * 12), (2006, [])]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(df, df.filter("vec_id % 10 = 0"), k=5, leaf_rows=64, share=0.7, least=100).toPandas()
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 10):
        own = found[found.query_id == q].sort_values("rank")
        cosines = units @ units[q]
        cosines[q] = -2
        assert q not in set(own.vec_id) and own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, cosines[own.vec_id]) and (own.score.diff().dropna() <= 0).all()
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(900), -np.round(cosines, 12)))[:5].tolist()))
    assert hits >= 0.9 * 450
    assert found[found.query_id == 110].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]


def test_copies_do_not_use_up_the_search(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(24_000, 32))
    rows[16_000:] = rows[16_000]
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    # rows near the copied one, but with five nearer neighbours
    near = np.argsort(-(units[:16_000] @ units[16_000]))[:600]
    fifth = np.partition(units[near] @ units[:16_000].T, -6)[:, -6]
    asked = near[fifth > units[near] @ units[16_000]][:150]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(df, df.filter(df.vec_id.isin(asked.tolist()))).toPandas().groupby("query_id").vec_id.agg(set)
    hits = []
    for q in asked.tolist():
        cosines = np.round(units @ units[q], 12)
        cosines[q] = -2
        hits.append(len(found[q] & set(np.lexsort((np.arange(len(rows)), -cosines))[:5].tolist())))
    assert np.mean(hits) >= 0.99 * 5


def test_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest.nearest_vectors(df, df, k=5).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert nearest.nearest_vectors(df.limit(0), df.limit(0)).collect() == []
    products = df.select("vec_id", df.embedding.cast("array<long>").alias("vector"))
    assert [tuple(r) for r in inner_product.largest_products(products, products).orderBy("query_id").collect()] == [(1, 1, 2, 1), (2, 1, 1, 1)]
    assert inner_product.largest_products(products.limit(0), products.limit(0)).collect() == []


def test_largest_products(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    rows = np.floor(vectors(2) * rng.exponential(20, (900, 1))).astype(int)
    rows[5] = 0
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(2000, None), (2001, [None] * 12)], "vec_id long, vector array<long>")
    found = inner_product.largest_products(df, df.filter("vec_id % 5 = 0"), k=20).toPandas()
    for q in range(0, 900, 5):
        scores = rows @ rows[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        own = found[found.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == order and own.score.tolist() == scores[order].tolist()


def test_repeated_rows_and_several_lengths(spark):
    rng = np.random.default_rng(4)
    rows = [(i, np.floor(64 * rng.normal(size=6 if i < 60 else 4)).tolist()) for i in range(90)]
    # the last id has two vectors
    copies = [*rows * 25, (89, [1.0, 2.0, 3.0, 4.0])]
    df = spark.createDataFrame(copies, "vec_id long, embedding array<double>").repartition(6)
    products = df.select("vec_id", df.embedding.cast("array<long>").alias("vector"))
    exact = {"cosine": nearest.nearest_vectors(df, df, k=5), "product": inner_product.largest_products(products, products, k=20)}
    for kind, found in exact.items():
        found, k = found.toPandas(), 5 if kind == "cosine" else 20
        for q, query in rows[:89]:
            best = {}
            for i, v in copies:
                if i != q and len(v) == len(query):
                    score = np.dot(v, query) / (np.linalg.norm(v) * np.linalg.norm(query) if kind == "cosine" else 1)
                    best[i] = max(best.get(i, -np.inf), score)
            order = sorted(best, key=lambda i: (-round(best[i], 12), i))[:k]
            own = found[found.query_id == q].sort_values("rank")
            assert own.vec_id.tolist() == order and np.allclose(own.score, [best[i] for i in order])
