"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelflow.llm import nearest


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "DATA_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest, "LEAF", 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[100:180] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [float("inf")] + [0.0] * 5)]
    df = (spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
          .select("vec_id", nearest.quantised(F.col("embedding")).alias("vector")))
    found = nearest.nearest_by_product(df, df.where("vec_id % 10 = 0"), 7).collect()
    whole = np.floor(np.float32(vectors).astype(float) * 64).astype(int)
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:7]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert got == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert len(found) == 40 * 7


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (None, [3.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in nearest.nearest_by_product(df, df.where("vec_id = 1"), 5).collect()] == [(1, 1, 2, 2)]
    assert nearest.nearest_by_product(df.limit(0), df.limit(0), 5).count() == 0


def test_far_groups_are_skipped(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 16)
    compared, compare = [], nearest.DualSearch.compare
    monkeypatch.setattr(nearest.DualSearch, "compare",
                        lambda self, q, d: (compared.append(len(q) * len(d)), compare(self, q, d)))
    rng = np.random.default_rng(5)
    data = np.repeat(np.eye(8) * 1000, 50, axis=0) + rng.integers(0, 9, (400, 8))
    ids = np.arange(400)
    found = nearest.DualSearch(data[::10], ids[::10], data, ids, 3)
    products = (data[::10] @ data.T).astype(float)
    products[np.arange(40), ids[::10]] = -np.inf
    assert (found.ids == np.lexsort((np.broadcast_to(ids, products.shape), -products), axis=-1)[:, :3]).all()
    assert sum(compared) < products.size / 2
