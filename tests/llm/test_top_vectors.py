"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import os

import numpy as np

from larder.llm import top_vectors


def brute_force(rows, queries, k):
    good = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            good.setdefault(i, []).append([math.floor(1024 * float(x)) for x in v])
    out = set()
    for q in queries:
        if q in good:
            own = good[q][0]
            found = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, vs in good.items() for v in vs if i != q and len(v) == len(own))
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])}
    return out


def test_embeddings_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()]
        out = top_vectors.nearest_embeddings(spark, folder).collect()
        assert {tuple(r) for r in out} == brute_force(rows, {i for i, _ in rows if i % 100 == 0}, 10)


def test_blocks_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "ROWS", 150)
    monkeypatch.setattr(top_vectors, "QUERIES", 7)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(900)] + [(i, rows_[:]) for i, rows_ in ((2000 + j, [0.5] * 6) for j in range(30))]
    rows += [(3001, None), (3002, []), (3003, [None] * 6), (3004, [float("nan")] * 6), (3005, [float("inf")] * 6), (None, [9.0] * 6), (3006, [1.0, 2.0]), (3010, [0.0] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    out = top_vectors.top_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=5).collect()
    assert {tuple(r) for r in out} == brute_force(rows, {i for i, _ in rows if i is not None and i % 10 == 0}, 5)
    assert top_vectors.top_vectors(vectors.where("false"), vectors).count() == 0


def test_index_leaves_few_rows_to_decide():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(5000, 64))
    rows = np.floor(1024 * rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.int64)
    near = top_vectors.top_of_block(rows[:50], rows, 11)
    for i in range(50):
        assert near[i][np.argsort(-(rows @ rows[i]))[:11]].all()
    assert near.mean() < 0.1


def test_only_query_is_the_zero_vector():
    rows = np.arange(60).reshape(20, 3)
    assert top_vectors.top_of_block(np.zeros((1, 3), np.int64), rows, 5).all()
