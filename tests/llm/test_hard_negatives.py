"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math
import os

import numpy as np

from larder.llm import hard_negatives
from larder.llm.hard_negatives import MultiIndex


def brute_force(rows, anchors, count=5):
    kept = [(i, label, [math.floor(256 * float(c)) for c in v]) for i, label, v in rows if i is not None and label is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    out = set()
    for anchor, label, own in kept:
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, other, v in kept if i != anchor and len(v) == len(own))
            for p, positive, _ in [s for s in scored if s[2] == label][:count]:
                fit = [(-s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
                out |= {(anchor, positive, n + 1, i, -p, s) for n, (s, i) in enumerate(fit[:count])}
    return out


def test_embeddings_table(spark, sf001, odd_dir, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 150)
    for folder in (sf001, odd_dir):
        df = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
        out = hard_negatives.hard_negatives(df, df.where("vec_id % 50 = 0")).collect()
        rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
        assert len(out) > 20 and {tuple(r) for r in out} == brute_force(rows, {i for i, _, _ in rows if i is not None and i % 50 == 0})


def test_ties_odd_vectors_and_clashing_columns(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-2, 3, 4) / 4).tolist()) for i in range(400)]
    rows += [(900, 1, None), (901, 1, []), (902, 1, [math.nan] * 4), (903, None, [1.0] * 4), (None, 1, [1.0] * 4), (904, 1, [0.5, None]), (910, 2, [0.5, 0.5]), (911, 1, [0.5, 0.45]), (912, 2, [1.0, 0.0]), (913, 1, [0.0] * 4)]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, label int, embedding array<double>, block int, score string")
    anchors = df.where("vec_id % 10 = 0 OR vec_id = 913")
    out = {tuple(r) for r in hard_negatives.hard_negatives(df, anchors).collect()}
    assert out == brute_force(rows, {i for i, _, _ in rows if i is not None and (i % 10 == 0 or i == 913)}) and any(r[0] == 910 for r in out)
    assert hard_negatives.hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_cells_come_by_falling_bound_and_hold_their_rows():
    rng = np.random.default_rng(3)
    x, q = rng.integers(-99, 99, (500, 6)), rng.integers(-99, 99, 6)
    index = MultiIndex(np.arange(500), np.zeros(500, int), x)
    cells = list(index.cells(q))
    assert sorted(c for _, c in cells) == list(range(hard_negatives.CLUSTERS**2)) and [b for b, _ in cells] == sorted((b for b, _ in cells), reverse=True)
    assert all((index.x[index.first[c] : index.first[c + 1]] @ q <= bound + 1e-6).all() for bound, c in cells)
