"""Vector codes against plain Python that compares every vector with every entry."""

from __future__ import annotations

import hashlib
import math
import os
from collections import defaultdict

import numpy as np

from larder.llm import vector_codes


def brute_force(rows):
    """Rows of `embedding_codes` for (vec_id, vector, label), computed one part at a time."""
    kept = sorted((i, [math.floor(4096 * float(x)) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    cut = [[v[p * width : (p + 1) * width] for p in range(8)] for _, v, _ in kept]
    books = [[parts[p] for parts in cut[:16]] for p in range(8)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            own = defaultdict(list)
            for parts in cut:
                own[assign(parts[p], books[p])[1]].append(parts[p])
            books[p] = [[sum(c) // len(own[e]) for c in zip(*own[e], strict=True)] if own[e] else entry for e, entry in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [[assign(parts[p], books[p]) for p in range(8)] for parts in cut]
    errors, by_label = [sum(d for d, _ in one) for one in found], defaultdict(int)
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += error
    return sorted((i, "".join(f"{e:02x}" for _, e in one), error, by_label[label], digest) for (i, _, label), one, error in zip(kept, found, errors, strict=True))


def test_embeddings_table(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()]
        assert sorted(map(tuple, vector_codes.embedding_codes(spark, folder).collect())) == brute_force(rows)


def test_nearest_entries_with_ties_and_far_points():
    rng = np.random.default_rng(5)
    for book in (rng.integers(-9, 9, (64, 3)), np.zeros((16, 2), np.int64), rng.integers(-(2**20), 2**20, (1, 8))):
        x = np.concatenate([rng.integers(-12, 12, (300, book.shape[1])), np.full((1, book.shape[1]), 2**27)])
        apart = ((x[:, None] - book[None]) ** 2).sum(2)
        entry, distance = vector_codes.nearest_entries(x, book)
        assert (entry == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int, code string"
    rows = [(3, [0.5] * 10, 1, "x"), (1, [0.25] * 10, None, "x"), (1, [0.25] * 10, None, "x"), (4, [1e300] * 10, 1, "x"), (None, [1.0] * 10, 1, "x"), (5, [1.0], 1, "x"), (6, [], 1, "x"), (7, None, 1, "x"), (8, [math.nan] * 10, 1, "x")]
    df = spark.createDataFrame(rows, schema)
    books = vector_codes.codebooks(df, parts=4)
    out = vector_codes.encoded(df, books, ["label"]).collect()
    assert books.shape == (4, 4, 3) and sorted(r.vec_id for r in out) == [1, 1, 3, 4] and {r.error for r in out} == {0}
    none = df.limit(0)
    assert vector_codes.encoded(none, vector_codes.codebooks(none)).count() == 0
