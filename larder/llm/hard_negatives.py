"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Rows are dealt into blocks. One task holds a block, indexes it once, and answers the anchors as they stream by.
The index is an inverted multi-index: both halves of the vectors are clustered on their own, and a pair of
clusters is a cell. A query's inner product with a row is at most the sum of two half scores, each of which is
bounded by the cluster's centre and radius. Cells are visited from the highest bound down, by a heap over the
two sorted lists of half bounds, until no cell left can change any answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.shared import settled
from larder.llm.vectors import scaled, whole_vectors

#: Rows in a block, and clusters of each half.
ROWS, CLUSTERS = 8192, 16
#: Rows whose scores are computed before a query checks whether it is done; doubled each time.
STEP = 512


class Wanted(NamedTuple):
    """The `count` best rows of the anchor's label (`same`) or of others, scoring from `low` to `high`."""

    same: bool
    low: float
    high: float
    count: int


def _scores(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where that is exact too, since it is faster."""
    if float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * len(q) < 2**52:
        return (x.astype(np.float64) @ q.astype(np.float64)).astype(np.int64)
    return x @ q


class MultiIndex:
    """The rows of a block by cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        half = x.shape[1] // 2
        self.halves = [slice(0, half), slice(half, None)]
        found = [self._clusters(x[:, h].astype(np.float64)) for h in self.halves]
        self.centres, self.radii = [c for c, _, _ in found], [r for _, r, _ in found]
        cell = found[0][2] * CLUSTERS + found[1][2]
        order = np.argsort(cell, kind="stable")
        self.first = np.searchsorted(cell[order], np.arange(CLUSTERS**2 + 1))
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]

    @staticmethod
    def _clusters(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centres, radii and the cluster of each row, after a few rounds of k-means."""
        centres = x[np.linspace(0, len(x) - 1, CLUSTERS).astype(int)]
        for last in (False, False, False, True):
            own = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
            if not last:
                centres = np.stack([x[own == c].mean(0) if (own == c).any() else centres[c] for c in range(CLUSTERS)])
        radii = np.zeros(CLUSTERS)
        np.maximum.at(radii, own, np.sqrt(((x - centres[own]) ** 2).sum(1)))
        return centres, radii, own

    def cells(self, q: np.ndarray) -> Iterator[tuple[float, int]]:
        """Bound and number of every cell, from the highest bound down."""
        bounds = [c @ q[h] + r * np.sqrt((q[h].astype(np.float64) ** 2).sum()) for c, r, h in zip(self.centres, self.radii, self.halves, strict=True)]
        a, b = (np.argsort(-bound) for bound in bounds)
        high, other = bounds[0][a].tolist(), bounds[1][b].tolist()
        heap = [(-high[0] - other[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, a[i] * CLUSTERS + b[j]
            if j + 1 < CLUSTERS:
                heapq.heappush(heap, (-high[i] - other[j + 1], i, j + 1))
            if j == 0 and i + 1 < CLUSTERS:
                heapq.heappush(heap, (-high[i + 1] - other[0], i + 1, 0))

    def search(self, own_id: int, label: int, q: np.ndarray, wanted: list[Wanted]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores for each of `wanted`, best first, ties by smaller id."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        slack = 1e-9 * (1 + np.abs(q).sum()) * (1 + np.abs(self.x).max(initial=0))
        gathered, rows, step, cells = [], 0, STEP, self.cells(q)
        while True:
            bound, cell = next(cells, (-np.inf, -1))
            if rows >= step or cell < 0:
                at = np.concatenate([np.arange(*span) for span in gathered]) if gathered else np.zeros(0, int)
                self._add(found, at[self.ids[at] != own_id], label, q, wanted)
                gathered, rows, step = [], 0, 2 * step
                if cell < 0 or all(w.low > bound + slack or (len(s) == w.count and s[-1] > bound + slack) for (_, s), w in zip(found, wanted, strict=True)):
                    return found
            if cell >= 0 and self.first[cell] < self.first[cell + 1]:
                gathered.append((self.first[cell], self.first[cell + 1]))
                rows += self.first[cell + 1] - self.first[cell]

    def _add(self, found: list, at: np.ndarray, label: int, q: np.ndarray, wanted: list[Wanted]) -> None:
        scores, same = _scores(self.x[at], q), self.labels[at] == label
        for i, w in enumerate(wanted):
            fits = (same == w.same) & (scores >= w.low) & (scores <= w.high)
            ids, best = np.concatenate([found[i][0], self.ids[at[fits]]]), np.concatenate([found[i][1], scores[fits]])
            if len(best) > 8 * w.count:
                near = best >= np.partition(best, -w.count)[-w.count]
                ids, best = ids[near], best[near]
            top = np.lexsort((ids, -best))[: w.count]
            found[i] = ids[top], best[top]


def _answers(batches: Iterator[pa.RecordBatch], scale: int, count: int, least: int) -> Iterator[pa.RecordBatch]:
    """Answer the anchors of each block; its rows come first, then its anchors."""
    block, held, index = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "block", "asks")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            part, (*own, asks) = batch.slice(low, high - low), keys[low] if high > low else (None,)
            ids, labels, x = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), scaled(part.column("embedding"), scale)
            if own != block:
                block, held, index = own, [], None
            if not asks:
                held.append((ids, labels, x))
                continue
            if held:
                index, held = MultiIndex(*(np.concatenate(c) for c in zip(*held, strict=True))), []
            out: list[tuple] = []
            for i, positives in enumerate(part.column("positives").to_pylist() if index else []):
                wanted = [Wanted(False, -(-least * p // 100), p, count) for p in positives] if positives is not None else [Wanted(True, -np.inf, np.inf, count)]
                for place, (near, scores) in enumerate(index.search(ids[i], labels[i], x[i], wanted)):
                    out += [(ids[i], place, n, s) for n, s in zip(near.tolist(), scores.tolist(), strict=True)]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "place", "vec_id", "score"])


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, count: int, least: int, scale: int) -> DataFrame:
    """anchor_id, place (of a positive), vec_id, score and rank of the best rows over all blocks."""
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["length", "block", "asks", "vec_id", "label", "embedding", "positives"]
    stored = rows.select("*", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), F.lit(None).cast("array<long>").alias("positives"))
    asked = anchors.select("*", everywhere.alias("block"), F.lit(True).alias("asks"))
    dealt = stored.select(*columns).union(asked.select(*columns)).repartitionById(blocks, F.col("block")).sortWithinPartitions("length", "block", "asks")
    found = dealt.mapInArrow(lambda batches: _answers(batches, scale, count, least), "anchor_id long, place long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, count: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """The `count` hardest negatives for each anchor and each of its `count` best positives.

    Both tables have vec_id, label (a whole number) and embedding; other columns do not matter. Each component x
    becomes floor(scale * x), and a score is the inner product with the anchor. Positives are the best other rows
    of the anchor's label. Negatives are the best rows of other labels that score at least `least` percent of the
    positive and no more than it. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Rows without vec_id
    or label, empty vectors, and vectors that are null or hold null or non-finite components take no part; vectors
    meet only vectors of their length. Of several anchors with one vec_id, the smallest by label and vector counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        kept = whole_vectors(df).where("label IS NOT NULL")
        return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", F.size("embedding").alias("length"))

    rows = usable(vectors)
    one = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "length")).alias("a")).select("vec_id", "a.*")
    blocks = -(-vectors.count() // ROWS) or 1
    best = _best(rows, one.withColumn("positives", F.lit(None).cast("array<long>")), blocks, count, least, scale)
    positives = settled(best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("own")))
    asked = one.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    negatives = _best(rows, asked.withColumn("positives", F.col("own.score")), blocks, count, least, scale)
    positive = F.get("own", F.col("place").cast("int"))
    return negatives.join(positives, "anchor_id").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )
