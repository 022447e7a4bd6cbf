"""Near-duplicate documents: MinHash with tensored banding, then exact comparison.

A document is the set of its runs of `shingle` words. Ordinary banding computes fresh minima for every
table. Here a few collections of ROWS minima each are computed once, and every pair of collections is a
table, so the number of minima grows with the square root of the number of tables. Documents that share a
table key are compared by a bit of each of SKETCH further minima, which tells texts that only share a template from
those that may be similar enough. Only the latter come into one cluster, and clusters are compared exactly:

* equal sets are one node from the start, however many copies there are;
* a cluster is dealt out in blocks, and one task holds two blocks at most;
* inside a task, documents are compared with all others one at a time until only one linked group
  contains documents that were not; every link between groups has then been seen, and only links that
  join groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.meetings import links_by_bits
from larder.llm.shared import settled, table
from larder.llm.words import grams, mixed, words_of
from larder.operators.joins import lookup_join

#: Minima in a collection.
ROWS = 2
#: Highest chance of missing a pair that is just similar enough, for the tables and for the sketches.
MISS = 1e-4
#: Bits of a sketch.
SKETCH = 192
BITS = ["bits_1", "bits_2", "bits_3"]
#: Documents in a block of a large cluster.
BLOCK = 256
#: Most ids that are sent to all tasks, so that texts of other documents need not be moved.
MAX_BROADCAST_IDS = 3_000_000


def collections_for(percent: int) -> int:
    """The fewest collections of which two agree, but for a chance of MISS, at this similarity."""
    agree, m = (percent / 100) ** ROWS, 2
    while (1 - agree) ** m + m * agree * (1 - agree) ** (m - 1) > MISS:
        m += 1
    return m


def differing_bits(percent: int) -> int:
    """Most bits in which sketches differ at this similarity, but for a chance of MISS.

    A bit differs if the minima do, half of the time.
    """
    p, d = (1 - percent / 100) / 2, 0
    missed = 1 - (1 - p) ** SKETCH
    while missed > MISS:
        d += 1
        missed -= comb(SKETCH, d) * p**d * (1 - p) ** (SKETCH - d)
    return d


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int, m: int) -> Iterator[pa.RecordBatch]:
    odd = np.random.default_rng(7).integers(1, 2**63, m * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    more = np.random.default_rng(8).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    left, right = np.triu_indices(m, 1)
    for batch in batches:
        for words in words_of(batch.column("text"), lower=True):
            code, first = grams(words, shingle)
            n = len(first) - 1
            distinct, whole = np.zeros(n, np.int64), np.zeros(n, np.uint64)
            for i in range(n):
                own = np.unique(code[first[i] : first[i + 1]])
                distinct[i], whole[i] = len(own), mixed(own ^ np.uint64(0x51ED270B)).sum()
            full = np.flatnonzero(distinct)
            keys, bits = np.zeros((len(full), len(left)), np.uint64), np.zeros((n, SKETCH), bool)
            if len(full):
                least = [np.minimum.reduceat(code * a, first[full]) for a in odd]
                for i, a in enumerate(more):
                    bits[full, i] = mixed(np.minimum.reduceat(code * a, first[full])) & np.uint64(1)
                held = [sum(mixed(least[c * ROWS + r] + np.uint64(r)) for r in range(ROWS)) for c in range(m)]
                for t, (a, b) in enumerate(zip(left, right, strict=True)):
                    keys[:, t] = mixed(held[a] * np.uint64(3) + mixed(held[b] + np.uint64(t)))
            sketch = np.packbits(bits, axis=1).view(np.int64)
            width = np.where(distinct > 0, len(left), 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(words.row, n),
                    pa.array(distinct),
                    pa.array(whole.view(np.int64)),
                    *(pa.array(np.ascontiguousarray(half)) for half in sketch.T),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(width)]), pa.int32()), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "whole", *BITS, "keys"],
            )


def spanning_links(doc: np.ndarray, gram: np.ndarray, n: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents 0..n-1 as all links of at least `percent` would.

    `doc` and `gram` list the distinct shingles of each document. A document is compared with all others
    at once. This ends when every document outside the largest group has been: a link between two groups
    has an end outside the largest, so it cannot have been missed.
    """
    size = np.bincount(doc, minlength=n)
    _, gram = np.unique(gram, return_inverse=True)
    order = np.argsort(doc, kind="stable")
    doc, gram = doc[order], gram[order]
    first = np.concatenate([[0], np.cumsum(size)])
    group, done, links = np.arange(n), np.zeros(n, bool), []
    while True:
        todo = np.flatnonzero((group != np.bincount(group).argmax()) & ~done)
        if not len(todo):
            return links
        pivot = todo[0]
        done[pivot] = True
        held = np.zeros(gram.max() + 1, bool)
        held[gram[first[pivot] : first[pivot + 1]]] = True
        common = np.bincount(doc[held[gram]], minlength=n)
        near = (100 * common >= percent * (size + size[pivot] - common)) & (common > 0)
        joined, one = np.unique(group[near], return_index=True)
        links += [(int(pivot), int(x)) for x in np.flatnonzero(near)[one] if group[x] != group[pivot]]
        group[np.isin(group, joined)] = group[pivot]


def _links(batch: pa.Table, shingle: int, percent: int) -> pa.Table:
    ids, doc, gram = batch.column("doc_id").to_numpy(), [], []
    for words in words_of(batch.column("text"), lower=True):
        code, first = grams(words, shingle)
        for i in range(len(first) - 1):
            own = np.unique(code[first[i] : first[i + 1]])
            doc.append(np.full(len(own), words.row + i))
            gram.append(own)
    links = spanning_links(np.concatenate(doc), np.concatenate(gram), len(ids), percent)
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more.

    Reads `doc_id` and `text` of `docs`; other columns do not matter. Returns one row for each row of
    `docs`: doc_id, n_shingles (distinct runs of `shingle` words), component_id (smallest doc_id that links
    reach), kept (doc_id = component_id). A text of fewer words is one run. A text that is null or has no
    words is linked with nothing. A row without doc_id is linked with nothing, has no component and is kept.
    Rows that share a doc_id get the same component.
    """
    m = collections_for(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = settled(docs.mapInArrow(partial(_sketches, shingle=shingle, m=m), "doc_id long, n_shingles long, whole long, bits_1 long, bits_2 long, bits_3 long, keys array<long>"))
    able = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = able.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = able.join(same.where("first < last"), ["whole", "n_shingles"]).where("doc_id != first").select("doc_id", "first")

    keys = able.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(F.explode("keys").alias("key"), F.lit(True).alias("asks"), "doc_id", *BITS)
    near = components(links_by_bits(keys, BITS, differing_bits(percent)))

    cluster = near.union(near.select("root", "root").distinct())
    blocks = cluster.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        cluster.join(blocks, "root")
        .select("node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.col("node").alias("doc_id"), "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    clustered = lookup_join(docs, cluster.select(F.col("node").alias("doc_id")), ["doc_id"], "left_semi", MAX_BROADCAST_IDS)
    links = (
        clustered.join(dealt, "doc_id")
        .groupBy("root", "low", "high")
        .applyInArrow(lambda block: _links(block, shingle, percent), "a long, b long")
    )
    roots = components(links)

    by_set = copies.join(roots.withColumnRenamed("node", "first"), "first", "left").select("doc_id", F.coalesce("root", "first").alias("component"))
    found = by_set.union(roots.select("node", "root")).groupBy("doc_id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Rows of `docs`, of each group of near copies only the one with the smallest doc_id."""
    copies = settled(near_copies(docs, shingle, percent).where("NOT kept").select("doc_id"))
    return lookup_join(docs, copies, ["doc_id"], "left_anti", MAX_BROADCAST_IDS).select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table: runs of three words, similarity 0.85 or more."""
    return near_copies(table(spark, folder, "documents"), shingle=3, percent=85)
