"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are learned in rounds. In each, all tasks look up the nearest entry of their vectors' parts and add
up the parts by entry; only these sums, whose number the codebooks fix, reach the driver.

The nearest entry is found with bitmasks. In each dimension the entries are sorted by their coordinate, and
each place carries a mask of all entries before it, so the entries within some radius of a coordinate are the
difference of two masks. The intersection over all dimensions holds every entry within that radius. Distances
are computed for these entries alone, and the search is over once the best lies within the radius; else the
radius is doubled. Everything is in whole numbers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from larder.llm.shared import settled, table
from larder.llm.vectors import scaled, whole_vectors


def nearest_entries(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest row of `book` for each row of `x`, ties to the lower, and its squared distance."""
    order = np.argsort(book, axis=0, kind="stable")
    sorted_ = np.take_along_axis(book, order, 0)
    before = np.zeros((len(book) + 1, book.shape[1]), np.uint64)
    before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
    apart = ((book[:, None] - book[None]) ** 2).sum(2)
    radius = int(np.sqrt(np.median(apart))) + 1
    best, distance = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
    todo = np.arange(len(x))
    while len(todo):
        own = x[todo]
        mask = np.full(len(todo), ~np.uint64(0))
        for d in range(book.shape[1]):
            low = np.searchsorted(sorted_[:, d], own[:, d] - radius, side="left")
            high = np.searchsorted(sorted_[:, d], own[:, d] + radius, side="right")
            mask &= before[high, d] ^ before[low, d]
        for e in range(len(book)):
            at = np.flatnonzero(mask >> np.uint64(e) & np.uint64(1))
            found = ((own[at] - book[e]) ** 2).sum(1)
            closer = found < distance[todo[at]]
            best[todo[at[closer]]], distance[todo[at[closer]]] = e, found[closer]
        todo = todo[distance[todo] > radius**2]
        radius *= 2
    return best, distance


def _in_parts(column: pa.Array, scale: int, books: np.ndarray) -> np.ndarray:
    """Components by part and vector; the last part is filled up with zeros."""
    parts, _, width = books.shape
    x = scaled(column, scale)
    return np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(len(x), parts, width).swapaxes(0, 1)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for batch in batches:
        for part, x in enumerate(_in_parts(batch.column("embedding"), scale, books)):
            entry, _ = nearest_entries(x, books[part])
            for e in range(books.shape[1]):
                own = x[entry == e]
                total[part, e] += [*own.sum(0), len(own)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "amount"])


def _length(vectors: DataFrame) -> int:
    """Number of components of the vector with the smallest vec_id; 0 if there is none."""
    return vectors.agg(F.min(F.struct("vec_id", F.size("embedding").alias("n")))["n"]).first()[0] or 0


def codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks (part, entry, component) learned from all rows of `vectors`.

    They start as the parts of the `entries` vectors with the smallest vec_id. Each round assigns every part to
    its nearest entry and moves the entry to the floored mean of its parts; an entry without parts stays.
    """
    if not 0 < entries <= 64:
        raise ValueError("A codebook has 1 to 64 entries, one for each bit of a mask")
    rows = whole_vectors(vectors).select("vec_id", "embedding")
    length = _length(rows)
    rows = rows.where(F.size("embedding") == length)
    first = [r["embedding"] for r in rows.orderBy("vec_id", "embedding").limit(entries).collect()]
    books = np.zeros((parts, len(first), -(-length // parts)), np.int64)
    if not first:
        return books
    books = _in_parts(pa.array(first), scale, books)
    for _ in range(rounds):
        sums = rows.select("embedding").mapInArrow(lambda batches, held=books: _sums(batches, held, scale), "place long, amount long")
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, amount in sums.groupBy("place").agg(F.sum("amount")).collect():
            total.flat[place] = amount
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encoded(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = (), scale: int = 4096) -> DataFrame:
    """vec_id, the columns `keep`, code (an entry's number for each part) and error for every vector.

    `error` is the squared distance to the coded vector. Vectors of another length than those that the
    codebooks were learned from are left out, as are vectors that are null or hold null or non-finite
    components, and rows without vec_id.
    """
    names = ["vec_id", *keep]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(x, book) for x, book in zip(_in_parts(batch.column("embedding"), scale, books), books, strict=True)]
            code = np.stack([entry for entry, _ in found], 1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, code.size + 1, len(books)), pa.int32()), pa.array(code.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), lists, pa.array(sum(d for _, d in found))], [*names, "code", "error"])

    rows = whole_vectors(vectors).select(*names, "embedding")
    schema = StructType(rows.select(*names).schema.fields).add("code", ArrayType(IntegerType())).add("error", LongType())
    return rows.where(F.size("embedding") == _length(rows)).mapInArrow(encode, schema)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the `embeddings` table, with the error of each vector and of all vectors of its label.

    Returns vec_id, code (two hex digits for each of 8 parts), error, label_error and codebooks_sha256, the
    fingerprint of the codebooks that tells a reader which ones decode the rows.
    """
    vectors = table(spark, folder, "embeddings")
    books = codebooks(vectors)
    rows = settled(encoded(vectors, books, keep=["label"]))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
