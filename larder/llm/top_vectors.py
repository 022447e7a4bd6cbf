"""Exact top-k by inner product, with a bit-sliced index.

Every component of a block of vectors is quantised to a few bits, and each bit of each component is a bitmap
over the block's rows. A query adds these bitmaps, weighted with its own bits, by carry-save adders: the
result is the sum of all rows at once, again as bitmaps. The best rows are found from the most significant
slice downward. Quantising moves a score by a known amount at most, so only rows within that distance of the
last place are left to decide, and these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.shared import table

#: Rows and queries in a block.
ROWS, QUERIES = 16_384, 512
#: Bits of a component in the index, and of a query's component.
BITS, QUERY_BITS = 6, 7


def _add(slices: list[list[np.ndarray]], level: int, bits: np.ndarray) -> None:
    """Add a bitmap of weight 2**level; three bitmaps of a level become one and a carry."""
    while len(slices) <= level:
        slices.append([])
    slices[level].append(bits)
    if len(slices[level]) == 3:
        a, b, c = slices[level]
        half = a ^ b
        slices[level] = [half ^ c]
        _add(slices, level + 1, (a & b) | (half & c))


def bit_sliced_sums(values: np.ndarray, weights: np.ndarray, negative: np.ndarray) -> list[np.ndarray]:
    """Slices, least significant first, of sum(weight * value) for each query and row.

    `values` (rows, components) have BITS bits; where `negative`, a value counts as its complement.
    """
    width = -(-len(values) // 64) * 64
    slices: list[list[np.ndarray]] = []
    for d in range(values.shape[1]):
        flip = np.where(negative[:, d], ~np.uint64(0), np.uint64(0))[:, None]
        use = [np.where(weights[:, d] >> c & 1, ~np.uint64(0), np.uint64(0))[:, None] for c in range(int(weights[:, d].max()).bit_length())]
        for b in range(BITS):
            plane = np.zeros(width, np.uint8)
            plane[: len(values)] = values[:, d] >> b & 1
            plane = np.packbits(plane, bitorder="little").view(np.uint64)[None, :] ^ flip
            for c, mask in enumerate(use):
                _add(slices, b + c, plane & mask)
    level = 0
    while level < len(slices):
        if len(slices[level]) == 2:
            _add(slices, level, np.zeros_like(slices[level][0]))
        level += 1
    none = np.zeros((len(weights), width // 64), np.uint64)
    return [s[0] if s else none for s in slices] or [none]


def _near_the_top(slices: list[np.ndarray], rows: int, k: int, slack: np.ndarray) -> np.ndarray:
    """Which rows reach the k-th highest sum less `slack`, for each query."""
    real = np.packbits(np.arange(-(-rows // 64) * 64) < rows, bitorder="little").view(np.uint64)
    sure, tied = np.zeros_like(slices[0]), np.broadcast_to(real, slices[0].shape)
    last = np.zeros(len(slack), np.int64)
    for level in reversed(range(len(slices))):
        high = tied & slices[level]
        enough = np.bitwise_count(sure | high).sum(1) >= k
        last = last * 2 + enough
        sure = np.where(enough[:, None], sure, sure | high)
        tied = np.where(enough[:, None], high, tied & ~slices[level])
    bound = np.maximum(last - slack, 0)
    above, equal = np.zeros_like(sure), np.broadcast_to(real, sure.shape)
    for level in reversed(range(len(slices))):
        one = (bound >> level & 1).astype(bool)[:, None]
        above = np.where(one, above, above | (equal & slices[level]))
        equal = equal & np.where(one, slices[level], ~slices[level])
    return np.unpackbits((above | equal).view(np.uint8), axis=1, bitorder="little")[:, :rows].astype(bool)


def top_of_block(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query, a superset of its k best rows, as flags; integers in, inner products compared."""
    if len(rows) <= k:
        return np.ones((len(queries), len(rows)), bool)
    low = rows.min(0)
    shift = max(0, int((rows.max(0) - low).max()).bit_length() - BITS)
    values = (rows - low) >> shift
    rest = (rows - low) - (values << shift) - ((1 << shift) - 1) / 2
    size = np.abs(queries)
    drop = max(0, int(size.max()).bit_length() - QUERY_BITS)
    weights = (size + (1 << drop >> 1)) >> drop
    middle = ((values << shift) - ((1 << shift) * (2**BITS - 1) / 2)).astype(float)
    length = lambda x: np.sqrt((x.astype(float) ** 2).sum(1))
    error = length(size - (weights << drop)) * length(middle).max() + length(queries) * length(rest).max()
    slack = np.ceil(2 * error / 2.0 ** (shift + drop)).astype(np.int64) + 1
    return _near_the_top(bit_sliced_sums(values, weights, queries < 0), len(rows), k, slack)


def _block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    matrix = lambda t: np.array(t.column("v").to_pylist(), np.int64).reshape(t.num_rows, -1)
    ids, wanted = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    found: list[tuple] = []
    if len(ids) and len(wanted):
        x, q = matrix(rows), matrix(queries)
        # an id may stand on several rows, all of which are left out for its own query
        near = top_of_block(q, x, k + int(np.unique(ids, return_counts=True)[1].max()))
        for i, own in enumerate(wanted):
            at = np.flatnonzero(near[i] & (ids != own))
            score = x[at] @ q[i]
            found += [(own, ids[at[j]], score[j]) for j in np.lexsort((ids[at], -score))[:k]]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 3)], ["query_id", "vec_id", "score"])


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner product with each row of `queries`.

    Both have vec_id and embedding; other columns do not matter. Each component x becomes floor(scale * x).
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and a query gets all rows if
    there are fewer than `k`. A row does not answer a query of its own vec_id. Rows without vec_id, empty
    vectors and vectors that are null or hold null or non-finite components take no part; vectors meet only
    vectors of their length. Repeated queries count once, repeated rows each by themselves. Scores are exact
    as long as they fit 64 bits.
    """

    def whole(df: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda e: e.cast("double"))
        fine = F.forall("x", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
        kept = df.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where(F.col("vec_id").isNotNull() & (F.size("x") > 0) & fine)
        return kept.select("vec_id", F.size("x").alias("n"), F.transform("x", lambda e: F.floor(e * scale).cast("long")).alias("v"))

    rows, asked = whole(vectors), whole(queries).dropDuplicates(["vec_id"])
    blocks, query_blocks = -(-vectors.count() // ROWS) or 1, -(-queries.count() // QUERIES) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks))).withColumn("part", spread(query_blocks))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))).withColumn("block", spread(blocks))
    keys = ["n", "block", "part"]
    best = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(lambda q, x: _block(q, x, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector of the `embeddings` table."""
    vectors = table(spark, folder, "embeddings")
    return top_vectors(vectors, vectors.where("vec_id % 100 = 0"))
