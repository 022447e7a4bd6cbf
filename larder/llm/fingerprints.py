"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in few bits agree, up to a smaller number of bits, in some part of theirs. If the
parts' thresholds plus one each add up to one more than the allowed difference, no pair can be missed, however
unequal the thresholds are. So every fingerprint picks its own: bits that tend to agree are put into the same
part, the number of fingerprints around each value of a part is known from counts, and dynamic programming finds
the thresholds with the fewest candidates. A part with a very common value is then left out altogether, and others
are searched a bit further instead.

Equal fingerprints are one node from the start. Fingerprints that meet under a key are compared by their bits,
and only links that join groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.meetings import links_by_bits
from larder.llm.shared import settled, table

#: Bits of a fingerprint, and of a group of bits whose values are counted.
BITS, GROUP = 64, 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit b is set if it is set in over half of the hashes of the text's runs of `shingle` words.

    Letters A-Z count as a-z, and repeated runs count each time. A text of fewer words is one run; one without
    words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), np.dtype(">u8"))
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        total += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes)).view(">u8")[0])


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row for each fingerprint, the lowest bit first."""
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are both set."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bits(batch.column("print").to_numpy().view(np.uint64)).astype(np.float64)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.int64))], ["place", "amount"])


def bit_groups(both: np.ndarray, n: int) -> list[np.ndarray]:
    """Groups of GROUP bits, correlated bits together; `both` counts how often two bits are both set in `n` values."""
    share = both / max(n, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    tie = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, groups = set(range(BITS)), []
    while left:
        group = [max(sorted(left), key=lambda b: tie[b, sorted(left)].sum())]
        while len(group) < GROUP:
            group.append(max(sorted(left - set(group)), key=lambda b: tie[b, group].sum()))
        groups.append(np.array(sorted(group)))
        left -= set(group)
    return groups


def gathered(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The given bits of each fingerprint as one number."""
    out = np.zeros(len(prints), np.uint64)
    for to, bit in enumerate(bits):
        out |= (prints >> np.uint64(bit) & np.uint64(1)) << np.uint64(to)
    return out


def rings(counts: np.ndarray, most: int) -> np.ndarray:
    """Row k: for each value, how many counted values differ from it in exactly k bits."""
    out = np.zeros((most + 1, len(counts)))
    out[0] = counts
    values = np.arange(len(counts))
    for bit in range(GROUP):
        out[1:] += out[:-1, values ^ (1 << bit)].copy()
    return out


class Plan:
    """Parts of one or several groups of bits, and the candidates to expect for each value and threshold."""

    def __init__(self, groups: list[np.ndarray], counts: np.ndarray, differ: int, parts: int | None = None):
        self.groups, self.differ = groups, differ
        self.rings, self.total = [rings(c, differ) for c in counts], max(1.0, float(counts[0].sum()))
        options = [parts] if parts else [p for p in (4, 2) if p <= differ + 1]
        self.parts = min((self._layout(p) for p in options), key=self._typical)
        self.bits = [np.concatenate([groups[g] for g in part]) for part in self.parts]

    def _layout(self, parts: int) -> list[list[int]]:
        return [[int(g) for g in part] for part in np.array_split(np.arange(len(self.groups)), parts)]

    def _typical(self, layout: list[list[int]]) -> float:
        """Candidates and keys of a fingerprint in the middle of the counts, with equal thresholds."""
        reach, more = divmod(self.differ + 1 - len(layout), len(layout))
        cost = 0.0
        for i, part in enumerate(layout):
            keys = sum(comb(GROUP * len(part), k) for k in range(reach + (i < more) + 1))
            cost += keys * (1 + self.total / 2.0 ** (GROUP * len(part)))
        return cost

    def costs(self, prints: np.ndarray) -> np.ndarray:
        """(part, threshold + 1, fingerprint): keys to look up and candidates to expect under them."""
        out = np.zeros((len(self.parts), self.differ + 2, len(prints)))
        for i, part in enumerate(self.parts):
            near = None
            for g in part:
                own = self.rings[g][:, gathered(prints, self.groups[g]).astype(np.int64)]
                near = own if near is None else np.stack([sum(near[j] * own[k - j] for j in range(k + 1)) / self.total for k in range(self.differ + 1)])
            keys = np.array([comb(GROUP * len(part), k) for k in range(self.differ + 1)])[:, None]
            out[i, 1:] = np.cumsum(near + keys, axis=0)
        return out

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """(part, fingerprint): the cheapest thresholds that miss no pair; -1 leaves the part out."""
        cost, n = self.costs(prints), len(prints)
        best, picks = np.full((self.differ + 2, n), np.inf), []
        best[0] = 0
        for own in cost:
            options = np.full((self.differ + 2, self.differ + 2, n), np.inf)
            for total in range(self.differ + 2):
                options[total, : total + 1] = best[total::-1][: total + 1] + own[: total + 1]
            picks.append(options.argmin(1))
            best = options.min(1)
        left, out = np.full(n, self.differ + 1), np.zeros((len(cost), n), np.int64)
        for i in reversed(range(len(cost))):
            take = picks[i][left, np.arange(n)]
            out[i], left = take - 1, left - take
        return out


def _keys(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under its own value of each part, and under the values that it looks up."""
    for batch in batches:
        docs, prints = batch.column("doc_id").to_numpy(), batch.column("print").to_numpy().view(np.uint64)
        reach = plan.thresholds(prints)
        for i, bits in enumerate(plan.bits):
            value = gathered(prints, bits)
            for k in range(reach[i].max(initial=0) + 1):
                at = np.arange(len(prints)) if k == 0 else np.flatnonzero(reach[i] >= k)
                asks = reach[i][at] >= k
                for flips in combinations(range(len(bits)), k):
                    # the part's number takes the place of the lowest bits, so equal values of two parts don't meet
                    key = (value[at] ^ np.uint64(sum(1 << f for f in flips))) * np.uint64(len(plan.bits)) + np.uint64(i)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(asks), pa.array(docs[at]), pa.array(prints[at].view(np.int64))], ["key", "asks", "doc_id", "print"])


def _plan(prints: DataFrame, differ: int, parts: int | None) -> Plan:
    """Counts over all fingerprints; what reaches the driver depends on the number of bits alone."""
    n, both = prints.count(), np.zeros((BITS, BITS))
    for place, amount in prints.select("print").mapInArrow(_agreements, "place long, amount long").groupBy("place").agg(F.sum("amount")).collect():
        both.flat[place] = amount
    groups = bit_groups(both, n)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([gathered(own, bits).astype(np.int64) + (g << GROUP) for g, bits in enumerate(groups)]))], ["value"])

    counts = np.zeros((len(groups), 1 << GROUP))
    counted = prints.select("print").mapInArrow(values, "value long").groupBy("value").count().toArrow()
    counts.flat[counted.column("value").to_numpy()] = counted.column("count").to_numpy()
    return Plan(groups, counts, differ, parts)


def near_fingerprints(docs: DataFrame, shingle: int = 3, differ: int = 3, parts: int | None = None) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most `differ` different bits.

    Reads `doc_id` and `text` of `docs`; other columns do not matter. Returns one row for each row of `docs`:
    doc_id, print (the fingerprint as a signed long), component_id (smallest doc_id that links reach). Texts that
    are null or have no words have fingerprint 0 and are linked like any other. A row without doc_id is linked with
    nothing and has no component. `parts` sets the number of parts of a fingerprint, 2 or 4; else it follows from
    the number of fingerprints.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.view(np.int64))], ["doc_id", "print"])

    rows = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(prints_of, "doc_id long, print long"))
    same = settled(rows.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    held = docs.sparkSession.sparkContext.broadcast(_plan(same, differ, parts))
    keys = same.mapInArrow(lambda batches: _keys(batches, held.value), "key long, asks boolean, doc_id long, print long")

    roots = components(links_by_bits(keys, ["print"], differ))
    groups = same.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("print", F.coalesce("root", "doc_id").alias("root"))
    return rows.join(groups, "print", "left").select("doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("root")).alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the `documents` table and the groups that differ in three bits or fewer."""
    found = near_fingerprints(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
