"""Documents that meet under a common key, compared by short bit strings.

What is returned joins the same groups as all links together would, without listing all pairs: a document is
compared with all others of its key at once, and only links between groups that were apart are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that are compared in one task; a key with more is dealt out in blocks.
BLOCK = 500_000
#: Groups of keys that are counted before single keys are.
KEY_GROUPS = 1 << 14
#: Groups up to this size are compared pair by pair, many groups at once.
SMALL = 32


def _spanning(bits: np.ndarray, asks: np.ndarray, differ: int) -> list[tuple[int, int]]:
    """Links that join the rows of one key as all links would that one of them asks for.

    Those that ask are compared with all others, one at a time, until all that are left to ask lie in one group.
    """
    group, open_, links = np.arange(len(asks)), asks.copy(), []
    largest = 0
    while True:
        todo = np.flatnonzero(open_ & (group != largest))
        if not len(todo):
            return links
        for pivot in todo:
            open_[pivot] = False
            near = np.bitwise_count(bits ^ bits[:, pivot : pivot + 1]).sum(0) <= differ
            joined, one = np.unique(group[near], return_index=True)
            if len(joined) > 1:
                links += [(int(pivot), int(x)) for x in np.flatnonzero(near)[one] if group[x] != group[pivot]]
                group[np.isin(group, joined)] = group[pivot]
                largest = np.bincount(group).argmax()
                break


def _links(batches: Iterator[pa.RecordBatch], columns: Sequence[str], differ: int) -> Iterator[pa.RecordBatch]:
    """Links between the rows of each key; they come sorted by key and block."""
    place, rest = ("key", "low", "high"), None
    names = (*place, "asks", "doc_id", *columns)

    def compare(c: dict[str, np.ndarray]) -> pa.RecordBatch:
        bits, new = np.stack([c[x].view(np.uint64) for x in columns]), np.ones(len(c["key"]), bool)
        new[1:] = np.any([c[x][1:] != c[x][:-1] for x in place], axis=0)
        first = np.append(np.flatnonzero(new), len(new))
        number, size = np.cumsum(new) - 1, np.diff(first)
        a, b = [], []
        small = np.flatnonzero(size[number] <= SMALL)
        for step in range(1, SMALL):
            small = small[small + step < first[number[small] + 1]]
            near = small[np.bitwise_count(bits[:, small] ^ bits[:, small + step]).sum(0) <= differ]
            a.append(c["doc_id"][near])
            b.append(c["doc_id"][near + step])
        for g in np.flatnonzero(size > SMALL):
            own = slice(first[g], first[g + 1])
            found = np.array(_spanning(bits[:, own], c["asks"][own], differ), np.int64).reshape(-1, 2) + first[g]
            a.append(c["doc_id"][found[:, 0]])
            b.append(c["doc_id"][found[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in names}
        if rest:
            rows = {c: np.concatenate([rest[c], rows[c]]) for c in names}
        last = np.all([rows[c] == rows[c][-1] for c in place], axis=0)
        cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
        rest = {c: v[cut:] for c, v in rows.items()}
        if cut:
            yield compare({c: v[:cut] for c, v in rows.items()})
    if rest:
        yield compare(rest)


def links_by_bits(keys: DataFrame, columns: Sequence[str], differ: int) -> DataFrame:
    """Links (a, b) that join the documents under each key whose bits differ in `differ` places at most.

    `keys` has key, doc_id, asks and the longs `columns`, which together are a document's bits. Of two documents
    that meet, at least one has to ask. The table is read three times, so it should follow quickly from a stored one.
    """
    # a crowded key lies in a crowded group of keys, so only keys of such groups are counted one by one
    of_group = keys.select("key", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)).alias("of"))
    full = of_group.groupBy("of").count().where(F.col("count") > BLOCK).select("of")
    within = of_group.join(F.broadcast(full), "of", "left_semi")
    # at most one key in BLOCK rows is crowded, so this table is small however large the input is
    crowded = within.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.lit(0))
    others = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = keys.join(F.broadcast(crowded), "key", "left").select("*", own.alias("own"), others.alias("other"))
    pairs = dealt.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "asks", "doc_id", *columns)
    met = pairs.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return met.mapInArrow(lambda batches: _links(batches, columns, differ), "a long, b long")
