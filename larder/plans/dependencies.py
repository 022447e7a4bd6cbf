"""Which columns of a landed table identify a row, and which determine others, apart from a few exceptions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import records
from larder.sources.lake import settled

STOCK_LINE = ["snapshot_date", "warehouse", "product_code", "product_name", "brand", "category", "stock_units", "reorder_point", "unit_cost_usd", "supplier"]
FOUND = "determinants string, dependent string, exceptions long"
#: Rows that are dealt out, and later counted, together.
BLOCK = 250_000
#: Most rows with one value of a column for which the column's values are kept whole in blocks.
COARSE = 4_000_000


def _grouped(rows: DataFrame, columns: Sequence[str], sets: set[frozenset[str]]) -> DataFrame:
    """Row counts `n` of every combination of values in each set of columns; `_set` has a bit for each column of the set."""
    groupings = [[c for c in columns if c in s] for s in sorted(sets, key=sorted)]
    counts = rows.groupingSets(groupings, *columns).agg(F.sum("n").alias("n"), *[F.grouping(c).alias(f"_no_{c}") for c in columns])
    in_set = sum((F.when(F.col(f"_no_{c}") == 0, 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))
    return counts.select(*columns, "n", in_set.alias("_set"))


def _sizes(counts: DataFrame) -> dict[int, int]:
    """How many different combinations of values each counted set of columns has."""
    return {r["_set"]: r["groups"] for r in counts.groupBy("_set").agg(F.count("*").alias("groups")).collect()}


def _dealt(batches: Iterator[pa.RecordBatch], columns: Sequence[str], homes: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The rows once for each of `homes`, packed by the part that the home's value belongs to."""

    def packed(rows: pa.Table) -> pa.RecordBatch:
        home, parts, packs = [], [], []
        for h in homes:
            part = rows.column(f"_part_{h}").to_numpy()
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            moved = rows.select(columns).take(pa.array(order)).combine_chunks()
            for p, start, end in zip(found, first, [*first[1:], len(part)], strict=True):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, moved.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_table(moved.slice(start, end - start))
                home.append(h)
                parts.append(p)
                packs.append(out.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(home, pa.string()), pa.array(parts, pa.int32()), pa.array(packs, pa.binary())], ["home", "part", "pack"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK:
            yield packed(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield packed(pa.Table.from_batches(waiting))


def _numbered(packs: pa.Table, columns: Sequence[str]) -> pa.Table:
    """One block: for each column, the numbers that stand for its values there, in as few bytes as they need."""
    rows = pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in packs.column("pack")).combine_chunks()
    codes = [pd.factorize(rows.column(c).combine_chunks().dictionary_encode("encode").indices.to_numpy())[0] for c in columns]
    small = [c.astype(np.min_scalar_type(int(c.max()))).tobytes() for c in codes]
    return pa.table({"home": packs.column("home").slice(0, 1), "n": pa.array([rows.num_rows], pa.int64()), "codes": pa.array([small], pa.list_(pa.binary()))})


def _counted(batches: Iterator[pa.RecordBatch], wanted: dict[str, dict[tuple[int, ...], list[int]]]) -> Iterator[pa.RecordBatch]:
    """For each block, and each set of columns and dependent column wanted there: combinations of both, and rows with their set's most frequent value."""
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            home, n = batch.column("home")[row].as_py(), batch.column("n")[row].as_py()
            codes = [np.frombuffer(c.as_buffer(), f"u{len(c.as_buffer()) // n}").astype(np.int64) for c in batch.column("codes")[row]]
            width = [int(c.max()) + 1 for c in codes]
            held = {(): np.zeros(n, np.int64)}
            for own in sorted(wanted.get(home, ())):
                held = {k: v for k, v in held.items() if own[: len(k)] == k}
                for i, c in enumerate(own):
                    if own[: i + 1] not in held:
                        held[own[: i + 1]] = pd.factorize(held[own[:i]] * width[c] + codes[c])[0]
                group = held[own]
                for c in wanted[home][own]:
                    which, both = pd.factorize(group * width[c] + codes[c])
                    most = np.zeros(int(group.max()) + 1, np.int64)
                    np.maximum.at(most, both // width[c], np.bincount(which))
                    found.append((sum(1 << i for i in own), c, len(both), int(most.sum())))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 4, ["_of", "_dependent", "groups", "kept"])


class _Counts:
    """Counts over a table for sets of columns, each with a dependent column.

    Rows with equal values in a set are equal in each of its columns. So the table is dealt out once by each
    column, and every set is counted within the blocks of one of its columns, without moving rows again. That
    is the column whose most frequent value is rarest. Sets of coarse columns only, of which
    one value has more than COARSE rows, are counted by grouping all rows instead.
    """

    def __init__(self, table: DataFrame, columns: Sequence[str]) -> None:
        self.columns, self.rows = columns, table.select(*columns, F.lit(1).alias("n"))
        values = _grouped(self.rows, columns, {frozenset([c]) for c in columns}).groupBy("_set").agg(F.count("*").alias("groups"), F.max("n").alias("most"), F.sum("n").alias("total")).collect()
        self.total = values[0]["total"] if values else 0
        self.values = {columns[r["_set"].bit_length() - 1]: (r["groups"], r["most"]) for r in values}
        self.blocks: DataFrame | None = None

    def _home(self, columns: frozenset[str]) -> str:
        return min(columns, key=lambda c: (self.values[c][1], c))

    def _block_table(self) -> DataFrame:
        if self.blocks is None:
            homes, parts = [c for c in self.columns if self.values[c][1] <= COARSE], -(-self.total // BLOCK)
            part = [F.pmod(F.xxhash64(c), F.lit(parts)).cast("int").alias(f"_part_{c}") for c in homes]
            dealt = self.rows.select(*self.columns, *part).mapInArrow(partial(_dealt, columns=self.columns, homes=homes), "home string, part int, pack binary")
            columns = self.columns
            self.blocks = settled(dealt.groupBy("home", "part").applyInArrow(lambda packs: _numbered(packs, columns), "home string, n long, codes array<binary>"))
        return self.blocks

    def of(self, pairs: set[tuple[frozenset[str], str]]) -> dict[tuple[frozenset[str], str], tuple[int, int]]:
        """For each set and dependent column: combinations of both, and rows with their set's most frequent value of the column."""
        found = {(s, c): self.values[c] for s, c in pairs if not s}
        coarse = {(s, c) for s, c in pairs if s and self.values[self._home(s)][1] > COARSE}
        wanted: dict[str, dict[tuple[int, ...], list[int]]] = {}
        for s, c in pairs - coarse - found.keys():
            home = self.columns.index(self._home(s))
            own = (home, *sorted(self.columns.index(x) for x in s if self.columns.index(x) != home))
            wanted.setdefault(self.columns[home], {}).setdefault(own, []).append(self.columns.index(c))
        if wanted:
            counts = self._block_table().where(F.col("home").isin([*wanted])).mapInArrow(partial(_counted, wanted=wanted), "_of long, _dependent long, groups long, kept long")
            for r in counts.groupBy("_of", "_dependent").agg(F.sum("groups").alias("groups"), F.sum("kept").alias("kept")).collect():
                found[frozenset(c for i, c in enumerate(self.columns) if r["_of"] >> i & 1), self.columns[r["_dependent"]]] = r["groups"], r["kept"]
        if coarse:
            bit = {c: 1 << i for i, c in enumerate(self.columns)}
            mask = {(sum(bit[x] for x in s), c): s for s, c in coarse}
            counts = settled(_grouped(self.rows, self.columns, {s | {c} for s, c in coarse}))
            groups = _sizes(counts)
            found |= {(s, c): (groups[sum(bit[x] for x in s | {c})], kept) for s, c, kept in _largest(counts, self.columns, bit, mask)}
        return found


def dependencies(table: DataFrame, columns: Sequence[str], exceptions: float = 0.05) -> DataFrame:
    """Minimal keys (dependent '*') and minimal dependencies of `columns` that hold for all but a share of the rows.

    `exceptions` in the result is the fewest rows to remove until no two rows have equal determinants, or equal
    determinants and another dependent value. Nulls are equal. Sets of columns are tried by size. A set is left out
    if it contains a key, and a column if a smaller set determines it. The table is dealt out once, all sets of one
    size are counted in one pass over that, and what reaches the program is two numbers for each set and column.
    """
    counts = _Counts(table, columns)
    total = counts.total
    allowed, found = total * exceptions, []
    keys: list[frozenset[str]] = []
    determined: dict[str, list[frozenset[str]]] = {c: [] for c in columns}
    groups = {frozenset(): 1}
    for size in range(len(columns) + 1) if total else ():
        tried = [s for s in map(frozenset, combinations(columns, size)) if not any(k <= s for k in keys)]
        uncounted = {(s - {c}, c) for s in tried if s not in groups for c in [max(s)]}
        groups |= {s | {c}: n for (s, c), (n, _) in counts.of(uncounted).items()}
        for s in tried:
            if total - groups[s] <= allowed:
                keys.append(s)
                found.append((s, "*", total - groups[s]))
        pairs = {(s, c) for s in tried if s not in keys for c in columns if c not in s and not any(d <= s for d in determined[c])}
        for (s, c), (n, kept) in counts.of(pairs).items():
            groups[s | {c}] = n
            if total - kept <= allowed:
                determined[c].append(s)
                found.append((s, c, total - kept))
    named = [(", ".join(c for c in columns if c in s), dependent, n) for s, dependent, n in found]
    return table.sparkSession.createDataFrame(named, FOUND)


def _largest(counts: DataFrame, columns: Sequence[str], bit: dict[str, int], pairs: dict[tuple[int, str], frozenset[str]]) -> list[tuple[frozenset[str], str, int]]:
    """For each set and dependent column: how many rows have their set's most frequent value of the column."""
    options = []
    for c in columns:
        sets = [s for s, dependent in pairs if dependent == c]
        if sets:
            options.append(F.when(F.col("_set").isin([s | bit[c] for s in sets]), F.struct(F.lit(c).alias("_dependent"), (F.col("_set") - bit[c]).alias("_of"))))
    split = counts.select(*columns, "n", F.inline(F.array_compact(F.array(*options))))
    values = [F.when(F.col("_dependent") != c, F.col(c)).alias(c) for c in columns]
    most = split.groupBy("_of", "_dependent", *values).agg(F.max("n").alias("n"))
    kept = most.groupBy("_of", "_dependent").agg(F.sum("n").alias("n")).collect()
    return [(pairs[r["_of"], r["_dependent"]], r["_dependent"], r["n"]) for r in kept]


def column_dependencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys and dependencies of landed stock lines."""
    return dependencies(records.inventory_records(spark, sf_dir).select(*STOCK_LINE), STOCK_LINE)
