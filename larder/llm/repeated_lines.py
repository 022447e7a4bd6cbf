"""Lines that repeat an earlier line of the corpus, equal or with one word changed, added or missing.

This is a deletion-neighbourhood join on words: a line's neighbourhood is the line itself and every variant
with one word deleted. Two lines are within one edit exactly if their neighbourhoods meet in the right
place. Emitting every variant of every line would multiply the corpus, and one edit leaves either the first
or the last half of a line as it was. So lines first meet by the codes of these halves, and only lines that
share a half with another one need variants, with words deleted outside that half. A half that many
different lines share is too much for one task: its lines send their variants out as rows, and meet there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import table
from larder.llm.words import Words, mixed, run_codes, run_codes_without, words_of

#: Kinds of rows. All lines below a key of the first kind repeat its earliest one; a line of the second is
#: known to repeat one. HALF brings the words outside a half that lines share. Of the last two, which stand
#: for a line with a word taken out and for a whole one, each repeats an earlier one of the other kind.
EQUAL, KNOWN, HALF, LONGER, SHORTER = range(5)
#: Different lines that share a half, from which on they meet by their variants, and the share of all lines
#: (one in so many) by which they are counted.
CROWD, COUNTED = 16_384, 32


def _half(size: np.ndarray) -> np.ndarray:
    """The largest power of two that is at most half of `size - 1`."""
    return 1 << np.maximum(np.log2(np.maximum(size - 1, 2) / 2 + 1e-9).astype(np.int64), 0)


def _halves(code: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes of the halves of the lines `code[start:stop]`, the line of each, and where the words outside begin and end."""
    sizes, parts = [_half(stop - start + d) for d in (0, 1, -1)], []
    for i, size in enumerate(sizes):
        row = np.flatnonzero(np.all([size != s for s in sizes[:i]], axis=0)) if i else np.arange(len(start))
        a, b, q = start[row], stop[row], size[row]
        parts.append((mixed(run_codes(code, a, a + q) + np.uint64(1)), row, a + q, b))
        parts.append((mixed(run_codes(code, b - q, b) + np.uint64(2)), row, a, b - q))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _variants(code: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word of the runs `code[start:stop]`: its run, the run's code without it, and that code with its place."""
    size = stop - start
    run = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    fewer = run_codes_without(code, start[run], stop[run], start[run] + place)
    return run, fewer, mixed(fewer + mixed(place.astype(np.uint64) + np.uint64(1)))


def _earliest(key: np.ndarray, doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Whether each row is at the earliest place of its key."""
    order = np.lexsort((line, doc, key))
    heads = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[order][1:] != key[order][:-1]]))
    head = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    out = np.zeros(len(key), bool)
    out[order] = (doc[order] == doc[head]) & (line[order] == line[head])
    return out


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, ...]]:
    """Lines with words, chunk by chunk: first word, end, doc_id, number of the line and code of each."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for words in words_of(batch.column("text"), lower=True, lines=True):
            number = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
            full = np.flatnonzero(np.diff(words.first))
            start, stop = words.first[:-1][full], words.first[1:][full]
            if len(full):
                yield words, start, stop, ids[words.text[full]], number[full], run_codes(words.code, start, stop)


def _counted(batches: Iterator[pa.RecordBatch], edit_words: int, counted: int) -> Iterator[pa.RecordBatch]:
    """Halves of one in `counted` different lines."""
    for words, start, stop, _, _, whole in _found(batches):
        some = np.flatnonzero((stop - start >= edit_words) & (whole % np.uint64(counted) == 0))
        key, row, _, _ = _halves(words.code, start[some], stop[some])
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(whole[some][row].view(np.int64))], ["key", "whole"])


def _lines(batches: Iterator[pa.RecordBatch], edit_words: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each line and key; of equal lines in a chunk, only the earliest gets more than its whole-line key.

    `place` is eight times the number of the line in its text, plus the kind of the row.
    """
    for words, start, stop, doc, line, whole in _found(batches):
        first = _earliest(whole, doc, line)
        earliest, known = np.flatnonzero(first), [np.flatnonzero(~first)]
        parts = [(EQUAL, mixed(whole[earliest]), earliest)]
        wide = earliest[(stop - start)[earliest] >= edit_words]
        half, row, left, right = _halves(words.code, start[wide], stop[wide])
        row, many = wide[row], np.isin(half, crowded)
        if many.any():
            key, own, a, b = half[many], row[many], left[many], right[many]
            run, fewer, changed = _variants(words.code, a, b)
            changed, fewer, run = mixed(changed ^ key[run]), mixed(fewer + key[run]), own[run]
            # a later line of a variant is decided, and matters only where it is the earliest
            first = _earliest(changed, doc[run], line[run])
            known.append(np.unique(run[~first]))
            open_ = _earliest(fewer, doc[run], line[run]) | ~np.isin(run, known[-1])
            parts += [(EQUAL, changed[first], run[first]), (LONGER, fewer[open_], run[open_]), (SHORTER, mixed(run_codes(words.code, a, b) + key), own)]
        later = np.concatenate(known)
        parts += [(KNOWN, mixed(whole[later] + doc[later].astype(np.uint64)), later), (HALF, half[~many], row[~many])]
        kind = np.concatenate([np.full(len(p[1]), p[0]) for p in parts])
        key, at = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        text, begin = words.data.tobytes().lower(), np.append(words.begin, len(words.data))
        outside = [text[a:b].rstrip() for a, b in zip(begin[left[~many]].tolist(), begin[right[~many]].tolist(), strict=True)]
        outside = pa.array([b""] * (len(key) - len(outside)) + outside, pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc[at]), pa.array(8 * line[at] + kind), outside], ["key", "doc_id", "place", "words"])


class _Neighbourhoods:
    """Lines seen below one key, found again by the codes of their variants."""

    def __init__(self) -> None:
        self.lines: set[int] = set()
        self.fewer: set[int] = set()
        self.changed: set[int] = set()

    def repeats(self, line: int, fewer: list[int], changed: list[int]) -> bool:
        """Whether an earlier line is within one edit; remembers the line."""
        if line in self.lines:
            return True
        found = line in self.fewer or not self.lines.isdisjoint(fewer) or not self.changed.isdisjoint(changed)
        self.lines.add(line)
        self.fewer.update(fewer)
        self.changed.update(changed)
        return found


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with an earlier line within the bound; rows come sorted by key, doc_id and place."""
    last, head, seen, kinds = (None, None, None), None, _Neighbourhoods(), set()
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, place = (batch.column(c).to_numpy() for c in ("key", "doc_id", "place"))
        line, kind = (place >> 3).astype(np.int32), place & 7
        again = np.concatenate([[key[0] == last[0]], key[1:] == key[:-1]])
        moved = np.concatenate([[(doc[0], line[0]) != last[1:]], (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])])
        lone = ~again & ~np.append(again[1:], True)
        gone = kind == KNOWN
        # equal lines: all but the first place of the line, which repeated rows show more than once
        for i in np.flatnonzero((kind == EQUAL) & ~lone).tolist():
            if not again[i]:
                head = (doc[i], line[i])
            gone[i] = (doc[i], line[i]) != head
        for i in np.flatnonzero((kind >= LONGER) & ~lone).tolist():
            if not again[i]:
                kinds = set()
            gone[i] = LONGER + SHORTER - kind[i] in kinds
            kinds.add(int(kind[i]))
        halves = np.flatnonzero((kind == HALF) & ~lone)
        for words in words_of(batch.column("words").take(pa.array(halves)).cast(pa.string()), lower=True):
            start, stop = words.first[:-1], words.first[1:]
            _, fewer, changed = (x.tolist() for x in _variants(words.code, start, stop))
            whole, first = run_codes(words.code, start, stop).tolist(), words.first.tolist()
            for j, i in enumerate(halves[words.row : words.row + len(whole)].tolist()):
                if not again[i]:
                    seen = _Neighbourhoods()
                own = slice(first[j], first[j + 1])
                gone[i] = (moved[i] or not again[i]) and seen.repeats(whole[j], fewer[own], changed[own])
        last = (key[-1], doc[-1], line[-1])
        yield pa.RecordBatch.from_arrays([pa.array(doc[gone]), pa.array(line[gone])], ["doc_id", "line"])


def without_repeated_lines(docs: DataFrame, edit_words: int = 10) -> DataFrame:
    """`docs` without lines that repeat an earlier line, and two more columns: lines_before, lines_removed.

    Lines are compared as words in lower case (A-Z), so white space does not count. A line goes if a line of
    a smaller doc_id, or further up in its own text, is equal; from `edit_words` words on, one changed,
    added or missing word makes no difference. All lines are judged as they came in. Lines without words
    stay. The `text` (and `n_chars`, if there is one) of `docs` changes, all other columns stay as they are.
    A null text stays null and has no lines. A row without doc_id stays whole. Rows that share a doc_id are
    taken for copies of one document. Columns of `docs` named lines_before or lines_removed are replaced.
    """
    docs = docs.drop("lines_before", "lines_removed")
    free = "_gone" + "_" * max(map(len, docs.columns))  # no column of `docs` has this name
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    halves = keyed.mapInArrow(partial(_counted, edit_words=edit_words, counted=COUNTED), "key long, whole long").distinct()
    crowded = halves.groupBy("key").count().where(F.col("count") >= CROWD // COUNTED).select("key").toArrow()
    crowded = crowded.column("key").to_numpy().view(np.uint64)
    gone = (
        keyed.mapInArrow(partial(_lines, edit_words=edit_words, crowded=crowded), "key long, doc_id long, place long, words binary")
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "place")
        .mapInArrow(_repeats, "doc_id long, line int")
        .groupBy(F.col("doc_id").alias(f"{free}_from"))
        .agg(F.collect_set("line").alias(free))
    )
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains(free, i))
    text = F.when(F.col(free).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    out = docs.join(gone, docs["doc_id"] == gone[f"{free}_from"], "left").withColumns(
        {"lines_before": F.coalesce(F.size(lines), F.lit(0)).cast("long"), "lines_removed": F.coalesce(F.size(free), F.lit(0)).cast("long"), "text": text}
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns, "lines_before", "lines_removed")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table without repeated lines: doc_id, text, lines_before, lines_removed."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
