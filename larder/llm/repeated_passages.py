"""Passages that already stand in an earlier document, found with prefix-partitioned suffix trees.

A suffix tree of the whole corpus fits no machine, so it is built in parts. Every window of WINDOW words
holds an anchor: the three words in it whose code is smallest. Equal windows have equal anchors, so only
suffixes at anchors are needed, with a 64-bit code of every window around them. Suffixes are dealt out by prefix.
The prefix is the anchor; where more than LIMIT windows share one, it is lengthened to the whole window, so that a
phrase that stands in very many surroundings is spread over all tasks.

One prefix makes one subtree. Of it, only the inner nodes at depth WINDOW matter, so these are all that is kept, in
a table by their code, without the edges above them. Suffixes are read in the order of doc_id: a window is a repeat
when its node was first reached from a smaller one. A subtree's size follows the different windows below its prefix,
not the number of documents that hold them, and repeats within a task are settled there before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import table
from larder.llm.words import Words, mixed, packed, run_codes, words_of

#: Words in an anchor.
ANCHOR = 3
#: Windows below one anchor from which on its prefix is lengthened.
LIMIT = 2_000_000
#: Windows with one anchor that a task has to hold before it counts them. A group can outgrow LIMIT by that many a task.
LEAST = 32


def _anchored(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its code, first word, end (of the last window) and text."""
    code, n = words.code, len(words.code)
    empty = np.zeros(0, np.int64)
    if n < window:
        return empty.astype(np.uint64), empty, empty, empty
    least = mixed(code[: n - 2] * np.uint64(3) + mixed(code[1 : n - 1] * np.uint64(5) + mixed(code[2:])))
    width, have = window - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    valid = text[: n - window + 1] == text[window - 1 :]
    opens = valid.copy()
    opens[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    start = np.flatnonzero(opens)
    closes = valid.copy()
    closes[:-1] &= ~valid[1:] | (least[1:] != least[:-1])
    return least[start], start, np.flatnonzero(closes) + window, text[start]


def _counts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How many windows of this task lie below each prefix."""
    prefixes, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for batch in batches:
        for words in words_of(batch.column("text")):
            prefix, start, end, _ = _anchored(words, window)
            prefixes.append((prefix >> np.uint64(32)).astype(np.uint32))
            sizes.append(end - start - window + 1)
    prefix, place = np.unique(np.concatenate(prefixes), return_inverse=True)
    count = np.bincount(place, np.concatenate(sizes), len(prefix)).astype(np.int64)
    often = count >= LEAST
    yield pa.RecordBatch.from_arrays([pa.array(prefix[often].astype(np.int64)), pa.array(count[often])], ["prefix", "n"])


def _lengthened(crowded: np.ndarray, code: np.ndarray, window: int, prefix: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of windows, those below a crowded prefix cut into single windows, each its own prefix."""
    cut = np.isin(prefix >> np.uint64(32), crowded)
    if not cut.any():
        return prefix, start, end, text
    size = (end - start - window + 1)[cut]
    single = np.arange(size.sum()) + np.repeat(start[cut] - np.cumsum(size) + size, size)
    own = run_codes(code, single, single + window)
    return np.append(prefix[~cut], own), np.append(start[~cut], single), np.append(end[~cut], single + window), np.append(text[~cut], np.repeat(text[cut], size))


def _suffixes(batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for words in words_of(batch.column("text")):
            prefix, start, end, text = _lengthened(crowded, words.code, window, *_anchored(words, window))
            doc = ids[words.row + text]
            if not len(doc):
                continue
            # of equal runs of words in this chunk, only those of the smallest document go on
            order = np.lexsort((doc, run := run_codes(words.code, start, end)))
            heads = np.flatnonzero(np.concatenate([[True], run[order][1:] != run[order][:-1]]))
            smallest = np.empty(len(doc), np.int64)
            smallest[order] = np.repeat(doc[order][heads], np.diff(np.append(heads, len(doc))))
            first = doc == smallest
            opens = np.arange(len(words.code) - window + 1)
            windows = run_codes(words.code, opens, opens + window)
            # 32 bits of the prefix and the first word's place share a column, which keeps the shuffle small:
            # two prefixes in one subtree do no harm, as windows are told apart by their own codes
            dealt = np.where(first, prefix, mixed(doc.astype(np.uint64) + prefix)) >> np.uint64(32) << np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((dealt + (start - words.first[text]).astype(np.uint64)).view(np.int64)),
                    pa.array(doc),
                    pa.array(np.where(first, 0, end - start).astype(np.int32)),
                    packed(windows, start, np.where(first, end - window + 1, start)),
                ],
                ["place", "doc_id", "known", "windows"],
            )


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows; rows come sorted by prefix and doc_id."""
    below, nodes = None, {}
    for batch in batches:
        place, doc, known = (batch.column(c).to_numpy() for c in ("place", "doc_id", "known"))
        prefix, start = place >> 32, place & 0xFFFFFFFF
        same = prefix[1:] == prefix[:-1]
        alone = ~np.concatenate([[True], same]) & ~np.concatenate([same, [True]])
        told = known > 0
        out = list(zip(doc[told].tolist(), start[told].tolist(), (start + known)[told].tolist(), strict=True))
        rows = np.flatnonzero(~alone & ~told)
        codes = batch.column("windows").take(pa.array(rows)).to_pylist()
        for key, doc, start, windows in zip(*(x[rows].tolist() for x in (prefix, doc, start)), codes, strict=True):
            if key != below:
                below, nodes = key, {}
            since = None
            for i, code in enumerate(np.frombuffer(windows, np.uint64).tolist()):
                if nodes.setdefault(code, doc) < doc:
                    since = i if since is None else since
                elif since is not None:
                    out.append((doc, start + since, start + i + window - 1))
                    since = None
            if since is not None:
                out.append((doc, start + since, start + len(windows) // 8 + window - 1))
        doc, start, stop = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["doc_id", "start", "stop"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if spans:
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["start"] : span["stop"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the words that repeat a passage of a document with a smaller doc_id.

    Reads `doc_id` and `text` of `docs`; other columns do not matter. A word goes if it lies in `window`
    consecutive words that also stand in the text of a smaller doc_id; all texts are judged as they came in.
    Returns one row for each row of `docs`: doc_id, n_words, n_removed, text (words left, joined by one
    space). Words end at space and the control characters 9 to 13. A null text counts as empty. A row
    without doc_id stays whole and makes no other one shorter. Rows that share a doc_id are taken for copies
    of one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")
    counts = known.mapInArrow(partial(_counts, window=window), "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    # at most one prefix in LIMIT windows is crowded, so this list is small however large the input is
    crowded = np.array([r.prefix for r in counts.where(F.col("n") > LIMIT).collect()], np.uint64)
    suffixes = known.mapInArrow(
        partial(_suffixes, window=window, crowded=crowded), "place long, doc_id long, known int, windows binary"
    )
    spans = (
        suffixes.repartition(F.shiftright("place", 32))
        .sortWithinPartitions(F.shiftright("place", 32), "doc_id")
        .mapInArrow(partial(_repeats, window=window), "doc_id long, start int, stop int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return docs.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the `documents` table without repeated passages of 13 words, as a digest."""
    cut = without_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
