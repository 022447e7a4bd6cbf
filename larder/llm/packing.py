"""Packing documents into training sequences: bounded-space online best fit.

Each task keeps a fixed number of open sequences. What is left of a document after its full sequences goes
to the open sequence that it fills best. When it fits none, the fullest is emitted, and a gap that would be
worth padding is filled with the beginning of the document first. Sequences still open at the end of a task
give their pieces back, and these are packed once more, for many tasks together.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import settled, table

#: Token that ends a document.
END = 2
#: Open sequences in a task.
OPEN = 64
#: The largest gap that is padded, not filled.
GAP = 16
#: Tasks whose leftovers are packed together.
TASKS = 64
#: Words whose tokens a Python worker remembers, about 200 bytes each.
KNOWN_WORDS = 1_000_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes.

    No token of a word-end vocabulary crosses white space, so every word is encoded once and remembered.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, new: set[bytes]) -> None:
        """Remember the tokens of new words; a comma or full stop after letters is a token of its own."""
        ended = {w for w in new if w[-1:] in b",." and w[:-1].decode().isalpha()}
        whole = [w for w in (new - ended) | {w[:-1] for w in ended} | {b",", b"."} if w not in self.known]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(whole, found, strict=True))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for text in texts:
            data = (text.as_py() or "").encode()
            words = (data if b"<|" in data else data.lower()).split()  # all but special tokens are in lower case
            if new := {w for w in words if w not in self.known}:
                if len(self.known) + len(new) > KNOWN_WORDS:
                    self.known, new = {}, set(words)
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def _place(free: list[int], size: int) -> int | None:
    """The open sequence with the least room that still takes `size` tokens."""
    return min((i for i, room in enumerate(free) if room >= size), key=free.__getitem__, default=None)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    """Pieces in their sequences; a leftover piece has the task in place of its sequence, and no offset."""
    encode, task, emitted = encoder(path), TaskContext.get().partitionId(), 0
    free: list[int] = []
    held: list[list[tuple]] = []
    names = [c.split()[0] for c in PIECE.split(", ")]

    def sequence(pieces: list[tuple]) -> list[tuple]:
        nonlocal emitted
        emitted, offset, out = emitted + 1, 0, []
        for piece in pieces:
            out.append((*piece, (task << 32) + emitted, offset))
            offset += piece[2]
        return out

    for batch in batches:
        out: list[tuple] = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")), strict=True):
            ids += END.to_bytes(4, "little")
            total, start = len(ids) // 4, 0

            def piece(size: int) -> tuple:
                nonlocal start
                start += size
                return (doc, start - size, size, zlib.crc32(ids[4 * (start - size) : 4 * start]), total)

            while total - start >= length:
                out += sequence([piece(length)])
            if start == total:
                continue
            best = _place(free, total - start)
            if best is None and len(free) == OPEN:
                fullest = free.index(min(free))
                if free[fullest] > GAP:
                    held[fullest].append(piece(free[fullest]))
                out += sequence(held.pop(fullest))
                free.pop(fullest)
                best = _place(free, total - start)
            if best is None:
                best = len(free)
                free.append(length)
                held.append([])
            free[best] -= total - start
            held[best].append(piece(total - start))
            if not free[best]:
                out += sequence(held.pop(best))
                free.pop(best)
        yield _batch(out, names)
    yield _batch([(*piece, task, None) for pieces in held for piece in pieces], names)


def _merge(pieces: pa.Table, length: int) -> pa.Table:
    """Pack leftover pieces whole, the longest first, each where it fits best."""
    names, rows = pieces.column_names, sorted(zip(*(c.to_pylist() for c in pieces.columns), strict=True), key=lambda r: (-r[2], r[0] is None, r[0] or 0, r[1]))
    base = (1 << 62) + (min(r[5] for r in rows) // TASKS << 32)
    rooms: list[list[int]] = [[] for _ in range(length + 1)]  # sequences by the room they have left
    free, out = 0, []
    for row in rows:
        room = next((r for r in range(row[2], length) if rooms[r]), None)
        if room is None:
            room, number, free = length, free, free + 1
        else:
            number = rooms[room].pop()
        rooms[room - row[2]].append(number)
        out.append((*row[:5], base + number, length - room))
    return pa.Table.from_batches([_batch(out, names)])


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Pack the whole texts of `docs` into sequences of at most `length` tokens.

    Reads `doc_id` and `text`; other columns do not matter. `tokenizer` is the path of a word-end BPE
    vocabulary that every executor can open. A document is the tokens of its text, then the token END; a null
    or empty text has only that one. Returns one row for each piece of a document: doc_id, start (tokens of
    the document before it), length, ids_crc32 (checksum of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset (its place there). Repeated rows and rows without doc_id are packed
    like all others. Every token lies in exactly one piece.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = settled(docs.mapInArrow(partial(_pack, path=tokenizer, length=length), PIECE))
    left = pieces.where("offset IS NULL").groupBy(F.floor(F.col("sequence_id") / TASKS)).applyInArrow(lambda rows: _merge(rows, length), PIECE)
    return pieces.where("offset IS NOT NULL").union(left)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table in sequences of 4096 tokens, by the vocabulary word_bpe_49k.json in TOKENIZER_DIR."""
    return packed_sequences(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
