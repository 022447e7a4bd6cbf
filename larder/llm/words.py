"""Words of whole texts as 64-bit codes, computed with numpy over Arrow's own text buffers.

A word is a run of characters other than space and the control characters 9 to 13. Equal words have
equal codes in every task; two different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 2**64)

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1_000_000


class Words(NamedTuple):
    """`code[first[i]:first[i + 1]]` are the words of unit `i`; `row` is the batch's row of the first unit.

    A unit is a text, or a line if lines were asked for; `text[i]` is the batch's row of unit `i`. Word `j`
    begins at byte `begin[j]` of `data`, the chunk's texts one after the other.
    """

    row: int
    code: np.ndarray
    first: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def chunks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about CHUNK_BYTES each."""
    row, end = 0, len(starts) - 1
    while row < end:
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, stop
        row = stop


def words_of(texts: pa.Array, lower: bool = False, lines: bool = False, head: int | None = None) -> Iterator[Words]:
    """Words of every text, chunk by chunk.

    `lower` treats A-Z as a-z, `lines` makes a unit of each line, and `head` cuts each word to so many bytes.
    """
    raw, starts = buffers(texts)
    table = _BYTES[_LOWER] if lower else _BYTES
    for row, stop in chunks(starts):
        data = raw[starts[row] : starts[stop]]
        bounds = starts[row : stop + 1] - starts[row]
        text = np.arange(row, stop)
        if lines:
            cuts = np.flatnonzero(data == 10) + 1
            text = np.repeat(text, np.diff(np.searchsorted(cuts, bounds, side="right")) + 1)
            bounds = np.sort(np.concatenate([bounds, cuts]))
        solid = ~_BLANK[data]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        opens[inner] = solid[inner]
        begin = np.flatnonzero(opens)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(np.where(solid, table[data] * _powers(_STEP, len(data)), np.uint64(0)), out=total[1:])
        end = np.append(begin[1:], len(data))
        if head:
            end = np.minimum(end, begin + head)
        code = mixed((total[end] - total[begin]) * _powers(_STEP_BACK, len(data) + 1)[begin])
        yield Words(row, code, np.searchsorted(begin, bounds), text, begin, data)


def run_codes(code: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """One code for each run of words `code[start:stop]`; equal runs have equal codes wherever they stand."""
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * _powers(_STEP, len(code)), out=total[1:])
    return mixed((total[stop] - total[start]) * _powers(_STEP_BACK, len(code) + 1)[start] + (stop - start).astype(np.uint64))


def run_codes_without(code: np.ndarray, start: np.ndarray, stop: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """The codes that `run_codes` gives to `code[start:stop]` once word `gap` is taken out."""
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * _powers(_STEP, len(code)), out=total[1:])
    left = total[gap] - total[start] + (total[stop] - total[gap + 1]) * np.uint64(_STEP_BACK)
    return mixed(left * _powers(_STEP_BACK, len(code) + 1)[start] + (stop - start - 1).astype(np.uint64))


def packed(code: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The codes `code[start:stop]` as binary values of eight bytes a code."""
    size = stop - start
    first = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(first[-1]) + np.repeat(start - first[:-1], size)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((8 * first).astype(np.int32)), pa.py_buffer(code[place])])


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's runs of `n` words, and where each text's begin.

    A text of fewer words has one run with all of them; a text without words has none.
    """
    size = np.diff(words.first)
    count = np.where(size >= n, size - n + 1, (size > 0).astype(size.dtype))
    first = np.concatenate([[0], np.cumsum(count)])
    if not first[-1]:
        return np.zeros(0, np.uint64), first
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    length = np.repeat(np.minimum(size, n), count)
    out = length.astype(np.uint64)
    for i in range(n):
        have = i < length
        step = words.code[np.minimum(start + i, len(words.code) - 1)]
        out = np.where(have, out * np.uint64(0xD6E8FEB86659FD93) + step, out)
    return mixed(out), first
