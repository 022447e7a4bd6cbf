"""Secrets in text: fixed patterns, and a linear-chain conditional random field that adds what they miss.

Every word of a line is tagged as the beginning of a secret, its inside, or outside. Features are the word's
shape (how many digits, capitals, small letters and signs, and how often these change), its first letters, the
shapes and words next to it, and how much of the whole text looks like that. Nobody has labelled secrets by hand, so
the field learns from lines of the corpus into which made-up credentials of many formats are put, next to versions,
dates, addresses and other things that only look like them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.chains import Chain, decode_scores, fit
from larder.llm.shared import table
from larder.llm.words import Words, buffers, words_of

#: Texts of the corpus that the field is fitted on, at most, and examples that are made from them.
SAMPLE, EXAMPLES = 2000, 6000
#: Words of an example; longer lines are cut for training, never for decoding.
PIECE = 30
#: How much likelier than any secret a word must be to be left alone, as a logarithm; examples have far more secrets than texts.
CAUTION = 1.0
#: Length of the feature table.
TABLE = 2**16
#: Tags of words.
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SMALL, ALNUM = string.ascii_lowercase, string.ascii_letters + string.digits
#: Kinds of bytes: digits, capitals, small letters, signs; 0 for all others.
KIND = np.array([1 if chr(b).isdigit() else 2 if chr(b).isupper() else 3 if chr(b).islower() else 4 if 32 < b < 127 else 0 for b in range(128)] + [0] * 128, np.int8)
#: Signs that stand around a secret and are no part of it.
AROUND = "\"'`()[]<>,;"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "learned")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches, sorted; `kind` is a place in KINDS."""
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(w in lowered for w in ASSIGN_WORDS) else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.where(count < 4, count, np.minimum(2 + np.log2(np.maximum(count, 1)).astype(np.int64), 7))


def _ends(words: Words) -> np.ndarray:
    """Where each word ends in the chunk's bytes."""
    solid = np.concatenate([[0], np.cumsum(~np.isin(words.data, np.frombuffer(b"\t\n\v\f\r ", np.uint8)))])
    return words.begin + solid[np.append(words.begin[1:], len(words.data))] - solid[words.begin]


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices of every word, and which words can be secrets at all; other lines' words are no neighbours.

    A secret found by the field has six or more bytes, and a digit or several changes between kinds of characters.
    """
    data, n = words.data, len(words.code)
    stop, size = _ends(words), len(data)
    kind = KIND[data]
    counts = []
    for mask in (*(kind == k for k in (1, 2, 3, 4)), np.append(kind[1:] != kind[:-1], False) if size else kind > 9):
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
        counts.append(total[stop] - total[words.begin])
    able = (stop - words.begin >= 6) & ((counts[0] > 0) | (counts[4] > 4))
    digits, upper, lower, signs, changes = map(_bucket, counts)
    shape = 1 + ((digits * 8 + upper) * 8 + lower) * 4 + np.minimum(signs, 3)
    line = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    text = words.text[line] - words.row
    with_digits = np.bincount(text, digits > 0, minlength=1) / np.maximum(np.bincount(text, minlength=1), 1)

    def beside(values: np.ndarray, by: int) -> np.ndarray:
        out, same = np.zeros(n, np.int64), np.zeros(n, bool)
        if by < 0:
            out[-by:], same[-by:] = values[:by], line[-by:] == line[:by]
        else:
            out[:-by], same[:-by] = values[by:], line[by:] == line[:-by]
        return np.where(same, out, 0)

    head = sum((np.where(words.begin + i < stop, data[np.minimum(words.begin + i, size - 1)] | 32, 0).astype(np.int64) << 8 * i for i in range(4)), np.zeros(n, np.int64)) if size else np.zeros(n, np.int64)
    held = sum((1 << i) * (np.diff(np.concatenate([[0], np.cumsum(data == ord(c), dtype=np.int32)])[np.stack([words.begin, stop])], axis=0)[0] > 0) for i, c in enumerate("=:@/.-"))
    word = 1 + (words.code >> np.uint64(20)).astype(np.int64) % (TABLE - 1)
    file = np.minimum((with_digits * 20).astype(np.int64), 7)[text]
    columns = [
        shape, beside(shape, -1), beside(shape, 1), beside(word, -1), beside(word, -2), 1 + head, 1 + held * 8 + changes,
        1 + changes * 8 + digits, 1 + (changes * 8 + upper) * 8 + lower, 1 + _bucket(stop - words.begin) * 8 + changes, 1 + np.minimum(digits, 4) * 8 + file,
    ]
    return np.stack([np.where(c > 0, 1 + (c * 40_503 + i * 9_176_501) % (TABLE - 1), 0) for i, c in enumerate(columns)], 1), able


def _letters(rng: random.Random, alphabet: str, low: int, high: int) -> str:
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(low, high)))


def credential(rng: random.Random) -> list[tuple[str, bool]]:
    """Words of a made-up credential as files and chats show them, each with whether it is secret."""
    name = _letters(rng, SMALL, 2, 8)
    secret = rng.choice([
        lambda: _letters(rng, ALNUM, 16, 44),
        lambda: _letters(rng, ALNUM + "+/", 24, 60) + rng.choice(["", "=", "=="]),
        lambda: _letters(rng, SMALL, 2, 5) + rng.choice("_-") + _letters(rng, ALNUM, 16, 40),
        lambda: _letters(rng, SMALL, 2, 5) + rng.choice("_-") + "-".join(_letters(rng, ALNUM, 8, 24) for _ in range(3)),
        lambda: ".".join(_letters(rng, ALNUM + "_-", 16, 50) for _ in range(3)),
        *[lambda: _letters(rng, ALNUM + rng.choice(["", "!$", "#%&*?@^"]), 8, 20) + rng.choice("0123456789")] * 2,
        lambda: _letters(rng, "0123456789abcdef", 16, 23),
    ])()
    key = rng.choice(["pass", "passphrase", "login", "credentials", "auth", "key", "private_key", "access", "pin", "psk", name, name])
    return rng.choice([
        lambda: [(key, False), (rng.choice(["is", "=", ":", "was", "->"]), False), (secret, True)],
        lambda: [(f"{key}:", False), (secret, True)],
        lambda: [(f"{key.upper()}={secret}", True)],
        lambda: [(f'"{key}":', False), (f'"{secret}",', True)],
        lambda: [("Authorization:", False), (rng.choice(["Basic", "Token", "Digest"]), False), (secret, True)],
        lambda: [(f"{rng.choice(['mysql', 'ftp', 'redis', 'https', name])}://{name}:{secret}@{_letters(rng, SMALL, 3, 9)}.example/{name}", True)],
        lambda: [(f"--{key}", False), (secret, True)],
        lambda: [(secret, True)],
    ])()


def lookalike(rng: random.Random) -> str:
    """A made-up word with digits or signs that is no secret."""
    some, number = lambda: _letters(rng, SMALL, 2, 9), lambda high: str(rng.randint(0, high))
    return rng.choice([
        lambda: f"{rng.choice(['v', ''])}{number(20)}.{number(30)}.{number(99)}{rng.choice(['', '-rc1', '-beta.2'])}",
        lambda: f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-1{number(9)}{rng.choice(['', 'T12:30:15Z', 'T08:00:00.000'])}",
        lambda: f"{rng.choice(['https://', 'http://', 'www.'])}{some()}.example.{some()}/{some()}/{some()}-{some()}{rng.choice(['', '?id=' + number(99999), '.html'])}",
        lambda: f"{some()}.{some()}{number(99)}@{some()}.example",
        lambda: f"+{number(99)}-{number(999)}-{number(9999999)}",
        lambda: f"{some().upper()}-{number(2030)}-{number(999999)}",
        lambda: f"{some()}_{number(99999999)}_{number(999)}.{rng.choice(['jpg', 'png', 'csv', 'txt'])}",
        lambda: f"/{some()}/{some()}/{some()}{number(64)}_{some()}",
        lambda: "".join(some().title() for _ in range(rng.randint(2, 4))) + rng.choice(["", "()", number(9)]),
        lambda: "_".join(some() for _ in range(rng.randint(2, 5))).upper(),
        lambda: _letters(rng, "0123456789abcdef", 7, 12),
        lambda: "-".join(_letters(rng, "0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)),
        lambda: f"978-{number(9)}-{number(99)}-{number(999999)}-{number(9)}",
        lambda: f"{number(9999)}x{number(9999)}",
        lambda: f"{rng.choice('$€£')}{number(999)},{rng.randint(100, 999)}.{rng.randint(10, 99)}",
        lambda: ":".join(_letters(rng, "0123456789ABCDEF", 2, 2) for _ in range(6)),
        lambda: number(10**12),
    ])() + rng.choice(["", "", "", ".", ",", ")", "!!!", "###", "%"])


def train(texts: Sequence[str], examples: int = EXAMPLES, seed: int = 1) -> Chain:
    """Learn from pieces of `texts`, into a third of which a credential is put, and lookalikes into another third."""
    rng, lines, told = random.Random(seed), [], []
    pieces = [line.split() for text in texts for line in text.split("\n")]
    pieces = [words for words in pieces if words] or [["the"]]
    for i in range(examples):
        words = rng.choice(pieces)
        start = rng.randrange(max(1, len(words) - PIECE + 1))
        marked = [(w, False) for w in words[start : start + PIECE] if not pattern_spans(w)]
        at = rng.randint(0, len(marked))
        marked[at:at] = [credential(rng), [(lookalike(rng), False) for _ in range(rng.randint(1, 4))], []][i % 3]
        lines.append(" ".join(w for w, _ in marked))
        told += [BEGIN if secret else OUTSIDE for _, secret in marked]
    found = list(words_of(pa.array(lines), lower=True, lines=True))
    own, first = np.concatenate([features(words)[0] for words in found]), np.cumsum([0, *np.concatenate([np.diff(words.first) for words in found])])
    return fit(own, np.array(told), first, TABLE, 3, rounds=60)


def _learned(chain: Chain, texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """Spans that the field finds, in bytes from the beginning of each text, by row."""
    out: dict[int, list[tuple[int, int]]] = {}
    _, starts = buffers(texts)
    for words in words_of(texts, lower=True, lines=True):
        own, able = features(words)
        size = np.diff(words.first)
        total = np.concatenate([[0], np.cumsum(able)])
        lines = np.flatnonzero(total[words.first[1:]] > total[words.first[:-1]])  # in all others every word is outside
        if not len(lines):
            continue
        first = np.concatenate([[0], np.cumsum(size[lines])])
        at = np.arange(first[-1]) + np.repeat(words.first[lines] - first[:-1], size[lines])
        score = sum(chain.emit[column] for column in own[at].T)
        score[:, OUTSIDE] += np.where(able[at], CAUTION, 1e3)
        tags = np.zeros(len(words.code), np.int8)
        tags[at] = decode_scores(chain, score, first)
        end, hit = _ends(words), np.flatnonzero(tags)
        if not len(hit):
            continue
        line = np.searchsorted(words.first, hit, side="right") - 1
        new = np.append(True, (hit[1:] != hit[:-1] + 1) | (tags[hit[1:]] == BEGIN) | (line[1:] != line[:-1]))
        begins, ends = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
        for a, b, row in zip(begins, ends, words.text[line[new]], strict=True):
            base = starts[row] - starts[words.row]
            out.setdefault(int(row), []).append((int(words.begin[a] - base), int(end[b] - base)))
    return out


def secret_spans(docs: DataFrame, chain: Chain) -> DataFrame:
    """All secrets in the texts of `docs`: doc_id, spans (array of kind, start, end).

    Reads doc_id and text; other columns do not matter. Places count characters, and ends lie behind the last
    one. Pattern matches always stay; a span of the field that touches none of them is added as `learned`.
    A null text counts as empty and has no spans. Repeated rows give equal rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            added = _learned(chain, texts)
            spans = []
            for row, text in enumerate(texts.to_pylist()):
                found = pattern_spans(text)
                data, known = text.encode() if row in added else b"", tuple(found)
                for a, b in added.get(row, ()):
                    start = len(data[:a].decode())
                    word = data[a:b].decode()
                    stop = start + len(word.rstrip(AROUND))
                    start += len(word) - len(word.lstrip(AROUND))
                    if all(stop <= s or start >= e for s, _, e in known):
                        found.append((start, 3, stop))
                spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def fitted(docs: DataFrame) -> Chain:
    """A field for `docs`, fitted on lines of SAMPLE texts at most, chosen by their hash."""
    lines = docs.where("text IS NOT NULL").select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("hash"), "line")
    every = max(1, lines.count() // SAMPLE)
    words = F.slice(F.split("line", " "), 1, 2 * PIECE)
    chosen = lines.where(F.pmod("hash", F.lit(every)) == 0).select("hash", F.array_join(words, " ").alias("line")).orderBy("hash", "line").limit(SAMPLE)
    return train([r.line for r in chosen.collect()])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the `documents` table: how many of each pattern, and all places as text."""
    docs = table(spark, folder, "documents")
    found = secret_spans(docs, fitted(docs))
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
