"""Repeated lines against a brute-force comparison with every earlier line."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from larder.llm import repeated_lines


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(rows, edit_words):
    out, seen = {}, []
    for doc, text in sorted(rows):
        left = []
        for line in (text or "").split("\n"):
            words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", line)]
            if not words:
                left.append(line)
                continue
            if not any(words == s or min(len(words), len(s)) >= edit_words and one_edit(words, s) for s in seen):
                left.append(line)
            seen.append(words)
        out[doc] = None if text is None else "\n".join(left)
    return out


def made_up_rows(seed=11):
    rng = random.Random(seed)
    word = lambda: f"v{rng.randint(0, 60)}"
    stock = [[word() for _ in range(n)] for n in (1, 2, 4, 9, 10, 11, 16, 17, 18, 33, 34, 60) for _ in range(3)]
    texts = [None, "", "\n\n", "a\n", "A\n\na \n b"]
    for _ in range(60):
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(stock))
            for _ in range(rng.choice([0, 0, 1, 2])):
                i = rng.randrange(len(line))
                line[i : i + 1] = rng.choice([[], [word()], [line[i], word()]])
                line = line or [word()]
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    rng.shuffle(texts)
    return [(i - 9, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowd", [repeated_lines.CROWD, 2])
def test_lines_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_lines, "CROWD", crowd)
    monkeypatch.setattr(repeated_lines, "COUNTED", 1)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 3, 5, 7) for r in rows], "doc_id long, text string, n_chars int, line int, _gone int").repartition(6)
    out = repeated_lines.without_repeated_lines(docs).collect()
    expected = brute_force(rows, 10)
    assert {r.doc_id: r.text for r in out} == expected
    assert len(out) == len(rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.line == 5 for r in out)
    lines = {doc: 0 if text is None else len(text.split("\n")) for doc, text in rows}
    assert {r.doc_id: r.lines_before for r in out} == lines


def test_repeated_rows_keep_their_text(spark):
    line = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, line), (2, line), (2, line), (5, line + " more\nnew")], "doc_id long, text string")
    for parts in (1, 4):
        out = sorted((r.doc_id or -1, r.text) for r in repeated_lines.without_repeated_lines(docs.repartition(parts)).collect())
        assert out == [(-1, line), (2, line), (2, line), (5, "new")]
    assert repeated_lines.without_repeated_lines(docs.where("false")).count() == 0


def test_one_template_with_two_different_words_in_each_line(spark):
    text = F.format_string("dear customer your order %d left our store today and will reach %d within three days", "id", "id")
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert repeated_lines.without_repeated_lines(docs).where("lines_removed > 0").count() == 0
