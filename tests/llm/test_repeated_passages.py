"""Repeated passages against a brute-force scan of every window."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import repeated_passages


def brute_force(rows, window=13):
    """(doc_id, n_words, n_removed, sha256 of the words left) for unique ids."""
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i : i + window]), doc)
    out = set()
    for doc, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < doc for j in range(i, i + window)}
        left = " ".join(w for j, w in enumerate(own) if j not in gone)
        out.add((doc, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("limit", [10**6, 20, 0])
def test_made_up_texts_with_shared_passages(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_passages, "LIMIT", limit)
    rng = random.Random(5)
    word = lambda: f"ü{rng.randint(0, 40)}"
    passages = [[word() for _ in range(rng.choice([5, 12, 13, 14, 40]))] for _ in range(20)]
    texts = ["", None, "one two", "x " * 12, "x " * 13, "x " * 40, "x\t" * 5000 + "y"]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(0, 30))] for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n ", "\x0b"]).join(w for p in parts for w in p))
    texts += rng.choices(texts, k=20)
    rows = [(i - 30, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, start int, n_words int").repartition(5)
    out = repeated_passages.without_repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in out} == brute_force(rows)
    assert len(out) == len(rows)


def test_documents_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    assert {tuple(r) for r in repeated_passages.passage_removals(spark, sf001).collect()} == brute_force(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(15)))
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    out = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in repeated_passages.without_repeated_passages(docs).collect())
    assert out == [(-1, 15, 0), (2, 15, 0), (2, 15, 0), (3, 15, 15)]
    assert repeated_passages.without_repeated_passages(docs.where("false")).count() == 0


def test_one_template_with_a_different_word_in_each_text(spark):
    text = F.format_string("dear customer your order %d left our store today and will reach you within three days", "id")
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert repeated_passages.without_repeated_passages(docs).where("n_removed > 0").count() == 0


def test_a_phrase_in_many_surroundings_is_spread():
    """All windows around a common phrase share its anchor, until its prefix is lengthened."""
    rng = random.Random(3)
    text = " ".join(w for _ in range(400) for w in (*(f"w{rng.randrange(10**6)}" for _ in range(2)), "to", "be", "or", "not", "to", "be", "that", "is"))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])
    (counted,) = repeated_passages._counts([batch], 13)
    crowded = counted.column("prefix").to_numpy()[counted.column("n").to_numpy() > 100].astype(np.uint64)
    most = lambda held: max(np.unique(np.concatenate([b.column("place").to_numpy() >> 32 for b in repeated_passages._suffixes([batch], 13, held)]), return_counts=True)[1])
    assert len(crowded) > 0 and most(np.zeros(0, np.uint64)) > 50 and most(crowded) < 20
