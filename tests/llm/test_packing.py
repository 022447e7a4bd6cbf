"""Packed sequences: an exact round trip to the token ids, and little padding."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

from conftest import data_root
from larder.llm import packing


def check(rows, pieces, length):
    """Assert that the pieces hold every token of every (doc_id, text) once; return the share of padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text in rows}
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert docs.keys() == ids.keys()
    for doc, own in docs.items():
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            part = ids[doc][at : at + p.length]
            assert (p.start, p.doc_tokens) == (at, len(ids[doc]))
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += p.length
        assert at == len(ids[doc])
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= length
    return 1 - sum(map(len, ids.values())) / (len(sequences) * length)


def test_documents_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    assert check(rows, packing.document_sequences(spark, sf001).collect(), 4096) < 0.01


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 40)
    texts = [None, "", " ", "<|endoftext|> Ünḯcode x", "it's  don't\n1234 !!??", "é ́a", "x" * 3000, "long text " * 4000, "a b c " * 21]
    rows = [(i - 3, t) for i, t in enumerate(texts * 30)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for length in (64, 4096):
        check(rows, packing.packed_sequences(docs.repartition(7), path, length).collect(), length)
    assert packing.packed_sequences(docs.where("false"), path).count() == 0
    twice = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b")], "doc_id long, text string")
    assert sorted(p.doc_id or 0 for p in packing.packed_sequences(twice, path).collect()) == [0, 5, 5]


def test_documents_of_many_tasks_share_sequences(spark):
    docs = spark.range(0, 4000, 1, 150).selectExpr("id AS doc_id", "repeat('word ', cast(id % 700 AS int)) AS text")
    out = packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert data_root() and check(rows, out.collect(), 4096) < 0.02
