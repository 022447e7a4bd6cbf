"""Near-duplicate groups against a brute-force comparison of every pair."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import near_copies
from larder.llm.components import components
from larder.llm.words import words_of


def brute_force(rows, shingle, percent):
    """doc_id -> (set size, smallest reachable doc_id) for unique ids."""
    sets = {}
    for doc, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc] = {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def drifting_copies(seed=3):
    """Made-up texts: copies of copies, each with a few other words, exact copies and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(3000)]
    texts = ["", None, " \t\n", "one", "ONE", "one two", "one\x0btwo", "É a b c", "é a b c", "x " * 50]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 25)):
            base = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(base))
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    return [(i * 7 - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, shingle, percent):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    rows = drifting_copies()
    docs = spark.createDataFrame([(*r, "x", True) for r in rows], "doc_id long, text string, component_id string, kept boolean")
    out = near_copies.near_copies(docs, shingle, percent).collect()
    expected = brute_force(rows, shingle, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected
    assert len(out) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_documents_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    out = near_copies.document_components(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(rows, 3, 85)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, None)], "doc_id long, text string")
    out = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_copies.near_copies(docs).collect())
    assert out == [(-1, None, True), (2, 2, True), (4, 4, True), (4, 4, True)]
    assert near_copies.near_copies(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 150), (150, 300), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 200: 150, 300: 150}


def test_components_around_hubs(spark):
    """Two nodes with thousands of neighbours each, one of them the largest of its group."""
    edges = [(10, 100 + i) for i in range(3000)] + [(9_999_999, 20_000 + i) for i in range(3000)] + [(20_005, 30_000)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{100 + i: 10 for i in range(3000)}, **{20_000 + i: 20_000 for i in range(1, 3000)}, 9_999_999: 20_000, 30_000: 20_000}


def test_only_likely_copies_are_compared_in_full(spark, monkeypatch):
    """Pages that share a template of half their words meet, but their texts stay where they are."""
    rng = random.Random(1)
    page = lambda: " ".join([f"t{i}" for i in range(100)] + [f"w{rng.randrange(50_000)}" for _ in range(100)])
    rows = [(i, page()) for i in range(1500)] + [(5000, "x"), (5001, "a b c d e f g"), (5002, "a b c d e f g h")]
    sent = spark.sparkContext.accumulator(0)
    compare = near_copies._links

    def counting(block, *args):
        sent.add(block.num_rows)
        return compare(block, *args)

    monkeypatch.setattr(near_copies, "_links", counting)
    out = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert {r.doc_id for r in out if not r.kept} == {5002} and sent.value <= 30


def test_word_codes_depend_on_the_word_only():
    texts = pa.array(["skipped", None, "Abba baab\x0cabba", "", "é  É\nabba "]).slice(1)
    (words,) = words_of(texts, lower=True)
    assert words.first.tolist() == [0, 0, 3, 3, 6]
    assert words.code[0] == words.code[2] == words.code[5]
    assert len(np.unique(words.code)) == 4


@pytest.mark.parametrize("most", [0, 1000])
def test_texts_that_stay_are_moved_only_if_too_many_go(spark, monkeypatch, capsys, most):
    monkeypatch.setattr(near_copies, "MAX_BROADCAST_IDS", most)
    rows = drifting_copies()
    left = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    left.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (most == 0)
    assert {r.doc_id for r in left.collect()} == {doc for doc, (_, root) in brute_force(rows, 3, 85).items() if doc == root}
