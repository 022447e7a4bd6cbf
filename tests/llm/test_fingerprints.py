"""Fingerprint groups against comparing every pair of fingerprints."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from larder.llm import fingerprints, meetings
from larder.llm.fingerprints import Plan, near_fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Smallest doc_id that links of three bits or fewer reach, for a dict of fingerprints by doc_id."""
    root, docs = {d: d for d in prints}, sorted(prints)
    value = np.array([prints[d] for d in docs], np.uint64)

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, d in enumerate(docs):
        for j in np.flatnonzero(np.bitwise_count(value ^ value[i]) <= 3):
            low, high = sorted((find(d), find(docs[j])))
            root[high] = low
    return {d: find(d) for d in docs}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_table(spark, sf0001, folder):
    folder = os.path.join(os.path.dirname(sf0001), folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    roots = smallest_reachable(prints)
    out = fingerprints.document_fingerprints(spark, folder).collect()
    assert {tuple(r) for r in out} == {(d, f"{p:016x}", roots[d]) for d, p in prints.items()}


def crowded_prints():
    """Fingerprints around a few centres, many of them within a few bits, and some that stand alone."""
    rng = np.random.default_rng(4)
    out = set()
    for size in (900, 60, 5, 1, 1, 1):
        centre = int(rng.integers(0, 2**64, dtype=np.uint64))
        out |= {centre ^ sum(1 << int(b) for b in rng.choice(24, rng.integers(0, 7), replace=False)) for _ in range(size)}
    return {i: p for i, p in enumerate(sorted(out | {int(x) for x in rng.integers(0, 2**64, 400, dtype=np.uint64)}))}


@pytest.mark.parametrize(("parts", "block"), [(4, 10**6), (4, 100), (2, 10**6), (None, 300)])
def test_links_of_crowded_values(spark, monkeypatch, parts, block):
    prints = crowded_prints()
    monkeypatch.setattr(meetings, "BLOCK", block)
    monkeypatch.setattr(fingerprints, "fingerprint", lambda text, shingle: int(text))
    df = spark.createDataFrame([(d, str(p), 1) for d, p in prints.items()], "doc_id long, text string, print int")
    found = {r.doc_id: r.component_id for r in near_fingerprints(df, parts=parts).collect()}
    assert found == smallest_reachable(prints)


def test_thresholds_miss_no_pair_and_avoid_common_values():
    rng = np.random.default_rng(1)
    groups = [np.arange(16) + 16 * g for g in range(4)]
    counts = rng.integers(0, 3, (4, 1 << 16)).astype(float)
    counts[2, 77] = 1e9
    plan = Plan(groups, counts, 3, parts=4)
    prints = np.append(rng.integers(0, 2**64, 50, dtype=np.uint64), np.uint64(77 << 32))
    reach = plan.thresholds(prints)
    assert ((reach + 1).sum(0) == 4).all() and reach[2, -1] == -1
    cost = plan.costs(prints)
    options = [u for u in np.ndindex(5, 5, 5, 5) if sum(u) == 4]
    for i in range(len(prints)):
        assert np.isclose(sum(cost[p, reach[p, i] + 1, i] for p in range(4)), min(sum(cost[p, u[p], i] for p in range(4)) for u in options))


def test_rings_count_values_by_distance():
    rng = np.random.default_rng(2)
    counts = np.zeros(1 << 16)
    held = rng.integers(0, 1 << 16, 200)
    np.add.at(counts, held, 1)
    found = fingerprints.rings(counts, 3)
    for value in (0, 5, 65_535, int(held[0])):
        apart = np.bitwise_count(held ^ value)
        assert [found[k, value] for k in range(4)] == [(apart == k).sum() for k in range(4)]


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_fingerprints(spark.createDataFrame([], schema)).count() == 0
    out = near_fingerprints(spark.createDataFrame([(None, "a"), (2, "A"), (3, None), (1, " "), (1, " ")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in out) == [(0, None), (1, 1), (1, 1), (2, 2), (3, 1)]
