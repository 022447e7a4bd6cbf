"""Toxicity scores: accuracy on documents whose labels were never learned from, and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import pyarrow as pa

from conftest import data_root
from larder.llm import toxicity


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    out = {r.doc_id: r for r in toxicity.toxicity_scores(spark, folder).collect()}
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(out[r.doc_id].held_out for r in labels)
    assert sum(r.held_out for r in out.values()) == sum(zlib.crc32(str(d).encode()) % 5 == 0 for d in out)
    right = sum(out[r.doc_id].predicted == r.toxic for r in labels)
    found = sum(out[r.doc_id].predicted for r in labels if r.toxic)
    toxic = sum(r.toxic for r in labels)
    assert right >= 0.95 * len(labels)
    assert found >= 0.75 * toxic


def test_odd_rows(spark):
    # made-up insults: "grumf" stands in toxic texts only
    rng = random.Random(1)
    texts = [" ".join(["grumf"] * (i % 10 == 0) + [f"w{rng.randint(0, 999)}" for _ in range(20)]) for i in range(900)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "grumf", None), (1000, None, "en"), (1000, None, "en"), (1001, "", "en"), (1002, "ok " * 50_000 + "Grumf!", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(0, 900, 2)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    out = toxicity.toxicity(docs, model).collect()
    assert len(out) == len(rows)
    assert {r.doc_id for r in out if r.predicted} == {None, 1002, *range(0, 900, 10)}
    assert toxicity.toxicity(docs.where("false"), model).count() == 0
    nothing = toxicity.train(docs.where("false"), labels.where("false"))
    assert all(r.predicted == 0 for r in toxicity.toxicity(docs, nothing).collect())


def test_only_near_copies_leave_the_sample():
    rng = random.Random(2)
    common = "as we all know"
    texts = [f"{' '.join(f'w{rng.randint(0, 999)}' for _ in range(30))} {common} {' '.join(f'w{rng.randint(0, 999)}' for _ in range(30))}" for _ in range(50)]
    copies = [t.replace(common, "as we all knew", 1) for t in texts[:10]] + texts[20:25]
    assert toxicity.without_copies(pa.array(texts + copies + ["", None])).to_pylist() == [*texts, ""]
