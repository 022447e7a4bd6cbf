"""Secrets against the plain patterns, and what the field adds. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re

from larder.llm import secret_spans

PATTERNS = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def brute_force(text):
    found = [(m.start(), i, name, m.end()) for i, (name, p, group, least) in enumerate(PATTERNS) for m in re.finditer(p, text or "") if len(m[group]) >= least]
    listed = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))
    return (*(sum(f[2] == name for f in found) for name, *_ in PATTERNS), hashlib.sha256(listed.encode()).hexdigest(), listed)


def test_documents_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        out = secret_spans.document_secrets(spark, folder).collect()
        assert len(out) == len(texts)
        for r in out:
            expected = brute_force(texts[r.doc_id])
            assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == expected[:4]
            assert ",".join(s for s in r.spans.split(",") if not s.startswith("learned")) == expected[4]
        assert sum("learned" in r.spans for r in out) < 0.05 * len(out)


#: Made-up credentials in formats that no training example has; `{}` marks the secret.
FORMATS = {
    "bearer": ("curl -H 'Authorization: Bearer {}' here", 44), "hosting": ("use ghp_{} for it", 36), "database": ("DATABASE_URL=postgresql://admin:{}@db.internal:5432/app", 14),
    "cloud": ("the cloud key {} works", 40), "password": ("my pwd is {}9 ok", 14), "chat": ("xoxb-12345678901-10987654321-{}", 24), "maps": ("maps AIza{} loads", 35), "payment": ("sk_live_{} charge", 24),
}


def test_held_out_formats_and_clean_documents(spark, sf001):
    rng = random.Random(6)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    chain = secret_spans.fitted(docs)
    lines = [line for r in docs.limit(200).collect() for line in (r.text or "").split("\n") if line]
    code = lambda n: "".join(rng.choice(secret_spans.ALNUM) for _ in range(n))
    made = [(name, f"É {rng.choice(lines)[:80]}\n{form.format(code(n))}\nmore") for name, (form, n) in FORMATS.items() for _ in range(40)]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(made)], "doc_id long, text string")
    found = {r.doc_id: [made[r.doc_id][1][s.start : s.end] for s in r.spans if s.kind == "learned"] for r in secret_spans.secret_spans(rows, chain).collect()}
    hit = [bool(found[i]) for i in range(len(made))]
    assert sum(hit) >= 0.8 * len(made)
    assert all(len(word) > 9 and word.isascii() and word[0] not in "'\"" for words in found.values() for word in words)
    learned = secret_spans.secret_spans(docs, chain).where("exists(spans, s -> s.kind = 'learned')").count()
    assert learned <= max(1, docs.count() // 1000)


def test_odd_texts_and_clashing_columns(spark):
    texts = [None, "", "secret: token: abcdefgh", "x " * 30_000 + "token=abcdef123", "\n\n \t", "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    chain = secret_spans.fitted(docs)
    out = {r.doc_id: r.spans for r in secret_spans.secret_spans(docs, chain).collect()}
    assert out[0] == out[1] == out[4] == [] and [s.kind for s in out[3]] == ["assign"]
    assert secret_spans.secret_spans(docs.where("false"), secret_spans.fitted(docs.where("false"))).count() == 0
