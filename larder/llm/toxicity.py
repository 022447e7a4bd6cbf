"""Toxicity scores from confirmed toxic documents and unlabelled text.

Labels of this kind are made for some documents only, so documents that nobody marked are not taken for
clean. The classifier learns from positives and unlabelled text: with the share of toxic documents known
(the class prior), the risk on clean text is the risk on unlabelled text less the part that toxic documents
contribute. That difference cannot be negative, and where a fit drives it below zero, training steps back
(the non-negative risk estimator).

Features are words and word beginnings anywhere in the text, so a single insult in a long text counts in
full, and so do compounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import table
from larder.llm.words import grams, mixed, words_of

#: Bytes of a word that make features; None is the whole word.
HEADS = (4, 5, 6, None)
#: Documents of each kind (confirmed toxic, unlabelled) that the classifier is fitted on, at most.
SAMPLE = 2000
#: Share of unlabelled texts with a feature that must be toxic by the class prior, and the log-likelihood
#: ratio that the feature must reach: by chance, about one in ten thousand does.
TELLING, SIGNIFICANT = 0.5, 15.0
#: Minima by which near copies in the training sample are told.
MINIMA = 24


class Model(NamedTuple):
    """Sorted feature codes, their weights, and the score's offset."""

    code: np.ndarray
    weight: np.ndarray
    offset: float


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row within these, code) for every feature of each text, repeats included."""
    for parts in zip(*(words_of(texts, lower=True, head=h) for h in HEADS), strict=True):
        n = len(parts[0].first) - 1
        doc = np.repeat(np.arange(n), np.diff(parts[0].first))
        yield parts[0].row, n, np.tile(doc, len(HEADS)), np.concatenate([mixed(p.code + np.uint64(h or 0)) for p, h in zip(parts, HEADS, strict=True)])


def _presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs."""
    doc, code = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, n, own, codes in features(texts):
        order = np.lexsort((codes, own))
        own, codes = own[order], codes[order]
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (codes[1:] != codes[:-1])
        doc.append(own[new] + row)
        code.append(codes[new])
    return np.concatenate(doc), np.concatenate(code)


def without_copies(texts: pa.Array) -> pa.Array:
    """Texts but for near copies of earlier ones, whose every word would pass for a telling one.

    A copy shares at least half of its MINIMA with one earlier text; texts without words are copies of each other.
    """
    odd = np.random.default_rng(3).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    holders: dict[tuple[int, int], list[int]] = {}
    keep: list[bool] = []
    for words in words_of(texts, lower=True):
        code, first = grams(words, 3)
        for i in range(len(first) - 1):
            own = code[first[i] : first[i + 1]]
            least = [(k, int((own * a).min()) if len(own) else -1) for k, a in enumerate(odd)]
            shared = Counter(earlier for minimum in least for earlier in holders.get(minimum, ()))
            keep.append(max(shared.values(), default=0) < MINIMA // 2)
            for minimum in least if keep[-1] else ():
                holders.setdefault(minimum, []).append(len(keep))
    return texts.filter(pa.array(keep, pa.bool_()))


def fit(positive: pa.Array, unlabelled: pa.Array, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Fit a linear classifier with the non-negative positive-unlabelled risk of the logistic loss."""
    positive, unlabelled = without_copies(positive), without_copies(unlabelled)
    doc, code = _presence(pa.concat_arrays([positive, unlabelled]))
    n_pos, n = len(positive), len(positive) + len(unlabelled)
    known, code = np.unique(code, return_inverse=True)
    in_pos = np.bincount(code[doc < n_pos], minlength=len(known))
    in_unl = np.bincount(code[doc >= n_pos], minlength=len(known))
    expected = np.maximum((in_pos + in_unl) * (n_pos / max(n, 1)), 1e-9)
    ratio = 2 * (in_pos * np.log(np.maximum(in_pos, 1) / expected) + in_unl * np.log(np.maximum(in_unl, 1) / np.maximum(in_pos + in_unl - expected, 1e-9)))
    chosen = np.flatnonzero((prior * in_pos * (n - n_pos) > TELLING * in_unl * n_pos) & (ratio > SIGNIFICANT))
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.float32)
    held = place[code] >= 0
    x[doc[held], place[code][held]] = 1
    p, u = x[:n_pos], x[n_pos:]
    weight, offset = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(chosen) + 1))
    for step in range(1, steps + 1 if n_pos and n > n_pos else 1):
        zp, zu = p @ weight + offset, u @ weight + offset
        clean = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gp, gu = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        part_u, part_p = gu / len(gu), -prior * gp / len(gp)
        if clean >= 0:
            part_p = part_p + prior * (gp - 1) / len(gp)
        else:
            part_u, part_p = -part_u, -part_p
        slope = np.append(p.T @ part_p + u.T @ part_u + decay * weight, part_p.sum() + part_u.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weight, offset = weight - move[:-1], offset - move[-1]
    return Model(known[chosen], weight, offset)


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 for whole texts."""
    total = np.full(len(texts), model.offset)
    hint = np.zeros(2**16, bool)
    hint[model.code >> np.uint64(48)] = True
    for row, n, doc, code in features(texts):
        near = np.flatnonzero(hint[code >> np.uint64(48)])
        place = np.searchsorted(model.code, code[near])
        place[place == len(model.code)] = 0
        hit = model.code[place] == code[near] if len(model.code) else np.zeros(0, bool)
        pairs = np.unique(doc[near][hit] * max(len(model.code), 1) + place[hit])
        total[row : row + n] += np.bincount(pairs // max(len(model.code), 1), model.weight[pairs % max(len(model.code), 1)], minlength=n) if len(pairs) else 0
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id; their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _sample(docs: DataFrame, ids: DataFrame) -> pa.Array:
    """Texts of at most SAMPLE of the documents `ids`, chosen by a hash of the id."""
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    found = docs.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text")).toArrow()
    return pa.concat_arrays([c.cast(pa.string()) for c in found.column("text").chunks] or [pa.array([], pa.string())])


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """Fit on SAMPLE confirmed toxic and SAMPLE unlabelled documents, none of them held out.

    `prior` is the share of toxic documents; by default, their share of all labels that may be learned from.
    Near copies within the sample count once.
    Labels other than 1 serve for this share alone.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    if prior is None:
        prior = usable.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    positive = _sample(docs, usable.where("toxic = 1").select("doc_id"))
    unlabelled = _sample(docs, docs.where(~held_out(F.col("doc_id"))).select("doc_id"))
    return fit(positive, unlabelled, min(max(prior, 1e-3), 0.5))


def score(text: Column, model: Model) -> Column:
    """The score of a whole text from 0 to 1; null counts as empty."""

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(scores(model, texts))

    return F.arrow_udf(scored, "double")(text)


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of every row of `docs`: doc_id, held_out, score, predicted (1 from 0.5 on).

    Only `text` decides on a score. A null text counts as empty, and an empty text gets the score of a text
    without any telling word. Repeated rows get equal scores. A row without doc_id is scored like any other.
    """
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """Rows of `docs` whose text scores below 0.5."""
    return docs.where(score(F.col("text"), model) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the `documents` table, learned from `labels`."""
    docs = table(spark, folder, "documents")
    return toxicity(docs, train(docs, table(spark, folder, "labels")))
