"""A linear-chain conditional random field in numpy: training by likelihood, decoding by Viterbi.

Items of all sequences lie in one array; `first[i]:first[i + 1]` is sequence `i`. An item has a fixed number
of feature columns with indices into a weight table; index 0 means no feature. All sequences advance
together, the longest first, so a step costs one numpy call however many sequences there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Weights of (feature, tag) and of (tag, next tag)."""

    emit: np.ndarray
    step: np.ndarray


def _plan(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the sequences that have items, longest first, and how many reach each position."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")[: np.count_nonzero(size)]
    return first[:-1][order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")


def _emissions(chain: Chain, features: np.ndarray) -> np.ndarray:
    return sum((chain.emit[column] for column in features.T), np.zeros((len(features), chain.emit.shape[1])))


def decode(chain: Chain, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest tags of every sequence (Viterbi)."""
    return decode_scores(chain, _emissions(chain, features), first)


def decode_scores(chain: Chain, score: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest tags where `score` has the summed weights of each item's features for every tag."""
    start, active = _plan(first)
    tags = np.zeros(len(score), np.int8)
    if not len(start):
        return tags
    best, back = score[start], []
    for t in range(1, len(active)):
        m = active[t]
        ways = best[:m, :, None] + chain.step
        back.append(ways.argmax(1))
        best[:m] = ways.max(1) + score[start[:m] + t]
    tag = best.argmax(1)
    for t in reversed(range(len(active))):
        m = active[t]
        tags[start[:m] + t] = tag[:m]
        if t:
            tag[:m] = back[t - 1][np.arange(m), tag[:m]]
    return tags


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit(features: np.ndarray, tags: np.ndarray, first: np.ndarray, size: int, kinds: int, rounds: int = 60, rate: float = 0.2, decay: float = 1e-4) -> Chain:
    """Weights of highest likelihood, by full-batch Adam; `size` is the length of the feature table."""
    chain = Chain(np.zeros((size, kinds)), np.zeros((kinds, kinds)))
    start, active = _plan(first)
    if not len(start):
        return chain
    told = np.eye(kinds)[tags]
    slopes = [np.zeros_like(w) for w in chain]
    squares = [np.zeros_like(w) for w in chain]
    for step in range(1, rounds + 1):
        score = _emissions(chain, features)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, len(active)):
            now = start[: active[t]] + t
            ahead[now] += _sum_exp(ahead[now - 1][:, :, None] + chain.step, 1)
        pairs = np.zeros_like(chain.step)
        for t in reversed(range(1, len(active))):
            now = start[: active[t]] + t
            later = score[now] + behind[now]
            behind[now - 1] = _sum_exp(chain.step + later[:, None, :], 2)
            joint = ahead[now - 1][:, :, None] + chain.step + later[:, None, :]
            joint = np.exp(joint - joint.max((1, 2), keepdims=True))
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0) - np.einsum("ia,ib->ab", told[now - 1], told[now])
        share = ahead + behind
        share = np.exp(share - share.max(1, keepdims=True))
        share = share / share.sum(1, keepdims=True) - told
        emit = sum(np.stack([np.bincount(column, share[:, k], size) for k in range(kinds)], 1) for column in features.T)
        emit[0] = 0
        for w, slope, a, b in zip(chain, (emit / len(start), pairs / len(start)), slopes, squares, strict=True):
            slope = slope + decay * w
            a += 0.1 * (slope - a)
            b += 0.01 * (slope**2 - b)
            w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return chain
