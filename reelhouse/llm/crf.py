"""A linear-chain conditional random field in numpy.

A step (a word, a line) is described by feature numbers, 0 meaning "no feature".
Sequences lie one after another in flat arrays.  All of them are worked on at once,
step by step, so that Python's overhead is that of the longest one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class ChainModel(NamedTuple):
    weights: np.ndarray  # (features, labels); row 0 stays zero
    moves: np.ndarray  # (labels, labels): score of going from a label to the next


def _by_size(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First step and size of every sequence that has steps, largest first."""
    lengths = np.asarray(lengths, dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    return (np.cumsum(lengths) - lengths)[order], lengths[order]


def _longer_than(sizes: np.ndarray) -> np.ndarray:
    """For each step number, how many sequences (sorted, largest first) reach it."""
    return np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")


def scores(model: ChainModel, features: np.ndarray) -> np.ndarray:
    """Label scores of each row of feature numbers."""
    total = np.zeros((len(features), model.weights.shape[1]), dtype=np.float32)
    for column in features.T:
        total += model.weights[column]
    return total


def forward_backward(step_scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray):
    """(probability of each label at each step, expected number of each move)."""
    labels = len(moves)
    found, used = np.empty((len(step_scores), labels)), np.zeros((labels, labels))
    if not len(step_scores):
        return found, used
    starts, sizes = _by_size(lengths)
    reach = _longer_than(sizes)
    here = np.exp(step_scores - step_scores.max(axis=1, keepdims=True), dtype=np.float64)
    go = np.exp(moves)
    ahead = here[starts]
    ahead /= ahead.sum(axis=1, keepdims=True)
    found[starts] = ahead
    for t in range(1, sizes[0]):
        at = starts[: reach[t]] + t
        ahead = (ahead[: reach[t]] @ go) * here[at]
        ahead /= ahead.sum(axis=1, keepdims=True)
        found[at] = ahead
    back = np.ones((len(starts), labels))
    for t in range(sizes[0] - 2, -1, -1):
        at = starts[: reach[t + 1]] + t
        onward = back[: reach[t + 1]] * here[at + 1]
        behind = onward @ go.T
        both = found[at] * behind
        whole = both.sum(axis=1, keepdims=True)
        used += ((found[at] / whole).T @ onward) * go
        found[at] = both / whole
        back[: reach[t + 1]] = behind / behind.sum(axis=1, keepdims=True)
    return found, used


def viterbi(step_scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The most probable labels of each sequence; of equal ones, those of smaller number."""
    best = np.zeros(len(step_scores), dtype=np.int64)
    if not len(step_scores):
        return best
    starts, sizes = _by_size(lengths)
    reach = _longer_than(sizes)
    came = np.zeros((len(step_scores), len(moves)), dtype=np.int8)
    total = np.array(step_scores[starts], dtype=np.float64)
    for t in range(1, sizes[0]):
        at = starts[: reach[t]] + t
        ways = total[: reach[t], :, None] + moves
        came[at] = ways.argmax(axis=1)
        total[: reach[t]] = ways.max(axis=1) + step_scores[at]
    label = total.argmax(axis=1)
    best[starts + sizes - 1] = label
    for t in range(sizes[0] - 1, 0, -1):
        at = starts[: reach[t]] + t
        label[: reach[t]] = came[at, best[at]]
        best[at - 1] = label[: reach[t]]
    return best


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_labels: int,
    rounds: int = 3,
    batch: int = 256,
    rate: float = 0.3,
    decay: float = 1e-6,
) -> ChainModel:
    """Maximise the likelihood of labelled sequences by AdaGrad over batches of sequences."""
    weights, moves = np.zeros((n_features, n_labels), dtype=np.float32), np.zeros((n_labels, n_labels))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    starts = np.cumsum(lengths) - lengths
    random = np.random.default_rng(0)
    for _ in range(rounds):
        order = random.permutation(len(lengths))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            sizes = lengths[chosen]
            at = np.repeat(starts[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            rows, gold = features[at], labels[at]
            wrong, used = forward_backward(scores(ChainModel(weights, moves), rows), moves, sizes)
            inside = np.ones(len(at), dtype=bool)
            inside[np.cumsum(sizes[sizes > 0]) - 1] = False  # a sequence's last step moves nowhere
            inside = np.flatnonzero(inside)
            np.subtract.at(used, (gold[inside], gold[inside + 1]), 1)
            wrong[np.arange(len(gold)), gold] -= 1
            slope = np.stack(
                [
                    np.bincount(rows.ravel(), np.repeat(wrong[:, k], rows.shape[1]), minlength=n_features)
                    for k in range(n_labels)
                ],
                axis=1,
            ) / len(chosen) + decay * weights
            slope[0] = 0
            seen += slope**2
            weights -= (rate * slope / np.sqrt(seen)).astype(np.float32)
            used /= len(chosen)
            seen_moves += used**2
            moves = moves - rate * used / np.sqrt(seen_moves)
    return ChainModel(weights, moves)
