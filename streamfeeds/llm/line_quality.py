"""Score the quality of texts line by line.

A linear-chain conditional random field calls every line good or bad from what
the line and its neighbours look like, and from how it calls the lines around
it. Forward and backward passes give the probability that a line is good; a
text's score is their mean, weighted by the lines' lengths.

With two states a message along the chain is one number, the log odds of good,
and all texts of a slice take each step together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from streamfeeds.llm.logistic import sigmoid
from streamfeeds.llm.samples import labelled_texts
from streamfeeds.llm.tasks import map_texts, text_bytes

PER_CLASS = 1_500
STEPS = 150
LEARNING_RATE = 0.1
RIDGE = 1e-3

#: Kinds of bytes whose share of a line is a feature.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&",
    b"|<>{}[]=_\\/",
)
_IS_KIND = np.array([[byte in kind for byte in range(256)] for kind in KINDS], np.uint8)


@dataclass(frozen=True)
class LineModel:
    """``weights``: log odds of good for each feature; ``moves[i, j]``: score of state j after i."""

    weights: np.ndarray
    moves: np.ndarray


def lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, byte lengths and text numbers of all lines that aren't empty."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(breaks + 1, offsets[:-1])
    ends = np.append(starts[1:], len(data))
    ends = ends - np.isin(ends - 1, breaks)
    filled = ends > starts
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(offsets, starts, "right") - 1
    sizes = ends - starts
    if not len(starts):
        return np.zeros((0, 3 * (len(KINDS) + 5) + 1)), sizes, owner
    bounds = np.column_stack([starts, ends]).ravel()
    padded = np.append(data, np.uint8(0))
    shares = [np.add.reduceat(kind[padded], bounds, dtype=np.int64)[::2] / sizes for kind in _IS_KIND]
    whole, seen, last = data.tobytes(), set(), -1
    words = np.zeros((len(starts), 5))
    for i, (a, b, text) in enumerate(zip(starts.tolist(), ends.tolist(), owner.tolist(), strict=True)):
        if text != last:
            seen, last = set(), text
        line = whole[a:b]
        found = line.split()
        count = len(found) or 1
        words[i] = len(set(found)) / count, min(count, 100) / 100, min(b - a, 20 * count) / count / 20, line in seen, count < 4
        seen.add(line)
    own = np.column_stack([*shares, words])
    # The neighbours' features; a text's first and last line have zeros there.
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (owner[1:] == owner[:-1])[:, None]
    before[1:] = own[:-1] * same
    after[:-1] = own[1:] * same
    return np.column_stack([own, before, after, np.ones(len(own))]), sizes, owner


def _chain(owner: np.ndarray) -> list[np.ndarray]:
    """The first lines of all texts, then the second lines, and so on."""
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(owner)))
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    return [first[: np.searchsorted(-counts, -step, "left")] + step for step in range(counts.max(initial=0))]


def _pass(odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of the next state, from those of this one."""
    return np.logaddexp(odds + moves[1, 1], moves[0, 1]) - np.logaddexp(odds + moves[1, 0], moves[0, 0])


def marginals(own: np.ndarray, moves: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good for each line from it and all before, and from all after."""
    forward, backward = own.copy(), np.zeros_like(own)
    for at in steps[1:]:
        forward[at] += _pass(forward[at - 1], moves)
    for at in steps[:0:-1]:
        backward[at - 1] = _pass(own[at] + backward[at], moves.T)
    return forward, backward


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> LineModel | None:
    """Learn from about ``per_class`` labelled texts of each kind; None unless there are both kinds.

    All lines of a text are taken to be as good as the text.
    """
    rows = labelled_texts(documents, labels.where(labels[label].isin(0, 1)), label, per_class).collect()
    if len({row[1] for row in rows}) < 2:
        return None
    x, sizes, owner = lines(pa.array([row[0] for row in rows]))
    good = np.array([float(row[1]) for row in rows])[owner]
    steps = _chain(owner)
    later = np.concatenate([np.zeros(0, np.int64), *steps[1:]])
    kept = np.bincount(good[later].astype(int), minlength=2)
    heavy = 1 / np.bincount(owner, minlength=len(rows))[owner]  # texts count alike, however many lines they have
    weights, moves = np.zeros(x.shape[1]), np.zeros((2, 2))

    def slope() -> tuple[np.ndarray, np.ndarray]:
        own = x @ weights
        forward, backward = marginals(own, moves, steps)
        emit = x.T @ (heavy * (good - sigmoid(forward + backward))) / len(rows) - RIDGE * weights
        # The probability of each pair of states on neighbouring lines.
        before, after = forward[later - 1], own[later] + backward[later]
        pairs = np.stack([moves[i, j] + i * before + j * after for i in (0, 1) for j in (0, 1)])
        pairs = np.exp(pairs - np.logaddexp.reduce(pairs))
        move = (np.diag(kept) - pairs.sum(1).reshape(2, 2)) / max(len(later), 1) - RIDGE * moves
        return emit, move

    _climb(slope, (weights, moves))
    return LineModel(weights, moves)


def _climb(slope: Callable[[], tuple[np.ndarray, ...]], values: tuple[np.ndarray, ...]) -> None:
    """Change ``values`` in place along ``slope``, with steps adapted to each value (Adam)."""
    mean = [np.zeros_like(v) for v in values]
    square = [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        for value, m, s, g in zip(values, mean, square, slope(), strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            value += LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def score(documents: DataFrame, model: LineModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    A text without any line, or null, scores 0; without a model every score is
    0. Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def function(texts: pa.Array) -> list[pa.Array]:
            total = np.zeros(len(texts))
            if model is not None:
                x, sizes, owner = lines(texts)
                forward, backward = marginals(x @ model.weights, model.moves, _chain(owner))
                good = np.bincount(owner, sizes * sigmoid(forward + backward), minlength=len(texts))
                total = good / np.maximum(np.bincount(owner, sizes, minlength=len(texts)), 1)
            return [pa.array(np.clip(total, 0, 1))]

        return function

    return map_texts(documents, key, text, [StructField("score", DoubleType())], start)
