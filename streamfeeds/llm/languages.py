"""Identify the language of texts with string kernels.

Two windows of text are as similar as the share of byte n-grams, of every
length up to ``LONGEST``, that are present in both. A small set of landmark
windows stands in for all training windows (the Nyström approximation), and
one ridge regression per language, against all others, is fitted on the
similarities to them. Scoring a batch of windows takes two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from streamfeeds.llm.samples import balanced
from streamfeeds.llm.tasks import map_texts, text_bytes

LONGEST = 4
#: N-grams are hashed to 2 ** SLOT_BITS slots.
SLOT_BITS = 13
WINDOW_BYTES = 2_000
WINDOWS_AT_ONCE = 1_000
PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 0.1
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class LanguageModel:
    """``landmarks``: one column of n-gram presence each; ``weights``: one column per language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def windows(texts: pa.Array, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, the bounds of equal windows of each text, and the text of each window."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // size)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + nth * sizes[owner] // counts[owner]
    return data, np.append(starts, len(data)), owner


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each window, 1 in the slot of each n-gram that it has, scaled to length 1."""
    found = np.zeros((len(bounds) - 1, 1 << SLOT_BITS), np.float32)
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes)) << SLOT_BITS, sizes)
    left = np.repeat(bounds[1:], sizes) - np.arange(bounds[0], bounds[-1])
    letters = _LOWER[data[bounds[0] : bounds[-1]]]
    grams = np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST + 1):
        # (n - 1)-grams grow by one letter; those that would leave their window go.
        grams = grams[: len(letters) - n + 1] * np.uint32(257) + letters[n - 1 :]
        slots = (grams * np.uint32(2654435761) + np.uint32(n)) * np.uint32(2246822519) >> np.uint32(32 - SLOT_BITS)
        inside = left[: len(grams)] >= n
        found.ravel()[(rows[: len(grams)] + slots)[inside]] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from one window each of about ``per_language`` texts of each language."""
    sample = balanced(documents.select(text, lang), lang, per_language)
    middle = F.substring(text, F.greatest(F.lit(1), (F.length(text) / 2 - WINDOW_BYTES / 2).cast("int")), F.lit(WINDOW_BYTES))
    rows = sample.select(middle, lang).where(F.col(text).rlike(r"\p{L}")).collect()
    languages = tuple(sorted({row[1] for row in rows}))
    if not languages:
        return LanguageModel((), np.zeros((1 << SLOT_BITS, 0), np.float32), np.zeros((0, 0), np.float32))
    data, offsets = text_bytes(pa.array([row[0] for row in rows]))
    features = presence(data, offsets)
    names = np.array([row[1] for row in rows])
    chosen = np.concatenate([np.flatnonzero(names == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])
    landmarks = features[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    inputs = features @ landmarks.T @ root
    targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    ridge = np.linalg.solve(inputs.T @ inputs + RIDGE * np.eye(inputs.shape[1]), inputs.T @ targets)
    return LanguageModel(languages, np.ascontiguousarray(landmarks.T), (root @ ridge).astype(np.float32))


def score(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """For each text, the mean over its windows of each language's regression value."""
    data, bounds, owner = windows(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for a in range(0, len(owner), WINDOWS_AT_ONCE):
        b = min(a + WINDOWS_AT_ONCE, len(owner))
        values = presence(data, bounds[a : b + 1]) @ model.landmarks @ model.weights
        np.add.at(total, owner[a:b], values)
    return total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has seen no language. Repeated rows are scored
    each; of equal scores, the language first in order wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)

        def function(texts: pa.Array) -> list[pa.Array]:
            values = score(model, texts) if model.languages else np.zeros((len(texts), 1))
            known = np.asarray(texts.is_valid()) & bool(model.languages)
            best = np.where(known, values.argmax(1), len(names) - 1)
            sure = np.where(known, np.clip((values.max(1) + 1) / 2, 0, 1), 0.0)
            return [pa.array(names[best], pa.string()), pa.array(sure)]

        return function

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    lettered = F.when(  # null if there is no letter
        F.col(text).rlike(r"\p{L}"), F.col(text)
    )
    found = map_texts(documents.select(F.col(key).alias("id"), lettered.alias("text")), "id", "text", fields, start)
    return found.withColumnRenamed("id", key)
