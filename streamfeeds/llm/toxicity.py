"""Score texts for toxicity by how well they compress.

Two zstandard dictionaries hold the same everyday words. One goes on with
words that set toxic texts apart, the other with as many ordinary ones. A
window of a few words that compresses better with the toxic dictionary says
something that toxic texts say. A text's best savings, calibrated on labelled
texts that the dictionaries have not seen, give its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from streamfeeds.llm.logistic import fit_logistic, sigmoid
from streamfeeds.llm.samples import labelled_texts
from streamfeeds.llm.tasks import map_texts

WINDOW_WORDS = 10
EVERYDAY_WORDS = 4_000
PER_CLASS = 3_000
#: A telling word stands in toxic texts so many times as often as in others,
#: and in so many places for each hundred of them.
TIMES_AS_OFTEN = 8
PLACES_IN_HUNDRED = 1
FEWEST_PLACES = 3
BEST_WINDOWS = 3


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def _places(texts: Iterable[str]) -> Counter:
    """In how many different surroundings each word stands; copies count once.

    Words keep the order of the texts, so that equally frequent ones always rank alike.
    """
    seen: dict[tuple[bytes, bytes, bytes], None] = {}
    for text in texts:
        words = [b"", *_words(text), b""]
        seen.update(dict.fromkeys(zip(words, words[1:], words[2:])))
    return Counter(word for _, word, _ in seen)


def train_dictionaries(toxic: Sequence[str], ordinary: Sequence[str]) -> tuple[bytes, bytes]:
    """Dictionaries of equal size for toxic and for ordinary text."""
    bad, good = _places(toxic), _places(ordinary)
    share = max(good.total(), 1) / max(bad.total(), 1)
    fewest = max(FEWEST_PLACES, PLACES_IN_HUNDRED * len(toxic) / 100)
    telling = [w for w, n in bad.most_common() if n >= fewest and n * share > TIMES_AS_OFTEN * (good[w] + 1)]
    apart = set(telling)
    usual = [w for w, _ in good.most_common(EVERYDAY_WORDS + 2 * len(telling)) if w not in apart]
    everyday = b" ".join([b"", *usual[:EVERYDAY_WORDS][::-1], b""])
    # Words near the end are the cheapest to refer to; both have the same there.
    told, filler = (b" ".join([b"", *words]) for words in (telling[::-1], usual[EVERYDAY_WORDS:][: len(telling)]))
    size = max(len(told), len(filler), 8)
    return told.rjust(size) + everyday, filler.rjust(size) + everyday


class Compressor:
    """The compressed length of short windows with a dictionary."""

    def __init__(self, dictionary: bytes):
        bare = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        settings = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=100, dict_size=len(dictionary), min_match=4, **bare
        )
        content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(compression_params=settings, dict_data=content).compress

    def __call__(self, window: bytes) -> int:
        return len(self.compress(window))


def savings(text: str, toxic: Compressor, ordinary: Compressor) -> list[float]:
    """The bytes that the toxic dictionary saves on the best windows, and the log of their number."""
    words = _words(text)
    windows = (b" ".join([b"", *words[i : i + WINDOW_WORDS], b""]) for i in range(0, len(words), WINDOW_WORDS))
    saved = sorted((ordinary(window) - toxic(window) for window in windows), reverse=True)
    best = saved[:BEST_WINDOWS] + [0] * (BEST_WINDOWS - len(saved))
    return [*best, float(np.log1p(len(saved)))]


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel | None:
    """Learn from about ``per_class`` labelled texts of each kind; None unless there are both kinds.

    Every other text trains the dictionaries, and the rest calibrate them.
    """
    counts = {row[0]: row[1] for row in labels.where(labels[label].isin(0, 1)).groupBy(label).count().collect()}
    rows = labelled_texts(documents, labels.where(labels[label].isin(0, 1)), label, per_class).collect()
    kinds = [sorted(row[0] for row in rows if row[1] == kind) for kind in (0, 1)]
    if min(map(len, kinds)) < 2:
        return None
    dictionaries = train_dictionaries(kinds[1][::2], kinds[0][::2])
    compressors = [Compressor(d) for d in dictionaries]
    rest = [texts[1::2] for texts in kinds]
    inputs = np.array([savings(text, *compressors) for texts in rest for text in texts])
    targets = np.repeat([0.0, 1.0], [len(texts) for texts in rest])
    # The sample is balanced; weights bring back how common each kind is.
    weights = np.repeat([counts[kind] / len(rest[kind]) for kind in (0, 1)], [len(texts) for texts in rest])
    beta = fit_logistic(inputs, targets, weights * len(targets) / weights.sum())
    return ToxicityModel(*dictionaries, tuple(beta))


def score(
    documents: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text", with_text: bool = False
) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is more toxic) of every row, from its whole text.

    Null and empty texts get the score of a text without windows; without a
    model every score is 0. Repeated rows are scored each. ``with_text`` adds
    the text itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        if model is None:
            return lambda texts: [pa.array(np.zeros(len(texts)))]
        compressors = Compressor(model.toxic), Compressor(model.ordinary)
        weights = np.array(model.weights)

        def function(texts: pa.Array) -> list[pa.Array]:
            inputs = np.array([savings(text or "", *compressors) for text in texts.to_pylist()])
            return [pa.array(sigmoid(inputs @ weights[:-1] + weights[-1]))]

        return function

    return map_texts(documents, key, text, [StructField("score", DoubleType())], start, with_text)
