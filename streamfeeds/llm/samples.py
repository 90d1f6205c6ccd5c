"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 17
#: Longer texts are in no sample.
LONGEST_CHARS = 50_000


def balanced(frame: DataFrame, label: str, per_class: int, seed: int = SEED) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, or all if there are fewer.

    Rows without a label are left out. The number of distinct labels is taken
    to be small: one count for each goes to the driver.
    """
    known = frame.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    return known.sampleBy(label, {k: min(1.0, per_class / n) for k, n in counts.items()}, seed)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``text`` and ``label`` of a balanced sample of the labelled documents.

    Only the sampled labels, about ``per_class`` for each value, are broadcast
    to the documents. Texts over ``LONGEST_CHARS`` are left out, so that the
    sample's size is bounded; a null text counts as empty.
    """
    picked = balanced(labels.select(key, label).where(F.col(key).isNotNull()), label, per_class)
    sample = F.broadcast(picked.dropDuplicates([key]))
    texts = documents.select(key, F.coalesce(text, F.lit("")).alias(text)).where(F.length(text) <= LONGEST_CHARS)
    return texts.join(sample, key).select(text, label)


def held_out(key: str, parts: int, part: int):
    """Whether a row belongs to the fold of keys that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))
