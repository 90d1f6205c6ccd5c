"""Run a numpy or Arrow function over the texts of a DataFrame, task by task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts are handed to a function in slices of about this many bytes, so its
#: temporary arrays stay small whatever the Arrow batch size. One longer text
#: is a slice of its own.
SLICE_BYTES = 1_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them.

    A null text has no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    flat = texts.cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    if not len(flat) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``size`` bytes, or one longer text."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def give_back_memory() -> None:
    """Return freed memory to the system, as Python workers live on while later stages need it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    frame: DataFrame,
    key: str,
    text: str,
    fields: Sequence[StructField],
    start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    with_text: bool = False,
) -> DataFrame:
    """``key`` of every row with the columns that a function makes of ``text``.

    ``start`` runs once per task and returns that function, which gets a slice
    of the texts and returns one array per field. ``key`` may have any type,
    such as a struct of several columns; other columns of ``frame`` are left
    out. ``with_text`` puts ``text`` after the key, so that it needn't be in it.
    """
    picked = frame.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kept = picked.schema.fields[: 2 if with_text else 1]
    schema = StructType([*kept, *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *function(part.column(1))], names)
        function = batch = part = None
        give_back_memory()

    return picked.mapInArrow(run, schema).withColumnsRenamed({"key": key, **({"text": text} if with_text else {})})
