"""Pack documents into training sequences of a fixed number of tokens.

Each task packs its own documents, a few hundred sequences' worth at a time, so
no text is shuffled. Documents longer than a sequence fill whole sequences
first. What is left of them, and all shorter documents, are divided over as many
windows as their tokens need by Karmarkar-Karp multiway differencing: it keeps
partial partitions, merges the two that are most uneven with the full windows of
one against the empty windows of the other, and ends with windows that are
nearly equal. If one of them is over capacity all the same, there is a window
more. Very short documents are bundled before, and a few bundles are held back
and cut to fill up the windows exactly.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

SEQUENCE_TOKENS = 2_048
#: Sequences that are packed together.
SEQUENCES = 128
#: One bundle in so many is held back to fill gaps.
SPARE = 32
#: Neighbouring documents are bundled up to this share of a sequence.
BUNDLE = 16
#: Words whose ids a task remembers, and the length of text it splits at a time.
KNOWN_WORDS, SLICE_CHARS = 500_000, 1_000_000
_LETTERS, _COMMON = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+"), re.compile("[!-~À-ÖØ-öø-ÿ]*")


def load_tokenizer(path: str | None = None) -> str:
    """The tokenizer in ``path``, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """The ids of words, as bytes.

    For tokenizers that lower-case a text and split it at white space and by a
    pattern before they look for tokens. Words of common Latin letters and
    ASCII signs are split here, and only parts not seen before go to the
    tokenizer's model. The tokenizer itself takes all other words.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.split = regex.compile(json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # The model knows bytes by the letters that stand for them.
        bytes_of = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): bytes_of(c)[0][0] for c in "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"}
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if _LETTERS.fullmatch(word):
            lower = word.lower()
            ids = self.parts.get(lower) or self.part(lower)
        elif _COMMON.fullmatch(word) and "<|" not in word:
            ids = b"".join([self.parts.get(part) or self.part(part) for part in self.split.findall(word.lower())])
        else:
            ids = _ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def part(self, part: str) -> bytes:
        tokens = self.model.tokenize(part if part.isascii() else part.translate(self.letters))
        ids = _ids([token.id for token in tokens])
        if len(self.parts) >= KNOWN_WORDS:
            self.parts.clear()
        if len(part) < 100:
            self.parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, little-endian and four bytes each."""
        ids, at = [], 0
        while at < len(text):
            end = text.find(" ", at + SLICE_CHARS)
            end = len(text) if end < 0 else end
            words = text[at:end].replace("\n", " ").split(" ")
            ids.append(b"".join(map(self.__getitem__, words)))
            at = end
        return b"".join(ids)


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """The words known from earlier tasks of this Python process."""
    return WordIds(tokenizer)


def difference(sizes: list[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Divide pieces over windows with nearly equal sums: the window of each piece, and the sums."""
    into = np.arange(len(sizes))  # the piece whose window a piece joined
    none = np.full(windows, -1)
    partitions = []
    for i, size in enumerate(sizes):
        sums, pieces = np.zeros(windows, np.int64), none.copy()
        sums[0], pieces[0] = size, i
        partitions.append((-size, i, sums, pieces))
    heapq.heapify(partitions)
    for number in itertools.count(len(sizes)):
        _, _, sums, pieces = heapq.heappop(partitions)
        if not partitions:
            break
        _, _, others, more = heapq.heappop(partitions)
        sums, more = sums + others[::-1], more[::-1]
        both = (pieces >= 0) & (more >= 0)
        into[more[both]] = pieces[both]
        order = np.argsort(-sums, kind="stable")
        sums, pieces = sums[order], np.where(pieces >= 0, pieces, more)[order]
        heapq.heappush(partitions, (int(sums[-1] - sums[0]), number, sums, pieces))
    while not np.array_equal(into, into[into]):
        into = into[into]
    window_of = np.zeros(len(sizes), np.int64)
    window_of[pieces[pieces >= 0]] = np.flatnonzero(pieces >= 0)
    return window_of[into], sums


def _bundles(rest: Iterator[tuple[int, int, int]], most: int) -> Iterator[list[tuple[int, int, int]]]:
    """Pieces in lists of at most ``most`` tokens, or of one piece."""
    bundle, held = [], 0
    for piece in rest:
        if bundle and held + piece[2] > most:
            yield bundle
            bundle, held = [], 0
        bundle.append(piece)
        held += piece[2]
    if bundle:
        yield bundle


def pack_sizes(sizes: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces (document, start, size, sequence, offset) of documents of these sizes, and the number of sequences."""
    pieces, count = [], 0
    for i, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((i, start, capacity, count, 0))
            count += 1
    rest = ((i, size - size % capacity, size % capacity) for i, size in enumerate(sizes) if size % capacity)
    bundles = list(_bundles(rest, capacity // BUNDLE))
    spare = [piece for bundle in bundles[::SPARE] for piece in bundle]
    bundles = [bundle for at, bundle in enumerate(bundles) if at % SPARE]
    weights = [sum(size for _, _, size in bundle) for bundle in bundles]
    windows = -(-(sum(weights) + sum(size for _, _, size in spare)) // capacity)
    if bundles:
        window_of, sums = difference(weights, windows)
        while sums.max() > capacity:
            windows += 1
            window_of, sums = difference(weights, windows)
    filled = [0] * windows

    def put(i: int, start: int, size: int, window: int) -> None:
        pieces.append((i, start, size, count + window, filled[window]))
        filled[window] += size

    for at, bundle in enumerate(bundles):
        for piece in bundle:
            put(*piece, int(window_of[at]))
    window = 0
    for i, start, size in spare:
        while size:
            if filled[window] == capacity:
                window += 1
                continue
            part = min(size, capacity - filled[window])
            put(i, start, part, window)
            start, size = start + part, size - part
    # The last windows stay empty if one more than needed was opened.
    return pieces, count + windows


def pack(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ids, with the id ``end`` after them, in sequences of at most ``capacity``.

    Returns one row for each piece of a document: ``key``, ``start`` (how many
    of the document's ids come before it), ``ids`` (little-endian, four bytes
    each), ``doc_tokens`` (the document's ids in all), ``sequence_id`` and
    ``offset`` in that sequence. Pieces of a sequence follow each other without
    gaps. Every row is a document of its own, whatever its key; a null or empty
    text has only the id ``end``. Only the last sequence of each few hundred
    may be short, and its end is for the reader to pad.
    """
    picked = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("key", picked.schema["key"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    last = _ids([end])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        first = TaskContext.get().partitionId() << 33  # no two tasks share a sequence
        keys, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first, held
            pieces, count = pack_sizes([len(x) // 4 for x in ids], capacity)
            rows = [
                (keys[i], start, ids[i][4 * start : 4 * (start + size)], len(ids[i]) // 4, first + sequence, offset)
                for i, start, size, sequence, offset in pieces
            ]
            first += count
            keys.clear()
            ids.clear()
            held = 0
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for name, value in zip(*batch.columns, strict=True):
                keys.append(name.as_py())
                ids.append(words.encode(value.as_py() or "") + last)
                held += len(ids[-1]) // 4
                if held >= SEQUENCES * capacity:
                    yield packed()
        if ids:
            yield packed()

    return picked.mapInArrow(run, schema).withColumnRenamed("key", key)
