"""Encode texts as SentencePiece ids, and decode ids to texts.

An Aho-Corasick automaton over the vocabulary's pieces reports every piece that
ends at each character, longest first, by following its output links. One pass
over a text therefore finds the segmentation with the largest sum of piece
scores: each reported piece relaxes the best score of the position it ends at.

White space is written as U+2581, with one more in front of the text, and
characters that no piece covers become byte pieces, so decoding gives back
every text exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType, StringType

from streamfeeds.llm.tasks import map_texts

SPACE = "▁"
#: Added to the lowest piece score for a character that no piece covers.
UNKNOWN_PENALTY = -10.0
#: Segmented words a task remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
REMEMBERED_LENGTH = 64
#: Ids are decoded about so many at a time.
IDS_AT_ONCE = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores; ``byte_ids[b]`` is the piece of byte b.

    ``texts`` holds, by id, the bytes that a piece stands for.
    """

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    texts: tuple[bytes, ...]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces.

    By default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    Only the caller reads the file; tasks get the vocabulary itself.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, texts = [], [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            pieces.append((piece, i, model.get_score(i)))
            texts.append(piece.replace(SPACE, " ").encode())
    if not all(byte_ids):
        raise ValueError(f"{path} has no byte pieces, so it can't encode every text")
    return Vocabulary(tuple(pieces), tuple(byte_ids), tuple(texts))


class Encoder(dict):
    """Maps a word to its ids, as the bytes of 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.byte_ids = vocabulary.byte_ids
        self.known = {c for piece, *_ in vocabulary.pieces for c in piece}
        # A character that only longer pieces hold can also be spelt in bytes.
        unknown = min(score for *_, score in vocabulary.pieces) + UNKNOWN_PENALTY
        alone = self.known - {piece for piece, *_ in vocabulary.pieces}
        self.automaton = ahocorasick.Automaton()
        for piece, i, score in [*vocabulary.pieces, *((c, -1, unknown) for c in alone)]:
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        # No piece reaches over the start of white space or a character that
        # is in no piece, so the words between can be segmented one by one.
        if any(SPACE in piece.lstrip(SPACE) for piece, *_ in vocabulary.pieces):
            raise ValueError("pieces with white space after other characters aren't supported")
        letters = re.escape("".join(sorted(self.known - {SPACE})))
        self.words = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|[^{letters}{SPACE}]")

    def __missing__(self, word: str) -> bytes:
        ids = self.segment(word) if word[0] in self.known else [self.byte_ids[b] for b in word.encode()]
        packed = array("i", ids).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def segment(self, word: str) -> list[int]:
        """The ids of the best segmentation; of equal ones, that with the longest last piece."""
        at = len(word)
        best = [0.0] + [-inf] * at
        came = [0] * (at + 1)  # where the best last piece starts
        last = [0] * (at + 1)  # and its id
        for end, (length, score, i) in self.automaton.iter(word):
            end += 1
            start = end - length
            score += best[start]
            if score > best[end]:
                best[end] = score
                came[end] = start
                last[end] = i
        ids = []
        while at:
            start = came[at]
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(word[start:at].encode()))
            at = start
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.__getitem__, words))


def encode(frame: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``piece_ids`` of every row.

    An empty text has no ids; a null text has null ids. Repeated rows are
    encoded each. Columns other than ``key`` and ``text`` are left out.
    """

    def start():
        encoder = Encoder(shared.value)  # what it remembers goes with the task

        def function(texts: pa.Array) -> list[pa.Array]:
            found = [encoder.encode(x) for x in texts.to_pylist() if x is not None]
            sizes = np.zeros(len(texts), np.int64)
            sizes[np.asarray(texts.is_valid())] = [len(x) // 4 for x in found]
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            return [_lists(sizes, ids, texts)]

        return function

    shared = frame.sparkSession.sparkContext.broadcast(vocabulary)  # one fixed file, about a megabyte
    return map_texts(frame, key, text, [StructField("piece_ids", ArrayType(IntegerType(), False))], start)


def _lists(sizes: np.ndarray, values: pa.Array, like: pa.Array) -> pa.Array:
    """Lists of the given sizes, null where ``like`` is null."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, values, mask=like.is_null())


def decode(frame: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", ids: str = "piece_ids") -> DataFrame:
    """``key``, ``ids`` and the ``text`` that they spell; null for null ids.

    Control pieces spell nothing. Bytes that aren't valid UTF-8, which only
    ids from elsewhere can spell, become U+FFFD.
    """
    picked = frame.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    schema = StructType([*picked.schema, StructField("text", StringType())])
    shared = frame.sparkSession.sparkContext.broadcast(vocabulary.texts)

    def run(batches):
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths().fill_null(0), np.int64)
            part = np.cumsum(sizes) // IDS_AT_ONCE
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(part)) + 1):
                some = batch.slice(rows[0] if len(rows) else 0, len(rows))
                yield pa.RecordBatch.from_arrays([*some.columns, _spell(some.column(1), pieces)], schema.names)

    return picked.mapInArrow(run, schema).withColumnsRenamed({"key": key, "ids": ids})


def _spell(lists: pa.Array, pieces: pa.Array) -> pa.Array:
    """The text of each list of ids, from all their pieces end to end."""
    spelt = pieces.take(lists.flatten())
    if not len(spelt):
        return pa.array(["" if valid else None for valid in lists.is_valid().to_pylist()], pa.string())
    ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0), np.int64))])
    places = np.frombuffer(spelt.buffers()[1], np.int32)[: len(spelt) + 1][ends]
    data = spelt.buffers()[2].to_pybytes()
    texts = [
        data[a:b].decode("utf-8", "replace").removeprefix(" ") if valid else None
        for a, b, valid in zip(places[:-1], places[1:], lists.is_valid().to_pylist(), strict=True)
    ]
    return pa.array(texts, pa.string())


def round_trip(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``piece_ids``, their number ``n_pieces``, and whether they decode to the ``exact`` text."""
    # A digest goes along instead of the text, to compare with the decoded text.
    kept = F.struct(F.col(key).alias("key"), F.sha1(text).alias("digest"))
    rows = documents.select(kept.alias("row"), F.col(text).alias("text"))
    decoded = decode(encode(rows, vocabulary, key="row"), vocabulary, key="row")
    return decoded.select(
        F.col("row.key").alias(key),
        "piece_ids",
        F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
        F.sha1("text").eqNullSafe(F.col("row.digest")).alias("exact"),
    )
