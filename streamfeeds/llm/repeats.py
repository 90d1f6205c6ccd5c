"""Remove passages that an earlier document already has.

A byte goes if it lies in a string of ``STRING`` bytes that also starts in a
document with a smaller id. To find such strings without sorting every suffix
of the corpus, each string is filed under its leading token: of the 16-byte
tokens inside it, the one whose hash is smallest. Equal strings have the same
leading token, and neighbouring strings mostly share theirs, so they travel as
one passage of text.

1. Tokens that lead strings in one document only can't repeat; the rest are
   told to the documents that have them.
2. Passages under the remaining tokens go to buckets, cut at sampled splitters
   of the tokens' order. A splitter never parts strings of one token, so no
   equal strings lie across a boundary.
   Of equal passages in one group of documents only those with the smallest
   id go there; the others have to be dropped anyway.
3. A bucket sorts the suffixes of its passages by multikey quicksort, eight
   bytes at a time, and gives every string the smallest id that has it.
4. Each document gets back the strings that it has to drop.

Documents travel in groups of a few megabytes, and so does all that belongs to
a group; arrays are packed with zstandard.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeeds.llm.shingles import mix
from streamfeeds.llm.storage import stored
from streamfeeds.llm.tasks import SLICE_BYTES, give_back_memory, slices, text_bytes

STRING = 50
TOKEN = 16
#: Longer stretches of strings under one token are cut.
LONGEST_PASSAGE = 64
GROUP_BYTES = 4_000_000
SAMPLED_TOKENS = 200_000

_RANDOM = np.random.default_rng(50).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def pack(values: np.ndarray) -> bytes:
    """An array as bytes; equal bytes of neighbouring numbers are stored side by side."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(columns.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading token, start, and number of strings of each passage of the texts in ``data``.

    The strings of a passage start at its first bytes, one after another. Texts
    are looked at a megabyte or so at a time, since every byte needs many more.
    """
    cuts = np.searchsorted(offsets, np.arange(0, len(data), SLICE_BYTES), "right") - 1
    found = []
    for a, b in itertools.pairwise([*np.unique(cuts).tolist(), len(offsets) - 1]):
        tokens, starts, counts = _text_passages(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        found.append((tokens, starts + offsets[a], counts))
    if not found:
        return _text_passages(data, offsets)
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def _text_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < STRING:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, base, size = _RANDOM[data], _BASE, 1
    while size < TOKEN:  # hashes of twice the length, from two neighbours
        hashes = hashes[:-size] * np.uint64(base) + hashes[size:]
        base, size = base * base % 2**64, size * 2
    lead, size, width = mix(hashes), 1, STRING - TOKEN + 1
    while size < width:  # the smallest hash of a window twice as wide
        step = min(size, width - size)
        lead, size = np.minimum(lead[:-step], lead[step:]), size + step
    # No string starts in the last bytes of a text.
    ends = np.zeros(len(data) + 1, np.int8)
    np.add.at(ends, np.maximum(offsets[1:] - STRING + 1, offsets[:-1]), 1)
    np.add.at(ends, offsets[1:], -1)
    at = np.flatnonzero(np.cumsum(ends[: len(lead)], dtype=np.int32) == 0)
    if not len(at):
        return lead[:0], at, at
    new = np.append(True, (np.diff(at) > 1) | (lead[at[1:]] != lead[at[:-1]]))
    first = np.flatnonzero(new)
    place = np.arange(len(at)) - first[np.cumsum(new) - 1]
    first = np.flatnonzero(place % LONGEST_PASSAGE == 0)
    return lead[at[first]], at[first], np.diff(np.append(first, len(at)))


def group_strings(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at ``starts``; return their order, and where in it a new string begins.

    Multikey quicksort with eight bytes as one character: strings are sorted
    by a character, and only those that are still equal by the next.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    open_ = np.arange(len(starts))  # places in the order whose strings aren't told apart yet
    for depth in [*range(0, STRING - 8, 8), STRING - 8]:
        if not len(open_):
            break
        character = np.zeros(len(open_), np.uint64)
        from_ = starts[order[open_]] + depth
        for i in range(8):
            character = character << np.uint64(8) | padded[from_ + i]
        part = np.cumsum(new[open_])
        by = np.lexsort((character, part)) if part[-1] != part[0] else np.argsort(character, kind="stable")
        order[open_] = order[open_][by]
        character, part = character[by], part[by]
        new[open_[1:]] |= (character[1:] != character[:-1]) | (part[1:] != part[:-1])
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone[open_]]
    return order, new


def _dealt(documents: DataFrame, groups: int) -> DataFrame:
    """The documents in packed parts, each with its ``group``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), GROUP_BYTES):
                ids, texts, notes = (column.slice(a, b - a) for column in batch.columns)
                ids = ids.to_numpy()
                of = (mix(ids.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(of, kind="stable")
                cuts = np.flatnonzero(np.diff(of[order])) + 1
                rows = []
                for some in np.split(order, cuts) if len(order) else []:
                    data, offsets = text_bytes(texts.take(pa.array(some)))
                    text = zstandard.ZstdCompressor(level=3).compress(data.tobytes())
                    told = json.dumps(notes.take(pa.array(some)).to_pylist()).encode()
                    rows.append((of[some[0]], pack(ids[some]), pack(np.diff(offsets)), text, zstandard.compress(told)))
                columns = [pa.array(x) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "ids", "sizes", "text", "notes"])

    return documents.mapInArrow(run, "group long, ids binary, sizes binary, text binary, notes binary")


def _joined(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str | None]]:
    """Ids, bytes, offsets and notes of a group's documents, always in the same order."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = []
    for ids, sizes, text, notes in zip(*(parts[x] for x in ("ids", "sizes", "text", "notes")), strict=True):
        text, at = decompress(text), 0
        told = json.loads(decompress(notes))
        for i, size, note in zip(unpack(ids, np.int64).tolist(), unpack(sizes, np.int64).tolist(), told, strict=True):
            rows.append((i, text[at : at + size], note))
            at += size
    rows.sort(key=lambda row: row[:2])
    data = np.frombuffer(b"".join(row[1] for row in rows), np.uint8)
    offsets = np.cumsum([0, *(len(row[1]) for row in rows)])
    return np.array([row[0] for row in rows], np.int64), data, offsets, [row[2] for row in rows]


def _split(tokens: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets, each with the places of its tokens."""
    bucket = np.searchsorted(cuts, tokens, "right")
    order = np.argsort(bucket, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(some):
            yield int(bucket[some[0]]), some


def _repeated_tokens(documents: DataFrame, groups: int, cuts: np.ndarray) -> DataFrame:
    """For each ``group`` of documents, packed ``tokens`` that more than one document has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in slices(batch.column(1), GROUP_BYTES):
                ids = batch.column(0).slice(a, b - a).to_numpy()
                data, offsets = text_bytes(batch.column(1).slice(a, b - a))
                tokens, starts, _ = passages(data, offsets)
                owner = np.searchsorted(offsets, starts, "right") - 1
                order = np.lexsort((owner, tokens))
                tokens, owner = tokens[order], owner[order]
                once = np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))[: len(tokens)]
                tokens, owner = tokens[once], owner[once]
                of = (mix(ids.astype(np.uint64)) % np.uint64(groups)).astype(np.int32)[owner]
                rows = []
                for bucket, some in _split(tokens, cuts):
                    some = some[np.lexsort((tokens[some], of[some]))]
                    rows.append((bucket, pack(np.diff(tokens[some], prepend=np.uint64(0))), pack(of[some])))
                names = ["bucket", "tokens", "groups"]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), _FOUND, preserve_index=False)

    def repeated(parts: pd.DataFrame) -> pd.DataFrame:
        tokens = np.concatenate([np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in parts["tokens"]])
        of = np.concatenate([unpack(x, np.int32) for x in parts["groups"]])
        order = np.argsort(tokens, kind="stable")
        tokens, of = tokens[order], of[order]
        same = tokens[1:] == tokens[:-1]
        again = np.append(False, same) | np.append(same, False)
        tokens, of = tokens[again], of[again]
        order = np.lexsort((tokens, of))
        cut = np.flatnonzero(np.diff(of[order])) + 1
        rows = [(of[x[0]], pack(np.diff(tokens[x], prepend=np.uint64(0)))) for x in np.split(order, cut) if len(x)]
        return pd.DataFrame(rows, columns=["group", "tokens"])

    found = documents.mapInArrow(find, "bucket long, tokens binary, groups binary")
    return found.groupBy("bucket").applyInPandas(repeated, "group long, tokens binary")


_FOUND = pa.schema([("bucket", pa.int64()), ("tokens", pa.binary()), ("groups", pa.binary())])
_PASSAGES = "bucket long, group long, ids binary, starts binary, counts binary, text binary"


def _passages(key: tuple, parts: pd.DataFrame, repeated: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
    """The passages of a group whose tokens are repeated, packed for each bucket."""
    rows = []
    if len(parts) and len(repeated):
        known = np.unique(np.concatenate([np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in repeated["tokens"]]))
        ids, data, offsets, _ = _joined(parts)
        tokens, starts, counts = passages(data, offsets)
        here = known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens
        tokens, starts, counts = tokens[here], starts[here], counts[here]
        owner = np.searchsorted(offsets, starts, "right") - 1
        # The group itself settles passages that a smaller id in it has, too.
        same = _spelt(data, starts, counts + STRING - 1)
        settled = _lowest(same, ids[owner])[same] < ids[owner]
        if settled.any():
            begins = pack(starts[settled])
            rows.append((-1 - key[0], key[0], b"", begins, pack(counts[settled].astype(np.uint8)), b""))
            tokens, starts, counts, owner = (x[~settled] for x in (tokens, starts, counts, owner))
        for bucket, some in _split(tokens, cuts):
            text = data[_ranges(starts[some], counts[some] + STRING - 1)]
            packed = zstandard.ZstdCompressor(level=3).compress(text.tobytes())
            rows.append((bucket, key[0], pack(ids[owner[some]]), pack(starts[some]), pack(counts[some].astype(np.uint8)), packed))
    return pd.DataFrame(rows, columns=["bucket", "group", "ids", "starts", "counts", "text"])


def _spelt(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers that are equal for equal passages, counted from 0."""
    text, first = data.tobytes(), {}
    each = zip(starts.tolist(), sizes.tolist(), strict=True)
    return np.fromiter((first.setdefault(text[a : a + n], len(first)) for a, n in each), np.int64, len(starts))


def _lowest(same: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id of each different passage."""
    lowest = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, same, ids)
    return lowest


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def covered(ids: np.ndarray, counts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each string of each passage, whether a document with a smaller id has it, too."""
    sizes = counts + STRING - 1
    starts = np.cumsum(sizes) - sizes
    # Passages that are equal throughout are sorted once, under their smallest id.
    same = _spelt(data, starts, sizes)
    lowest = _lowest(same, ids)
    one = np.unique(same, return_index=True)[1]
    strings = _ranges(starts[one], counts[one])
    order, new = group_strings(data, strings)
    begins = np.flatnonzero(new)
    least = np.minimum.reduceat(np.repeat(lowest, counts[one])[order], begins)
    smallest = np.empty(len(strings), np.int64)
    smallest[order] = np.repeat(least, np.diff(np.append(begins, len(order))))
    before = np.cumsum(counts[one]) - counts[one]
    return smallest[_ranges(before[same], counts)] < np.repeat(ids, counts)


def _drops(parts: pd.DataFrame) -> pd.DataFrame:
    """For each group, where strings start that have to go, as stretches of starts."""
    if parts["bucket"][0] < 0:  # settled by the group itself
        counts = [unpack(x, np.uint8).astype(np.int64) - 1 for x in parts["counts"]]
        return pd.DataFrame({"group": parts["group"], "starts": parts["starts"], "more": list(map(pack, counts))})
    ids = [unpack(x, np.int64) for x in parts["ids"]]
    counts = [unpack(x, np.uint8).astype(np.int64) for x in parts["counts"]]
    text = b"".join(zstandard.ZstdDecompressor().decompress(x) for x in parts["text"])
    gone = covered(np.concatenate(ids), np.concatenate(counts), np.frombuffer(text, np.uint8))
    rows, at = [], 0
    for group, starts, count in zip(parts["group"], parts["starts"], counts, strict=True):
        mine = _ranges(unpack(starts, np.int64), count)[gone[at : at + count.sum()]]
        at += count.sum()
        if len(mine):
            mine.sort()
            first = np.append(True, np.diff(mine) > 1)
            last = np.append(first[1:], True)
            rows.append((group, pack(mine[first]), pack(mine[last] - mine[first])))
    return pd.DataFrame(rows, columns=["group", "starts", "more"])


_KEPT = "id long, text string, note string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _without(parts: pd.DataFrame, drops: pd.DataFrame, with_text: bool) -> pd.DataFrame:
    """The documents of a group without the dropped strings."""
    if not len(parts):
        return pd.DataFrame(columns=["id", "text", "note", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    ids, data, offsets, notes = _joined(parts)
    change = np.zeros(len(data) + 1, np.int32)
    for starts, more in zip(drops["starts"], drops["more"], strict=True):
        start = unpack(starts, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + unpack(more, np.int64) + STRING, -1)
    gone = np.append(np.cumsum(change[:-1]) > 0, False)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[offsets[:-1]] = gone[offsets[:-1]]
    count = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
    rows = []
    each = zip(ids, notes, offsets[:-1], offsets[1:], count(gone), count(begins), strict=True)
    for i, note, a, b, removed, spans in each:
        kept = data[a:b][~gone[a:b]].tobytes()
        read = kept.decode("utf-8", "ignore") if with_text else None
        rows.append((i, read, note, b - a, removed, spans, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["id", "text", "note", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", note: str | None = None, with_text: bool = True
) -> DataFrame:
    """Every row without the passages that documents with smaller ids have.

    Returns ``key``, ``text`` (what remains, less any character that was cut
    in two; null unless ``with_text``), ``note``, n_bytes, n_removed, n_spans
    and kept_sha256 of the remaining bytes. ``note`` is a string column that
    stays with its row. A null text counts as empty. Rows with a null key keep
    all their text and take none from others; rows of one key take none from
    each other.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        (F.col(note) if note else F.lit(None)).cast("string").alias("note"),
    )
    known, unknown = rows.where("id IS NOT NULL"), rows.where("id IS NULL")
    groups = max(1, -(-(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES))
    cuts = _splitters(known, groups)
    repeated = stored(_repeated_tokens(known, groups, cuts), "repeated-tokens")
    dealt = _dealt(known, groups)

    def choose(group: tuple, parts: pd.DataFrame, tokens: pd.DataFrame) -> pd.DataFrame:
        found = _passages(group, parts, tokens, cuts)
        give_back_memory()
        return found

    def finish(parts: pd.DataFrame, drops: pd.DataFrame) -> pd.DataFrame:
        found = _without(parts, drops, with_text)
        give_back_memory()
        return found

    chosen = dealt.groupBy("group").cogroup(repeated.groupBy("group")).applyInPandas(choose, _PASSAGES)
    drops = stored(chosen.groupBy("bucket").applyInPandas(_drops, "group long, starts binary, more binary"), "drops")
    kept = dealt.groupBy("group").cogroup(drops.groupBy("group")).applyInPandas(finish, _KEPT)
    none = F.lit(0).cast("long")
    whole = unknown.select(
        "id",
        F.when(F.lit(with_text), F.col("text")).alias("text"),
        "note",
        F.octet_length("text").cast("long").alias("n_bytes"),
        none.alias("n_removed"),
        none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
    return kept.union(whole).withColumnsRenamed({"id": key, "text": text, "note": note or "note"})


def _splitters(documents: DataFrame, buckets: int) -> np.ndarray:
    """Tokens that cut a sample of all leading tokens into equal parts."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                tokens = passages(*text_bytes(batch.column(0).slice(a, b - a)))[0]
                yield pa.RecordBatch.from_arrays([pa.array(tokens.astype(np.int64))], ["token"])

    if buckets == 1:
        return np.zeros(0, np.uint64)
    share = min(1.0, SAMPLED_TOKENS * 20 / (buckets * GROUP_BYTES))
    found = documents.select("text").sample(share, seed=17).mapInArrow(sample, "token long").limit(SAMPLED_TOKENS)
    tokens = np.sort(np.array([row[0] for row in found.collect()], np.int64).view(np.uint64))
    return np.unique(tokens[len(tokens) * np.arange(1, buckets) // buckets]) if len(tokens) else tokens
