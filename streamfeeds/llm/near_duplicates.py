"""Find groups of texts that share most of their five-word shingles.

Every text gets a HyperMinHash sketch: its shingles' hashes are dealt to
``REGISTERS`` buckets, and of the smallest hash in each bucket only the number
of leading zeros and the next ``MANTISSA_BITS`` bits are kept. Texts that agree
in a whole band of registers may be near-duplicates. All texts with that band
are held against each other, and those whose sketches are at all alike are put
in one cluster.

Clusters are compared block by block. Within a pair of blocks, sketches say
which texts are worth comparing, with the agreements that short registers have
by chance taken off, and full shingle sets decide. A task returns only links
that connect what was apart, so even a large group yields few of them.

Texts with equal shingle sets are one from the start.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from streamfeeds.llm.components import connected
from streamfeeds.llm.shingles import shingle_sets
from streamfeeds.llm.storage import stored
from streamfeeds.llm.tasks import map_texts

REGISTERS = 128
MANTISSA_BITS = 10
REGISTERS_PER_BAND = 4
#: Texts are linked if 100 times the shared shingles reach so many times all.
PERCENT = 75
#: How far below the threshold an estimate may lie, in standard deviations.
ESTIMATE_WIDTH = 4.0
#: The same for outlines, and wider: they are only a first look.
OUTLINE_WIDTH = 6.0
BLOCK = 1_024

_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - 7)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted set of hashes; 0 stands for an empty bucket."""
    found = np.zeros(REGISTERS, np.uint16)
    at = np.searchsorted(shingles, _STARTS)
    filled = np.flatnonzero(at < len(shingles))
    smallest = shingles[at[filled]]
    mine = (smallest >> np.uint64(57)) == filled.astype(np.uint64)
    filled, rest = filled[mine], smallest[mine] << np.uint64(7)
    # Exponent and leading bits of a double are the zeros and the mantissa.
    fraction, exponent = np.frexp(np.maximum(rest, 1).astype(np.float64))
    mantissa = np.minimum((fraction * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1).astype(np.uint16)
    zeros = np.clip(64 - exponent, 0, 62).astype(np.uint16)
    found[filled] = (zeros + np.uint16(1) << np.uint16(MANTISSA_BITS)) | mantissa
    return found


def outline(registers: np.ndarray) -> np.ndarray:
    """Every register in one byte, to tell cheaply what isn't alike at all; 0 if empty."""
    return np.where(registers == 0, 0, registers % 255 + 1).astype(np.uint8)


def alike(ours: np.ndarray, theirs: np.ndarray, our_size: int, their_sizes: np.ndarray) -> np.ndarray:
    """Whether each pair of outlines leaves room for one cluster.

    The filled registers of two texts are a sample of all their shingles, drawn
    without putting any back. Of short texts it holds nearly every shingle, so
    it errs little, and short texts that share a few words stay apart.
    """
    either = np.maximum(((ours | theirs) != 0).sum(1), 1)
    equal = ((ours == theirs) & (ours != 0)).sum(1)
    share = PERCENT / 100
    # Two texts that are similar enough have no more shingles than this together.
    most = (our_size + their_sizes) / (1 + share)
    unseen = np.clip((most - either) / np.maximum(most - 1, 1), 0, 1)
    near = equal / either + OUTLINE_WIDTH * np.sqrt(share * (1 - share) / either * unseen) >= share
    return near & (100 * np.minimum(our_size, their_sizes) >= PERCENT * np.maximum(our_size, their_sizes))


def similarity(ours: np.ndarray, theirs: np.ndarray, our_sizes: np.ndarray, their_sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of every pair, plus its allowance for error."""
    equal = np.empty((len(ours), len(theirs)), np.float32)
    filled = np.empty_like(equal)
    for i, row in enumerate(ours):
        either = (theirs | row) != 0
        equal[i] = ((theirs == row) & either).sum(1)
        filled[i] = either.sum(1)
    large = np.maximum(our_sizes[:, None], their_sizes) / REGISTERS
    small = np.minimum(our_sizes[:, None], their_sizes) / REGISTERS
    # Smallest hashes of two buckets that differ look equal so often.
    chance = 0.1699 / 2**MANTISSA_BITS * 4 * large * small / np.maximum(large + small, 1e-9) ** 2
    filled = np.maximum(filled, 1)
    share = PERCENT / 100
    return equal / filled - chance + ESTIMATE_WIDTH * np.sqrt(share * (1 - share) / filled)


def _signatures(documents: DataFrame, key: str, text: str) -> DataFrame:
    def start():
        def function(texts: pa.Array) -> list[pa.Array]:
            sizes, digests, bands, outlines = [], [], [], []
            for shingles in shingle_sets(texts):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                registers = sketch(shingles)
                bands.append(registers.view(np.int64))
                outlines.append(outline(registers).tobytes())
            values = np.concatenate([np.zeros(0, np.int64), *bands])
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * (REGISTERS // REGISTERS_PER_BAND)
            return [
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                pa.array(outlines, pa.binary()),
            ]

        return function

    fields = [
        StructField("n_shingles", LongType()),
        StructField("digest", BinaryType()),
        StructField("bands", ArrayType(LongType(), False)),
        StructField("outline", BinaryType()),
    ]
    return map_texts(documents, key, text, fields, start)


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", with_md5: bool = False
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    component_id is the smallest key that links lead to, and the row that has
    it is kept. A text without words is linked with nothing. Rows with a null
    key are kept and linked with nothing, too. ``key`` is an integer; rows
    repeated with one key have one component, unless one of them equals a text
    with a smaller key. ``with_md5`` adds text_md5, which tells such rows apart.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    md5 = [F.md5("text").alias("text_md5")] if with_md5 else []
    signatures = _signatures(documents.select(F.struct("id", *md5).alias("row"), "text"), "row", "text")
    signed = stored(signatures.select("row.*", "n_shingles", "digest", "bands", "outline"), "signatures")
    known = signed.where("id IS NOT NULL AND digest IS NOT NULL")
    same = known.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    ones = known.join(same, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"])
    links = _links(documents, _clusters(ones))
    joined = connected(links)
    # What a digest's rows belong to, where that isn't just the row itself.
    belongs = (
        same.join(joined.select(F.col("node").alias("id"), "component"), "id", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("digest", F.coalesce("component", "id").alias("component"))
    )
    found = signed.join(belongs, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    kept = F.coalesce(F.col("id") == component, F.lit(True))
    columns = [F.col("id").alias(key), "n_shingles", component.alias("component_id"), kept.alias("kept")]
    return found.select(*columns, *(["text_md5"] if with_md5 else []))


def _clusters(ones: DataFrame) -> DataFrame:
    """``id`` and ``cluster`` of all texts that are alike to another with the same band."""
    # One key can have several texts, so a text goes by its digest.
    ones = ones.withColumn("text", F.xxhash64("digest"))
    rows = ones.select("text", F.posexplode("bands").alias("band", "value")).where("value <> 0")
    rows = rows.select("text", F.xxhash64("band", "value").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    sizes = sizes.select("band", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks"))
    placed = rows.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    # As with clusters, each block meets itself and every other block of its band once.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    about = ones.select("text", "id", "n_shingles", "outline")
    texts = placed.join(about, "text").select("id", "n_shingles", "outline", "band", "block", others)
    met = F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("met")
    dealt = texts.select(met, "block", "id", "n_shingles", "outline").repartition("met").sortWithinPartitions("met")
    return connected(dealt.mapInArrow(_alike_in_bands, "a long, b long")).toDF("id", "cluster")


def _alike_in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the texts of each ``met``, whose rows follow one another."""
    held = [np.zeros(0, kind) for kind in (np.int64, np.int32, np.int64, np.int64)] + [np.zeros((0, REGISTERS), np.uint8)]
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            outlines = np.frombuffer(b"".join(batch["outline"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            new = [*(batch[x].to_numpy() for x in ("met", "block", "id", "n_shingles")), outlines]
            held = [np.concatenate(both) for both in zip(held, new, strict=True)]
        met, blocks, ids, sizes, outlines = held
        ends = (np.flatnonzero(met[1:] != met[:-1]) + 1).tolist()
        if batch is None:
            ends.append(len(met))
        links, start = [], 0
        for end in ends:
            found = alike_links(outlines[start:end], sizes[start:end], blocks[start:end])
            links += [(start + i, start + j) for i, j in found]
            start = end
        one, two = ids[np.array(links, np.int64).reshape(-1, 2).T]
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], ["a", "b"])
        held = [column[start:] for column in held]  # the last ones may go on in the next batch


def alike_links(outlines: np.ndarray, sizes: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of alike outlines that connect all outlines which alike pairs connect.

    If there are two blocks, only pairs of both are compared.
    """
    group, links = np.arange(len(outlines)), []
    two_blocks = (blocks != blocks[:1]).any()
    for i in range(len(outlines) - 1):
        apart = group[i + 1 :] != group[i]
        if two_blocks:
            apart &= blocks[i + 1 :] != blocks[i]
        others = np.flatnonzero(apart) + i + 1
        others = others[alike(outlines[i], outlines[others], sizes[i], sizes[others])]
        if len(others):
            joined, first = np.unique(group[others], return_index=True)
            links += [(i, j) for j in others[first].tolist()]
            group[np.isin(group, joined)] = group[i]
    return links


def _links(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar texts of a cluster that connect them all."""
    clusters = stored(clusters, "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each block meets itself and every other block of its cluster once.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # The same join at every size: texts of all clusters are too many to broadcast.
    texts = documents.join(placed.hint("merge"), "id").select("id", "text", "cluster", "block", others)
    pair = (F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    met = texts.select("id", "text", "cluster", "block", *pair)
    return met.groupBy("cluster", "one", "two").applyInPandas(_compare, "a long, b long")


def _compare(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
    texts = texts.drop_duplicates(["id", "text"])
    sets = list(shingle_sets(pa.array(texts["text"], pa.string())))
    links = spanning_links(sets, texts["block"].to_numpy() if key[1] != key[2] else None)
    ids = texts["id"].to_numpy()
    return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"]).astype("int64")


def spanning_links(sets: Sequence[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    With ``side``, only pairs on different sides are compared.
    """
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    sketches = np.array([sketch(x) for x in sets]).reshape(count, REGISTERS)
    guesses = similarity(sketches, sketches, sizes, sizes)
    likely = np.triu(guesses >= PERCENT / 100, 1)
    # No pair can be similar if one set is much smaller.
    likely &= 100 * np.minimum(sizes[:, None], sizes) >= PERCENT * np.maximum(sizes[:, None], sizes)
    if side is not None:
        likely &= side[:, None] != side
    group = np.arange(count)
    links = []
    one, two = np.nonzero(likely)
    order = np.argsort(-guesses[one, two], kind="stable")
    for i, j in zip(one[order].tolist(), two[order].tolist(), strict=True):
        if group[i] != group[j]:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= PERCENT * (sizes[i] + sizes[j] - shared):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links
