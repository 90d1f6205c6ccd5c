"""Find the vectors with the largest inner products through one-bit codes.

Every vector is turned by one random rotation and keeps a single bit, the sign,
of each coordinate. The bits, the vector's length and how well the signs align
with the vector give an estimate of its inner product with any query, and a
bound on the estimate's error. Only vectors whose bound reaches the best found
so far are compared exactly.

Queries and vectors are cut into blocks of fixed size, and each block of
queries meets each block of vectors in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 17
QUERY_BLOCK = 4_096
VECTOR_BLOCK = 16_384
QUERIES_AT_ONCE = 128
#: How many standard deviations of the estimate's error its bound allows for.
ERROR_WIDTH = 3.0


def usable(vector: str) -> Column:
    """Whether a vector has only finite numbers, and one that isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same each time."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and each direction's inner product with its own signs."""
    turned = vectors @ rotation(vectors.shape[1])
    lengths = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(1) / lengths / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, aligned


def index(frame: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``vector``, ``size``, ``bits``, ``length`` and ``aligned`` of all usable vectors.

    Rows without an id, and vectors that are null, zero or not finite
    throughout, are left out. A row that is repeated exactly counts once.
    """
    rows = frame.where(F.col(key).isNotNull() & usable(vector))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).distinct()

    def run(batches):
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].str.len()):
                bits, lengths, aligned = encode(np.stack(some["vector"]))
                yield some.assign(size=size, bits=[row.tobytes() for row in bits], length=lengths, aligned=aligned)

    return rows.mapInPandas(run, "id long, vector array<double>, size int, bits binary, length double, aligned double")


def search(indexed: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest of all other vectors for each indexed vector that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; equal scores go by id. Vectors of one id count as one,
    by their best score, and only vectors of equal size are compared.
    ``indexed`` is read three times, so it should be a stored table.
    """
    queries = indexed.where(is_query)
    down = max(1, -(-queries.count() // QUERY_BLOCK))
    across = max(1, -(-indexed.count() // VECTOR_BLOCK))
    block = lambda n: F.floor(F.rand(SEED) * n).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("id", "vector", "size", block(down).alias("row")).withColumn("column", spread(across))
    others = indexed.withColumn("column", block(across)).withColumn("row", spread(down))

    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            ids, vectors = others["id"].to_numpy(), np.stack(others["vector"])
            codes = Codes(others["bits"], others["length"].to_numpy(), others["aligned"].to_numpy(), vectors.shape[1])
            for start in range(0, len(asked), QUERIES_AT_ONCE):
                some = asked.iloc[start : start + QUERIES_AT_ONCE]
                found += nearest(some["id"].to_numpy(), np.stack(some["vector"]), ids, vectors, codes, count)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ("row", "column", "size")
    pairs = asked.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


class Codes:
    """One-bit codes of a block of vectors."""

    def __init__(self, bits: pd.Series, lengths: np.ndarray, aligned: np.ndarray, size: int):
        packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)
        self.signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        self.scale = lengths / aligned / np.sqrt(size)
        spread = np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned / np.sqrt(max(size - 1, 1))
        self.error = ERROR_WIDTH * lengths * spread

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products, and bounds on their errors."""
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        # Directions fit in short floats, however long the queries are.
        turned = (queries / lengths @ rotation(queries.shape[1])).astype(np.float32)
        return turned @ self.signs.T * self.scale * lengths, lengths * self.error


def nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: Codes, count: int
) -> list[tuple[int, int, float]]:
    """The best ``count`` pairs of each query within one block."""
    guesses, errors = codes.estimate(queries)
    guesses[query_ids[:, None] == ids] = -np.inf
    found = []
    for query_id, query, guess, error in zip(query_ids, queries, guesses, errors, strict=True):
        exact = lambda at, query=query: (vectors[at] * query).sum(1)
        at = np.flatnonzero(guess > -np.inf)
        if len(at) > count:
            # The likeliest vectors set the mark that the others' bounds have to reach.
            likely = np.argpartition(guess, len(guess) - count)[-count:]
            at = np.flatnonzero(guess + error >= exact(likely).min())
        scores = exact(at)
        order = np.lexsort((ids[at], -scores))[:count]
        found += [(query_id, ids[at[i]], scores[i]) for i in order]
    return found
