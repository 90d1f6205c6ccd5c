"""Joining risk events to customer profiles by email.

The join is an inner equi-join with no time bound and no key clean-up: a
profile written days after an event still matches it, ``m`` events and ``n``
profile writes of one email give ``m * n`` rows, null keys never match and
emails compare case-sensitively. On streams it is Spark's symmetric hash join
and keeps both sides in state.

One key can carry a large share of all events (a monitoring account, for
instance). Hash partitioning on the key alone would send all of that key's
rows to one task, so known hot keys are salted: their events are spread over
buckets by a hash of what tells them apart, and their profile rows are copied into
every bucket. Each hot key gets about as many buckets as it holds fair shares
of the shuffle partitions (``hot_key_buckets``), so a bucket stays near one
partition's worth whatever the cluster size. Each event still meets each profile of its key
exactly once. Only hot keys' profiles are copied, so the rest of the join is
unchanged. A key with many profile writes is handled with the roles swapped. In
batch runs AQE's skew-join handling also splits any remaining oversized
partitions; streaming joins have no such run-time help, so there the hot keys
must be named.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column that holds the bucket of a row while it is joined.
BUCKET = "_salt_bucket"


def frequent_keys(df: DataFrame, col: str, min_share: float = 0.01, total: int | None = None) -> dict:
    """Keys of batch ``df`` that occur in at least ``min_share`` of ``total``
    rows, with their row counts.

    ``total`` defaults to the row count of ``df``; pass a count known more
    cheaply (such as the row count of the stored table, read from file
    metadata) to save a pass. As long as ``total`` is at least the number of
    rows of ``df``, at most ``1 / min_share`` keys can qualify, so the result
    is small by construction and safe to ship to every task. The per-key
    counts are combined map-side before the shuffle, so only one partial count
    per key and task moves.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    if total is None:
        total = df.count()
    if total == 0:
        return {}
    threshold = max(1, math.ceil(total * min_share))
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    return {row[0]: row[1] for row in counts.where(F.col("count") >= threshold).collect()}


def hot_key_buckets(counts: Mapping, total: int, partitions: int, minimum: int = 2) -> dict:
    """Buckets for each hot key: about as many as the key holds fair shares of
    ``partitions`` (``count * partitions / total``), at least ``minimum`` and
    at most ``partitions``. A key with a third of 3,000 partitions' rows gets
    1,000 buckets, so each bucket is about one partition's worth."""
    if total <= 0 or partitions <= 0:
        return {}
    return {
        key: min(partitions, max(minimum, math.ceil(count * partitions / total)))
        for key, count in counts.items()
        if key is not None
    }


def enrich(
    events: DataFrame,
    profiles: DataFrame,
    left_key: str = "customer",
    right_key: str = "email",
    hot_keys: Sequence[str] | Mapping[str, int] = (),
    salt_buckets: int = 16,
    hot_profile_keys: Sequence[str] | Mapping[str, int] = (),
    spread_by: Sequence[str] = (),
    copies: DataFrame | None = None,
) -> DataFrame:
    """All columns of ``events`` then of ``profiles``, for every matching pair.

    ``hot_keys`` are keys with many events: their events are spread over
    buckets and their profiles copied into each. ``hot_profile_keys`` are keys
    with many profile writes: their profiles are spread and their events
    copied. Either may map each key to its own number of buckets (see
    ``hot_key_buckets``); a plain list uses ``salt_buckets`` for every key. A
    key in both is treated as a hot event key.

    ``spread_by`` are columns of ``events`` that tell its rows apart, such as a
    message's partition and offset. They deal hot events evenly even if the
    events look alike, and are left out of the result. Without them the whole
    event decides.

    ``copies`` are further profiles that already have a bucket
    (``streaming.deal_keys``). With them, rows have a bucket even if no key is
    hot, so that the state of a stream join can take in hot keys later.
    """
    left_cols = [c for c in events.columns if c not in spread_by]
    right_cols = list(profiles.columns)
    hot_events = _bucket_counts(hot_keys, salt_buckets)
    hot_profiles = {k: n for k, n in _bucket_counts(hot_profile_keys, salt_buckets).items() if k not in hot_events}
    if not (hot_events or hot_profiles) and copies is None:
        joined = events.join(profiles, events[left_key] == profiles[right_key], "inner")
        return joined.select(*[events[c] for c in left_cols], *[profiles[c] for c in right_cols])

    left = events.withColumn(BUCKET, _bucket(events, left_key, hot_events, hot_profiles, spread_by)).drop(*spread_by)
    right = profiles.withColumn(BUCKET, _bucket(profiles, right_key, hot_profiles, hot_events))
    if copies is not None:
        # Join state keeps its schema, so buckets are never nullable, whichever keys are hot.
        never_null = {BUCKET: F.coalesce(BUCKET, F.lit(0))}
        left, right = left.withColumns(never_null), right.unionByName(copies).withColumns(never_null)
    cond = (left[left_key] == right[right_key]) & (left[BUCKET] == right[BUCKET])
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[c] for c in left_cols], *[right[c] for c in right_cols])


def deal_hot_keys(
    many: DataFrame, few: DataFrame, key: str, hot_keys: Mapping[str, int], spread_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``bucket``: hot keys' rows of ``many`` are spread, and those of ``few`` are in every bucket."""
    hot = _bucket_counts(hot_keys, 1)
    return (
        many.withColumn("bucket", _bucket(many, key, hot, {}, spread_by)),
        few.withColumn("bucket", _bucket(few, key, {}, hot)),
    )


def _bucket_counts(keys: Sequence[str] | Mapping[str, int], default: int) -> dict:
    if isinstance(keys, Mapping):
        counts = {k: int(n) for k, n in keys.items()}
    else:
        counts = {k: default for k in keys}
    return {k: n for k, n in counts.items() if k is not None and n > 1}


def _buckets_of(key: str, buckets: dict) -> Column:
    """Number of buckets of each row's key; null for keys not listed."""
    pairs = [F.lit(x) for item in buckets.items() for x in item]
    return F.try_element_at(F.create_map(*pairs), F.col(key))


def _bucket(df: DataFrame, key: str, spread: dict, copied: dict, by: Sequence[str] = ()) -> Column:
    """Bucket of each row: spread keys by a hash of ``by`` (or the row) over their buckets,
    copied keys into every one of their buckets (one output row per bucket),
    all other keys bucket 0."""
    bucket = F.lit(0)
    if spread:
        n = _buckets_of(key, spread)
        by_hash = F.pmod(F.xxhash64(*[F.col(c) for c in by or df.columns]), n)
        bucket = F.when(n.isNotNull(), by_hash).otherwise(bucket)
    bucket = bucket.cast("int")
    if not copied:
        return bucket
    n = _buckets_of(key, copied)
    every = F.sequence(F.lit(0), (n - 1).cast("int"))
    return F.explode(F.when(n.isNotNull(), every).otherwise(F.array(bucket)))
