"""Hot keys of a join that keeps running: more buckets for them at any restart.

A stream join keeps every profile under the bucket it was dealt to. If a key
becomes hot later, its new events are to be spread over more buckets, which
don't hold its earlier profiles. So before such a restart, those profiles are
read from the join's state and written to a small table beside it, once for each
new bucket. The join reads that table as one more stream. The new buckets hold no
events yet, so every event still meets every profile exactly once. Earlier events
stay where they are, and new profiles go to every bucket.

``checkpoint/deals`` has one row for each change of the buckets, and
``checkpoint/copied_profiles`` the copies. A key never gets fewer buckets again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from streamfeeds.operators.join import BUCKET
from streamfeeds.sources.tables import file_names, is_folder

_DEALS = "number int, buckets map<string,int>, copies string"


@dataclass(frozen=True)
class Deal:
    """The buckets of each hot key, and the stream of profiles copied to new ones."""

    buckets: dict[str, int]
    copies: DataFrame


def deal_keys(
    spark: SparkSession,
    checkpoint: str,
    hot_keys: Sequence[str] | Mapping[str, int] | Callable[[], Mapping[str, int]],
    profiles: StructType,
    key: str = "email",
    default_buckets: int = 16,
) -> Deal:
    """The deal with which the join in ``checkpoint`` is to start now.

    Keys that ``hot_keys`` gives more buckets than they have get them, all
    others keep theirs. A plain list gives each key ``default_buckets``; a
    function is called at the first start only. ``profiles`` are the columns of
    the join's right side. Call this while the join is stopped. If it stopped
    within a batch, that batch must first be repeated as it was, so the buckets
    stay as they are until the next start.
    """
    base = checkpoint.rstrip("/")
    deals_path, copies_path = f"{base}/deals", f"{base}/copied_profiles"
    columns = StructType(list(profiles)).add(BUCKET, IntegerType()).add("copies", StringType())
    # One row for each change of the buckets.
    deals = spark.read.schema(_DEALS).json(deals_path).collect() if is_folder(spark, deals_path) else []
    latest = max(deals, key=lambda deal: deal.number, default=None)
    buckets = dict(latest.buckets) if latest else {}
    accepted = [deal.copies for deal in deals]

    if callable(hot_keys):
        hot_keys = {} if latest else hot_keys()
    given = hot_keys if isinstance(hot_keys, Mapping) else dict.fromkeys(hot_keys, default_buckets)
    more = {k: int(n) for k, n in given.items() if k is not None and n > buckets.get(k, 1)}
    planned, done = (max(map(int, file_names(spark, f"{base}/{part}", "[0-9]*")), default=-1) for part in _BATCHES)

    if not latest:
        spark.createDataFrame([], columns).write.mode("append").parquet(copies_path)
    if not latest or (more and planned == done):
        # Copies count only once the deal that names them is written. Those of an attempt that failed are never read.
        name = uuid.uuid4().hex
        if more and done >= 0:
            copied = _earlier_profiles(spark, base, key, more, buckets).withColumn("copies", F.lit(name))
            copied.select(columns.names).write.mode("append").parquet(copies_path)
        buckets |= more
        row = (latest.number + 1 if latest else 0, buckets, name)
        spark.createDataFrame([row], _DEALS).coalesce(1).write.mode("append").json(deals_path)
        accepted.append(name)
    copies = spark.readStream.schema(columns).parquet(copies_path)
    return Deal(buckets, copies.where(F.col("copies").isin(accepted)).drop("copies"))


#: Where a checkpoint lists the batches that were planned and those that were completed.
_BATCHES = ("offsets", "commits")


def _earlier_profiles(
    spark: SparkSession, checkpoint: str, key: str, more: Mapping[str, int], buckets: Mapping[str, int]
) -> DataFrame:
    """The profiles in the join's state of each key in ``more``, once for each of its new buckets."""
    held = spark.read.format("statestore").option("joinSide", "right").load(checkpoint).select("value.*")
    new = {k: list(range(buckets.get(k, 1), n)) for k, n in more.items()}
    pairs = F.create_map(*[F.lit(x) for item in new.items() for x in item])
    # Every bucket of a key has all its profiles, so those in the first are enough.
    first = held.where((F.col(BUCKET) == 0) & F.col(key).isin(list(new)))
    return first.withColumn(BUCKET, F.explode(F.try_element_at(pairs, F.col(key))))
