"""What was on record about a customer, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfeeds.operators.join import deal_hot_keys

#: Of two messages the later one has the larger values.
ARRIVAL = ("timestamp", "partition", "offset")
PROFILE = ("customerName", "phone", "birthDay")


def profile_history(writes: DataFrame) -> DataFrame:
    """Which profile of each email was valid from when to when.

    ``writes`` has ``email``, the columns of ``PROFILE`` and those of
    ``ARRIVAL``. Successive writes of one profile give one row, and the newest
    row has no ``valid_to``. Of writes at the same time the last to arrive counts.
    """
    last = F.max(F.struct("partition", "offset", F.struct(*PROFILE).alias("profile")))["profile"]
    at_once = writes.groupBy("email", "timestamp").agg(last.alias("profile"))
    in_order = Window.partitionBy("email").orderBy("timestamp")
    changed = at_once.withColumn("before", F.lag("profile").over(in_order)).where(~F.col("profile").eqNullSafe(F.col("before")))
    until = F.lead("timestamp").over(in_order)
    return changed.select("email", F.col("timestamp").alias("valid_from"), until.alias("valid_to"), "profile.*")


def profile_as_of(events: DataFrame, profiles: DataFrame, hot_keys: dict[str, int]) -> DataFrame:
    """Each event with the birth year on record at its instant.

    ``events`` has ``customer``, ``scored_at`` and the columns that tell events
    apart; ``profiles`` has ``email``, ``birthYear`` and the columns of
    ``ARRIVAL``. Adds ``birthYear`` and ``profile_at`` of the latest profile of
    that email that isn't later than ``scored_at``, or nulls. Both sides are
    sorted together and passed once, so no pairs are made. Events of hot
    customers, given with their numbers of buckets, are spread over tasks.
    """
    of_profile = F.struct("birthYear", F.col("timestamp").alias("profile_at")).alias("profile")
    known = profiles.select(F.col("email").alias("who"), F.col("timestamp").alias("at"), "partition", "offset", of_profile)
    asked = events.where("customer IS NOT NULL AND scored_at IS NOT NULL")
    asked = asked.select(F.col("customer").alias("who"), F.col("scored_at").alias("at"), F.struct(*events.columns).alias("event"))
    asked, known = deal_hot_keys(asked, known, "who", hot_keys, spread_by=("event",))
    both = asked.unionByName(known, allowMissingColumns=True)
    # At one instant profiles come first, in the order in which they arrived.
    order = ("at", F.col("event").isNotNull(), "partition", "offset")
    so_far = Window.partitionBy("who", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    unasked = events.where("customer IS NULL OR scored_at IS NULL")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("birthYear", "string"), ("profile_at", "timestamp"))]
    return found.select("event.*", "profile.*").unionByName(unasked.select("*", *none))
