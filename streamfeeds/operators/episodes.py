"""Episodes: runs of one customer's risk events with short pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_PAUSE = "6 hours"


def _merged(episodes: DataFrame, *keys: str) -> DataFrame:
    return episodes.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.min("lowest_score").alias("lowest_score"),
        F.max("highest_score").alias("highest_score"),
    )


def short_episodes(events: DataFrame) -> DataFrame:
    """The events of each customer and hour as one episode.

    ``events`` has ``customer``, ``scored_at`` and a numeric ``score``. Events of
    one hour always belong together, and are added up before they are shuffled.
    """
    one = events.select(
        "customer",
        F.date_trunc("hour", "scored_at").alias("hour"),
        F.col("scored_at").alias("started_at"),
        F.col("scored_at").alias("ended_at"),
        F.lit(1).cast("long").alias("events"),
        F.col("score").alias("lowest_score"),
        F.col("score").alias("highest_score"),
    )
    return _merged(one, "customer", "hour").drop("hour")


def join_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes joined wherever a customer's pause between them is at most ``LONGEST_PAUSE``."""
    before = Window.partitionBy("customer").orderBy("started_at", "ended_at")
    so_far = F.max("ended_at").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("started_at") > F.col("so_far") + F.expr(f"INTERVAL {LONGEST_PAUSE}")
    numbered = episodes.withColumn("so_far", so_far).withColumn("begins", F.coalesce(begins, F.lit(True)).cast("long"))
    numbered = numbered.withColumn("number", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return _merged(numbered, "customer", "number").drop("number")
