"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeeds.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every linked node.

    ``links`` has two long columns, ``a`` and ``b``. Each step hangs the
    neighbours of every node on the smallest of them, first the larger ones and
    then the smaller ones, until all hang on their component's smallest node;
    the steps needed grow with the logarithm of a component's size. Each step's
    links are written to the shared folder, and none reach the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(smallest.select("a", "least")).where("a <> b").distinct(), "links")
