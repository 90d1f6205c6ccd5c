"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamfeeds.session import shared_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back: no later step computes it again."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
