"""Rows to keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeeds.functions import json_object


def to_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """``key`` (optional) and ``value``: the whole row as one JSON object.

    Members follow column order and null members are left out. Without a
    key the result has only ``value``, the one column a topic sink needs.
    """
    value = json_object(*df.columns).alias("value")
    if key is None:
        return df.select(value)
    return df.select(F.col(key).cast("string").alias("key"), value)
