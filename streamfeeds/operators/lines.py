"""Line selection and line counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeeds.functions import contains


def count_matches(lines: DataFrame, needles: Mapping[str, str], col: str = "value") -> DataFrame:
    """One row with, per output name, the number of lines holding that needle.

    All counts come from a single scan: each is a ``count_if`` in one
    aggregate, which Spark computes as partial counts per task followed by
    one tiny final merge. A line counts once however often the needle occurs;
    every count is 0 on empty input.
    """
    return lines.agg(*[F.count_if(contains(col, needle)).alias(name) for name, needle in needles.items()])


def matching_lines(lines: DataFrame, marker: str, col: str = "value") -> DataFrame:
    """The lines holding ``marker`` (literal, case-sensitive), unchanged."""
    return lines.where(contains(col, marker)).select(col)


def split_lines(texts: DataFrame, col: str = "text", out: str = "value") -> DataFrame:
    """One row per line of each text.

    Texts are split at every line feed, so ``n`` line feeds give ``n + 1``
    lines (the last may be empty); carriage returns stay in the line. A null
    text gives no lines.
    """
    return texts.select(F.explode(F.split(F.col(col), "\n", -1)).alias(out))
