"""Risk records embedded in application log lines.

A risk line looks like
``INFO: Risk for customer: a@b.example {"customer":"a@b.example","score":4.5,...}``,
sometimes with a time stamp before the level or text after the JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeeds.functions import json_fragment
from streamfeeds.operators.lines import matching_lines
from streamfeeds.operators.risk import RISK_FIELDS, risk_record

#: Marker of an INFO risk line (trailing space included).
RISK_MARKER = "INFO: Risk for customer: "


def risk_json_text(lines: DataFrame, marker: str = RISK_MARKER, col: str = "value") -> DataFrame:
    """Column ``json``: the JSON fragment of every line holding ``marker``.

    The cheap substring filter runs before any cutting or parsing.
    """
    return matching_lines(lines, marker, col).select(json_fragment(col).alias("json"))


def extract_log_risk(
    lines: DataFrame, marker: str = RISK_MARKER, col: str = "value", fields: Sequence[str] = RISK_FIELDS
) -> DataFrame:
    """Typed risk records (customer, score, riskDate), one per marked line.

    Lines without JSON, or whose fragment is not a complete object (such as a
    nested payload cut at its inner brace), give a row of nulls. The record is
    flattened with ``inline`` so later filters cannot repeat the parse.
    """
    return risk_json_text(lines, marker, col).select(F.inline(risk_record(F.col("json"), fields)))
