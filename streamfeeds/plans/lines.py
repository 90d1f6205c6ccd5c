"""Jobs over log lines and document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfeeds.operators import count_matches, extract_log_risk, matching_lines, risk_json_text, split_lines
from streamfeeds.sources import read_table

#: Marker of any risk line, whatever its level (looser than the INFO marker).
RISK_LINE_MARKER = "Risk for customer"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lines (column ``value``), one row per stored line."""
    return read_table(spark, data_dir, "app_log_lines", "value")


def line_substring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding ``a`` and, separately, ``b``, counted in one scan."""
    return count_matches(log_lines(spark, data_dir), {"lines_with_a": "a", "lines_with_b": "b"})


def risk_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines holding ``Risk for customer`` at any level."""
    return count_matches(log_lines(spark, data_dir), {"risk_lines": RISK_LINE_MARKER})


def risk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines holding ``Risk for customer``, unchanged."""
    return matching_lines(log_lines(spark, data_dir), RISK_LINE_MARKER)


def document_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents holding ``a`` and, separately, ``b``."""
    lines = split_lines(read_table(spark, data_dir, "documents", "text"))
    return count_matches(lines, {"lines_with_a": "a", "lines_with_b": "b"})


def log_risk_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON fragment of every INFO risk line (column ``json``)."""
    return risk_json_text(log_lines(spark, data_dir))


def log_risk_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed risk records (customer, score, riskDate) from INFO risk lines."""
    return extract_log_risk(log_lines(spark, data_dir))

