"""Batch jobs over the stored risk and change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeeds.operators import (
    customer_birth_years,
    decode_risk_events,
    enrich,
    extract_log_risk,
    first_members,
    frequent_keys,
    hot_key_buckets,
    message_text,
    parse_envelopes,
)
from streamfeeds.plans.lines import log_lines
from streamfeeds.sources import read_topic_table
from streamfeeds.sources.tables import table_path

#: What tells the messages of a topic apart.
MESSAGE_ID = ("partition", "offset")
#: A customer with at least so many partitions' fair share of the events is
#: salted in the join; at most partitions / HOT_SHARES customers can qualify.
HOT_SHARES = 2


def risk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored risk topic (Kafka row shape), as a batch."""
    return read_topic_table(spark, table_path(data_dir, "risk_topic"))


def change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored change-feed topic (Kafka row shape), as a batch."""
    return read_topic_table(spark, table_path(data_dir, "change_topic"))


def risk_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risk message body as text."""
    return message_text(risk_messages(spark, data_dir))


def change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared envelope fields of each change message, with its entry count."""
    return parse_envelopes(change_messages(spark, data_dir))


def change_first_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set key and the still-encoded first member of each change message."""
    return first_members(change_messages(spark, data_dir))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions, or its parallelism when not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if value.isdigit() else spark.sparkContext.defaultParallelism


def hot_customers(messages: DataFrame, min_share: float | None = None, partitions: int | None = None) -> dict:
    """Customers sending at least ``min_share`` (by default ``HOT_SHARES`` fair
    shares of the partitions) of the stored risk messages,
    each with its number of salt buckets for ``partitions`` shuffle (or
    state) partitions, by default the session's.

    Judged by the message key, which producers set to the customer email, so
    no JSON is parsed, against the message count read from file metadata. The
    choice of keys only spreads work: the join result is the same whichever
    keys are salted.
    """
    total = messages.count()
    partitions = partitions or shuffle_partitions(messages.sparkSession)
    min_share = min_share or min(1.0, HOT_SHARES / partitions)
    keys = messages.select(F.col("key").cast("string").alias("customer"))
    counts = frequent_keys(keys, "customer", min_share, total=total)
    return hot_key_buckets(counts, total, partitions)


def risk_birth_year_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every risk event paired with every birth-year record of its email."""
    messages = risk_messages(spark, data_dir)
    events = decode_risk_events(messages, ("customer", "score"), keep=MESSAGE_ID)
    years = customer_birth_years(change_messages(spark, data_dir))
    return enrich(events, years, hot_keys=hot_customers(messages), spread_by=MESSAGE_ID)


def log_risk_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk records found in log lines paired with birth years by email.

    The log text is read once; if one customer's records make a join partition
    oversized, adaptive execution splits it.
    """
    events = extract_log_risk(log_lines(spark, data_dir), fields=("customer", "score"))
    return enrich(events, customer_birth_years(change_messages(spark, data_dir)))
