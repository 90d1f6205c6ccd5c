"""Tables about customers and days, kept from the two topics.

Each job streams its topic into a table that only grows, and works out the
current state from all of it. Messages may therefore arrive late, in any order
and more than once, and a later one corrects what was written before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeeds.functions import is_json_object, typed_field
from streamfeeds.operators import decode_change_feed, decode_risk_events
from streamfeeds.operators.faults import faulty_messages
from streamfeeds.operators.risk import number
from streamfeeds.plans.customers import customer_current_risk
from streamfeeds.plans.streams import MAX_FILES_PER_TRIGGER
from streamfeeds.session import shared_dir
from streamfeeds.sources import stream_topic_table
from streamfeeds.sources.tables import table_path
from streamfeeds.streaming import run_to_table

STEP_SESSIONS = "U3RlcFNlc3Npb24="
#: The end of the year 9999; later times are no session's.
LAST_MILLIS = 253_402_300_800_000


def _topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_topic_table(spark, table_path(data_dir, name), MAX_FILES_PER_TRIGGER)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of both topics that can't be decoded, with the reason."""
    risk = faulty_messages(_topic(spark, data_dir, "risk_topic"), "risk")
    change = faulty_messages(_topic(spark, data_dir, "change_topic"), "change", members=True)
    return run_to_table(spark, risk.unionByName(change), "feed_quarantine")


def _dated_events(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Risk events with a risk date; a message sent again counts once."""
    messages = _topic(spark, data_dir, "risk_topic")
    sent = messages.select("value", F.sha2("key", 256).alias("of"), F.sha2("value", 256).alias("body"))
    events = run_to_table(spark, decode_risk_events(sent, keep=("of", "body")), name)
    return events.where("riskDate IS NOT NULL").dropDuplicates(["of", "body"])


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, customers and mean score by risk date; a message sent again counts once."""
    once = _dated_events(spark, data_dir, "daily_risk_summary")
    return once.groupBy("riskDate").agg(
        F.count("*").alias("events"),
        F.count_distinct("customer").alias("customers"),
        F.avg(number("score")).alias("mean_score"),
    )


def customer_step_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, steps, time and last stop of each customer; equal sessions count once."""
    members = decode_change_feed(_topic(spark, data_dir, "change_topic"))
    steps = members.where(F.col("key") == STEP_SESSIONS).select(F.col("customer").alias("member"))
    sessions = run_to_table(spark, steps, "customer_step_activity").distinct()
    whole = lambda name: typed_field("member", name, "BIGINT")
    fields = sessions.where(is_json_object("member")).select(
        typed_field("member", "customer", "STRING").alias("customer"),
        whole("totalSteps").alias("steps"),
        whole("testTime").alias("ms"),
        whole("stopTime").alias("stop"),
    )
    # A sum or time that is too large for its type is null instead of ending the job.
    total = lambda name: F.sum(F.coalesce(name, F.lit(0)).cast("decimal(38,0)")).try_cast("long")
    known = F.when(F.abs(F.col("stop").cast("double")) < LAST_MILLIS, F.col("stop"))
    return fields.where("customer IS NOT NULL").groupBy("customer").agg(
        F.count("*").alias("sessions"),
        total("steps").alias("total_steps"),
        total("ms").alias("total_ms"),
        F.timestamp_millis(F.max(known)).alias("last_stop"),
    )


def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their current scores by birth year; scores that aren't numbers are left out."""
    current = customer_current_risk(spark, data_dir).select("birthYear", number("score").alias("score"))
    return current.where("score IS NOT NULL").groupBy("birthYear").agg(
        F.count("*").alias("customers"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("lowest_score"),
        F.max("score").alias("highest_score"),
    )


#: Sizes of the sketches of a day: customers are off by less than 1 percent, and a score's rank by less than 0.01.
CUSTOMER_SKETCH, SCORE_SKETCH = 15, 800


def daily_sketches(events: DataFrame) -> DataFrame:
    """One row for each riskDate: its events, and sketches of its customers and scores.

    A row's size doesn't grow with the events.
    """
    return events.groupBy("riskDate").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("customer", CUSTOMER_SKETCH).alias("customers"),
        F.count(number("score")).alias("scored"),
        F.kll_sketch_agg_double(number("score"), SCORE_SKETCH).alias("scores"),
    )


def summarise_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Events, customers and score quantiles of each range from ``first_day`` to ``last_day``, from daily sketches.

    A range without events has no row.
    """
    each = ranges.withColumn("riskDate", F.explode(F.sequence("first_day", "last_day")))
    merged = each.join(days, "riskDate").groupBy("first_day", "last_day").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.sum("scored").alias("scored"),
        F.kll_merge_agg_double(F.when(F.col("scored") > 0, F.col("scores")), SCORE_SKETCH).alias("scores"),
    )
    at = lambda share: F.when(F.col("scored") > 0, F.kll_sketch_get_quantile_double("scores", F.lit(share)))
    quantiles = [at(share).alias(f"score_p{round(100 * share)}") for share in (0.1, 0.5, 0.9)]
    return merged.select("first_day", "last_day", "events", "customers", *quantiles)


def risk_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, customers and score quantiles of the seven days up to each risk date.

    The events are read once, for the daily sketches that are stored; ranges
    are answered from those alone.
    """
    path = shared_dir(spark, "daily_sketches")
    daily_sketches(_dated_events(spark, data_dir, "risk_range_summary")).write.parquet(path)
    days = spark.read.parquet(path)
    ranges = days.select(F.date_sub("riskDate", 6).alias("first_day"), F.col("riskDate").alias("last_day"))
    return summarise_ranges(days, ranges)
