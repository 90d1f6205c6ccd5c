"""Tables about customers, kept from both topics and corrected as messages arrive.

Messages may arrive late, in any order and more than once; the tables end up
the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeeds.operators import customer_birth_years, customer_records
from streamfeeds.operators.episodes import LONGEST_PAUSE, join_episodes, short_episodes
from streamfeeds.operators.history import ARRIVAL, PROFILE, profile_as_of, profile_history
from streamfeeds.operators.risk import number, scored_events
from streamfeeds.plans.streams import MAX_FILES_PER_TRIGGER
from streamfeeds.plans.topics import change_messages, hot_customers, risk_messages
from streamfeeds.session import shared_dir
from streamfeeds.sources import stream_topic_table
from streamfeeds.sources.tables import table_path
from streamfeeds.streaming import batch_writer, join_state, write_batches
from streamfeeds.streaming.keyed import run_to_keyed_table, stored_batches

MESSAGE = ("topic", "partition", "offset")


def customer_current_risk(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each customer's newest score, with the birth year of their newest profile.

    One stream of both topics keeps the newest event and the newest profile of
    every email as its state, and each batch rewrites only the customers it
    changed. Running again on the same ``folder`` reads only new messages.
    """
    risk, changes = (stream_topic_table(spark, table_path(data_dir, x), MAX_FILES_PER_TRIGGER) for x in ("risk_topic", "change_topic"))
    # Structs compare field by field, and null comes before every value.
    event = F.struct("scored_at", *ARRIVAL, "score").alias("event")
    profile = F.struct(*ARRIVAL, "birthYear").alias("profile")
    events = scored_events(risk, ARRIVAL).where("customer IS NOT NULL AND score IS NOT NULL").select("customer", event)
    profiles = customer_birth_years(changes, keep=ARRIVAL).select(F.col("email").alias("customer"), profile)
    both = events.unionByName(profiles, allowMissingColumns=True)
    newest = both.groupBy("customer").agg(F.max("event").alias("event"), F.max("profile").alias("profile"))
    current = run_to_keyed_table(spark, newest, "customer_current_risk", ["customer"], folder)
    matched = current.where("event IS NOT NULL AND profile IS NOT NULL")
    return matched.select("customer", "event.score", "event.scored_at", "profile.birthYear")


_WRITE = (
    "timestamp timestamp, partition int, offset long, email string, customerName string, phone string, birthDay string"
)
_HISTORY = "email string, valid_from timestamp, valid_to timestamp, customerName string, phone string, birthDay string"


def customer_profile_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Which name, phone and birth date were on record for each email, from when to when.

    Each batch stores its writes and works out anew the history of the emails
    in it, so a write that arrives late corrects the intervals around it.
    """
    changes = stream_topic_table(spark, table_path(data_dir, "change_topic"), MAX_FILES_PER_TRIGGER)
    writes = customer_records(changes, keep=ARRIVAL, fields=("email", *PROFILE)).where("email IS NOT NULL")

    def replaced(batch: DataFrame, batch_id: int, base: str) -> DataFrame:
        batch_writer(f"{base}/writes")(batch, batch_id)
        known = stored_batches(batch.sparkSession, f"{base}/writes", _WRITE).where(F.col("batch_id") <= batch_id)
        touched = known.where(F.col("batch_id") == batch_id).select("email").distinct()
        return profile_history(known.join(touched, "email", "left_semi"))

    return run_to_keyed_table(spark, writes, "customer_profile_history", ["email"], folder, "append", replaced, _HISTORY)


def risk_birth_year_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risk event with the birth year on record at the moment of scoring, and nothing learned later."""
    messages = risk_messages(spark, data_dir)
    events = scored_events(messages, MESSAGE).where("customer IS NOT NULL")
    profiles = customer_birth_years(change_messages(spark, data_dir), keep=ARRIVAL)
    return profile_as_of(events, profiles, hot_customers(messages))


def risk_events_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk events that have no birth year to join, each with the reason.

    The reasons, the first that applies: no customer; no birth day (there are
    profiles of that email, but without one); other spelling (an email with a
    birth year differs in case or outer blanks only); no profile.
    """
    events = scored_events(risk_messages(spark, data_dir), MESSAGE).drop("scored_at")
    records = customer_records(change_messages(spark, data_dir)).where("email IS NOT NULL")
    emails = records.groupBy("email").agg(F.bool_or(F.col("birthDay").isNotNull()).alias("has_birth_day"))
    plainly = lambda name: F.lower(F.trim(name))
    spellings = emails.where("has_birth_day").select(plainly("email").alias("plain"), F.lit(True).alias("spelt")).distinct()
    # Each side to the right has one row for a key, so no event is repeated.
    known = events.join(emails, events["customer"] == emails["email"], "left").where("NOT coalesce(has_birth_day, false)")
    known = known.join(spellings, plainly("customer") == F.col("plain"), "left")
    reason = (
        F.when(F.col("customer").isNull(), "no customer")
        .when(F.col("email").isNotNull(), "no birth day")
        .when(F.col("spelt"), "other spelling")
        .otherwise("no profile")
    )
    return known.select(*MESSAGE, "customer", "score", reason.alias("reason"))


#: An event counts if it is sent at most so long after its instant.
LATEST = "3 days"
#: How far the topic may be out of order.
DISORDER = "1 hour"
_EPISODE = (
    "customer string, started_at timestamp, ended_at timestamp, events long, lowest_score double, highest_score double"
)
_OPEN = f"{_EPISODE}, newest timestamp"


def customer_risk_episodes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each customer's runs of risk events at most six hours apart, with their number and extreme scores.

    Events up to three days late still extend an episode or link two. The
    open episodes pass from batch to batch; those too old for any event to come
    are put aside for good. A message sent again counts once: its digest is
    remembered until a repetition would be too late anyway.
    """
    base = folder or shared_dir(spark, "customer_risk_episodes")
    messages = stream_topic_table(spark, table_path(data_dir, "risk_topic"), MAX_FILES_PER_TRIGGER)
    sent = messages.select("timestamp", "value", F.sha2("key", 256).alias("of"), F.sha2("value", 256).alias("body"))
    events = scored_events(sent, ("timestamp", "of", "body"))
    events = events.where(f"customer IS NOT NULL AND timestamp <= scored_at + INTERVAL {LATEST}")
    # Producers' clocks may be off by minutes, hence the second hour.
    remembered = f"{LATEST} 2 hours"
    once = events.withWatermark("timestamp", remembered).dropDuplicatesWithinWatermark(["of", "body"])

    def extend(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select("customer", "scored_at", number("score").alias("score"), "timestamp").persist()
        earlier = stored_batches(session, f"{base}/open", _OPEN).where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        open_ = earlier.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
        newest = batch.select(F.col("timestamp").alias("newest")).union(open_.select("newest")).agg(F.max("newest")).first()[0]
        joined = join_episodes(short_episodes(batch).unionByName(open_.drop("newest"))).persist()
        now = F.lit(newest).cast("timestamp")
        over = F.col("ended_at") < now - F.expr(f"INTERVAL {LATEST}") - F.expr(f"INTERVAL {DISORDER}") - F.expr(f"INTERVAL {LONGEST_PAUSE}")
        batch_writer(f"{base}/closed")(joined.where(over), batch_id)
        batch_writer(f"{base}/open")(joined.where(~over).withColumn("newest", now), batch_id)
        joined.unpersist()
        batch.unpersist()

    with join_state(spark):
        query = write_batches(once, f"{base}/closed", f"{base}/checkpoint", available_now=True, writer=extend)
    query.awaitTermination()
    open_ = stored_batches(spark, f"{base}/open", _OPEN)
    last = open_.agg(F.max("batch_id")).first()[0]
    closed = stored_batches(spark, f"{base}/closed", _EPISODE).drop("batch_id")
    return closed.unionByName(open_.where(F.col("batch_id") == F.lit(last)).drop("batch_id", "newest"))
