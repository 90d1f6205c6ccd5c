"""Customers that become hot while the join keeps running. All events and profiles are made up."""

import os
from collections import Counter

import pytest

from streamfeeds.plans.streams import dealt_customer_risk_stream
from streamfeeds.sources import stream_topic_table
from streamfeeds.streaming import join_state, run_to_table
from tests.test_streaming import _batch_messages, _profile, _risk, _write_topic


@pytest.fixture
def job(spark, tmp_path):
    """Functions that add messages to both topics, run the join on all that is new, and read its state."""
    risk_dir, change_dir, folder = str(tmp_path / "risk"), str(tmp_path / "change"), str(tmp_path / "job")
    offsets = Counter()

    class Job:
        checkpoint = f"{folder}/checkpoint"

        def add(self, events=(), profiles=()):
            for path, bodies in ((risk_dir, events), (change_dir, profiles)):
                _write_topic(spark, path, list(bodies), offsets[path])
                offsets[path] += len(bodies)

        def run(self, hot_keys=()):
            risk, changes = stream_topic_table(spark, risk_dir), stream_topic_table(spark, change_dir)
            with join_state(spark, 4):
                stream = dealt_customer_risk_stream(risk, changes, self.checkpoint, hot_keys)
                return Counter(map(tuple, run_to_table(spark, stream, "dealt", folder=folder).collect()))

        def expected(self):
            return Counter(map(tuple, _batch_messages(spark, risk_dir, change_dir).collect()))

        def events_by_bucket(self, customer):
            state = spark.read.format("statestore").option("joinSide", "left").load(self.checkpoint)
            rows = state.select("value.*").where(f"customer = '{customer}'").groupBy("_salt_bucket").count().collect()
            return {bucket: n for bucket, n in rows}

    return Job()


def test_a_customer_hot_from_the_second_start_on_is_spread_and_loses_no_match(job):
    profiles = [_profile("a@x", "1961-04-17")] * 2 + [_profile("b@x", "1970-01-01")]
    job.add([_risk("a@x", 1), _risk("b@x", 1), _risk(None, 1)], profiles)
    assert job.run() == job.expected()
    assert job.events_by_bucket("a@x") == {0: 1}

    profiles = [_profile("a@x", "1962-01-01"), _profile(None, "1962-01-01")]
    job.add([_risk("a@x", i) for i in range(60)] + [_risk("b@x", 2)], profiles)
    assert job.run({"a@x": 3}) == job.expected()
    assert len(job.events_by_bucket("a@x")) == 3

    # More buckets for the same customer, the first for another; a start that names nobody changes nothing.
    job.add([_risk(who, i) for i in range(60) for who in ("a@x", "b@x")], [_profile("b@x", "1971-01-01")])
    assert job.run({"a@x": 6, "b@x": 2}) == job.expected()
    assert len(job.events_by_bucket("a@x")) == 6
    job.add([_risk("a@x", 7), _risk("c@x", 7)], [_profile("a@x", "1963-01-01"), _profile("c@x", "1963-01-01")])
    assert job.run() == job.expected()
    assert sum(job.expected().values()) == 4 * 122 + 2 * 62 + 1


def test_buckets_stay_while_a_batch_is_to_be_repeated(job):
    job.add([_risk("a@x", 1)], [_profile("a@x", "1961-04-17")])
    job.run()
    job.add([_risk("a@x", i) for i in range(30)])
    job.run()
    # The job stopped after its second batch was planned and written, and before it was recorded as done.
    last = max(int(name) for name in os.listdir(f"{job.checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{job.checkpoint}/commits/{name}")
    job.add([_risk("a@x", i) for i in range(30)])
    assert job.run({"a@x": 3}) == job.expected()
    assert job.events_by_bucket("a@x") == {0: 61}
    job.add([_risk("a@x", i) for i in range(30)])
    assert job.run({"a@x": 3}) == job.expected()
    assert len(job.events_by_bucket("a@x")) == 3


def test_copies_of_an_attempt_that_failed_are_not_read(spark, job):
    job.add([_risk("a@x", 1)], [_profile("a@x", "1961-04-17")])
    job.run()
    job.add([_risk("a@x", i) for i in range(30)])
    # What an attempt leaves if it ends before it names its copies.
    path = f"{job.checkpoint}/copied_profiles"
    rows = [("a@x", "1961", bucket, "unnamed") for bucket in (1, 2)]
    spark.createDataFrame(rows, spark.read.parquet(path).schema).write.mode("append").parquet(path)
    assert job.run({"a@x": 3}) == job.expected()


def test_a_function_finds_hot_customers_at_the_first_start_only(job):
    calls = []

    def count():
        calls.append(1)
        return {"a@x": 2}

    job.add([_risk("a@x", i) for i in range(30)], [_profile("a@x", "1961-04-17")])
    assert job.run(count) == job.expected()
    job.add([_risk("a@x", 1)])
    assert job.run(count) == job.expected()
    assert calls == [1]
