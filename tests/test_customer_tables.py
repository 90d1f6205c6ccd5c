"""Tables about customers against DuckDB, and with messages that arrive late."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfeeds.operators.history import profile_as_of
from streamfeeds.plans import customer_sql, customers, summaries
from tests import compare

JOBS = ("customer_current_risk", "customer_profile_history", "risk_birth_year_as_of", "risk_events_unmatched")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    columns, rows = compare.rows_of(getattr(customers, name)(spark, data_dir))
    want_columns, want = compare.duck(data_dir, getattr(customer_sql, name.upper()))
    assert columns == want_columns and want
    assert compare.diff(rows, want) == ""


@pytest.mark.parametrize("name", ["customer_current_risk", "customer_profile_history"])
def test_late_messages_correct_the_table(spark, data_root, tmp_path, name):
    """The newer half of the messages is read first; a second run reads the older half."""
    job, data_dir = getattr(customers, name), f"{data_root}/sf0.001"
    for part in (1, 0):
        for topic in ("risk_topic", "change_topic"):
            messages = spark.read.parquet(f"{data_dir}/{topic}.parquet")
            half = F.col("offset") > messages.agg(F.median("offset")).first()[0]
            messages.where(half if part else ~half).write.mode("append").parquet(f"{tmp_path}/{topic}.parquet")
        found = job(spark, str(tmp_path), folder=str(tmp_path / "job"))
    assert compare.diff([tuple(r) for r in found.collect()], [tuple(r) for r in job(spark, data_dir).collect()]) == ""
    # Customers that no later message concerns are not written again.
    batches = spark.read.parquet(str(tmp_path / "job" / "table"))
    key = batches.columns[0]
    assert batches.where("batch_id = 0").join(batches.where("batch_id > 0"), key, "left_anti").count() > 0


def test_hot_customers_are_dealt_without_a_difference(spark):
    at = "TIMESTAMP '2026-03-02 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, {})"
    events = spark.range(400).selectExpr("id AS offset", "if(id % 4 = 0, 'b', 'a') AS customer", at.format("id % 50") + " AS scored_at")
    writes = spark.range(20).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS email", "string(id) AS birthYear", at.format("id * 3 % 30") + " AS timestamp", "0 AS partition", "id AS offset"
    )
    plain, dealt = (profile_as_of(events, writes, hot).collect() for hot in ({}, {"a": 7}))
    assert len(plain) == 400 and sorted(plain) == sorted(dealt)


def test_ranges_from_daily_sketches(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    events = summaries._dated_events(spark, data_dir, "events").select("riskDate", "customer", summaries.number("score").alias("score")).toPandas()
    found = summaries.risk_range_summary(spark, data_dir).collect()
    assert {r.last_day for r in found} == set(events.riskDate)
    for r in found:
        mine = events[(events.riskDate >= r.first_day) & (events.riskDate <= r.last_day)]
        assert r.events == len(mine)
        exact = mine.customer.nunique()
        assert abs(r.customers - exact) <= max(1, 0.05 * exact)
        scores = np.sort(mine.score.dropna())
        for share, score in ((0.1, r.score_p10), (0.5, r.score_p50), (0.9, r.score_p90)):
            assert (score is None) == (len(scores) == 0)
            if score is not None:
                assert (scores < score).mean() <= share + 0.02 and (scores <= score).mean() >= share - 0.02
