"""A hot customer must not land in one join task."""

from collections import Counter

from streamfeeds.operators import enrich


def test_adaptive_execution_splits_a_skewed_shuffle_join(spark):
    # Made-up events: one customer holds most of them.
    events = spark.range(40000).selectExpr(
        "CASE WHEN id % 10 < 8 THEN 'hot@x' ELSE concat('c', CAST(id % 500 AS STRING), '@x') END AS customer",
        "CAST(id % 41 AS STRING) AS score",
    )
    years = spark.range(600).selectExpr(
        "CASE WHEN id < 3 THEN 'hot@x' ELSE concat('c', CAST(id % 500 AS STRING), '@x') END AS email",
        "CAST(1950 + id % 50 AS STRING) AS birthYear",
    )
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = enrich(events, years)
        n = len(joined.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    per_customer = Counter(r[0] for r in events.collect())
    per_email = Counter(r[0] for r in years.collect())
    assert n == sum(c * per_email[k] for k, c in per_customer.items())
    assert "SortMergeJoin" in plan
    assert "isSkewJoin=true" in plan or "skew=true" in plan
