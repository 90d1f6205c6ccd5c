"""Declared record schemas.

The jobs never infer a schema: every JSON document is read with one of these,
so a missing field becomes null and an undeclared field is ignored. Field
names are matched exactly (``Customer`` is not ``customer``).
"""

from __future__ import annotations

from pyspark.sql import types as T

#: A risk event as published by the scoring service, e.g.
#: {"customer":"a@b.example","score":-3.5,"riskDate":"2026-03-05T17:05:34.350Z"}.
#: ``score`` is kept as text, and so is ``riskDate`` until its date is cut out.
RISK_EVENT = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("riskDate", T.StringType()),
    ]
)

#: One sorted-set write of the key-value store, as carried by the change feed.
#: ``key`` and every ``zSetEntries[].element`` are base64 text.
CHANGE_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("expiredType", T.StringType()),
        T.StructField("expiredValue", T.StringType()),
        T.StructField("existType", T.StringType()),
        T.StructField("ch", T.StringType()),
        T.StructField("incr", T.BooleanType()),
        # Entries stay text, so that a bad one doesn't spoil the others.
        T.StructField("zSetEntries", T.ArrayType(T.StringType())),
    ]
)

#: One entry of a write.
CHANGE_ENTRY = T.StructType([T.StructField("element", T.StringType())])

#: The customer member stored in the sorted set (only the fields the
#: jobs use; other members such as step sessions parse to nulls).
CUSTOMER = T.StructType(
    [
        T.StructField("birthDay", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("customerName", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

#: Row shape of a message topic as Spark's Kafka source delivers it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: One line of a log file.
LINE = T.StructType([T.StructField("value", T.StringType())])
