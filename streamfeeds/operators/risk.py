"""Risk events from the risk topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeeds.functions import as_text, leading_date, parse_json, parse_whole_json, plain_number
from streamfeeds.schemas import RISK_EVENT

RISK_FIELDS = ("customer", "score", "riskDate")


def message_text(messages: DataFrame, col: str = "value") -> DataFrame:
    """Column ``value``: each message body read as UTF-8 text, unchanged."""
    return messages.select(as_text(col).alias("value"))


def decode_risk_events(
    messages: DataFrame,
    fields: Sequence[str] = RISK_FIELDS,
    col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per message with the chosen fields of the declared risk event.

    Null, empty or malformed messages give rows of nulls, which are kept.
    Only the chosen fields are converted; each field is read on its own, so
    leaving one out never changes another. The message's columns in ``keep``
    come first.

    The parsed struct is flattened with ``inline`` over a one-element array.
    A filter on the result (such as the not-null filter a join adds on its
    key) then stays above the parse instead of being pushed below it, where
    Catalyst would repeat the JSON parse once per predicate.
    """
    return messages.select(*keep, F.inline(risk_record(as_text(col), fields, whole=True)))


def risk_record(text: Column, fields: Sequence[str] = RISK_FIELDS, whole: bool = False) -> Column:
    """An array of one typed risk record, read from JSON text in one parse.

    With ``whole``, text after the object isn't allowed.
    """
    schema = T.StructType([RISK_EVENT[name] for name in fields])

    def typed(record: Column) -> Column:
        read = {"score": lambda c: plain_number(c, text, "score"), "riskDate": leading_date}
        return F.struct(*[read.get(name, lambda c: c)(record[name]).alias(name) for name in fields])

    return F.transform(parse_whole_json(text, schema) if whole else F.array(parse_json(text, schema)), typed)


#: An instant: date, time and zone.
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def scored_events(messages: DataFrame, keep: Sequence[str] = (), col: str = "value") -> DataFrame:
    """``customer``, ``score`` and ``scored_at`` of every message, after its columns in ``keep``.

    ``scored_at`` is the instant in riskDate; null if it lacks time or zone.
    """
    text = as_text(col)

    def typed(record: Column) -> Column:
        written = record["riskDate"]
        return F.struct(
            record["customer"].alias("customer"),
            plain_number(record["score"], text, "score").alias("score"),
            F.when(written.rlike(_INSTANT), written.try_cast("timestamp")).alias("scored_at"),
        )

    return messages.select(*keep, F.inline(F.transform(parse_whole_json(text, RISK_EVENT), typed)))


_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def number(text: str) -> Column:
    """A plain decimal number, else null."""
    return F.when(F.col(text).rlike(_NUMBER), F.col(text).cast("double"))
