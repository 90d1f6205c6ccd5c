"""Customer profiles from the sorted-set change feed.

Each message is a JSON envelope of one sorted-set write; the first entry's
``element`` is a base64-encoded JSON member, such as a customer
``{"customerName":..,"email":..,"phone":..,"birthDay":"1961-04-17"}``.
The feed is insert-only: a second write of a customer is a second row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeeds.functions import as_text, decode_base64_text, first_element, parse_whole_json, text_before
from streamfeeds.schemas import CHANGE_ENVELOPE, CUSTOMER

_ENVELOPE_FIELDS = ("key", "value", "expiredType", "expiredValue", "existType", "ch", "incr")


def _envelopes(
    messages: DataFrame, col: str, fields: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Envelope fields as top-level columns, each message parsed once.

    Only ``fields`` are converted (all declared fields by default). The parsed
    struct is flattened with ``inline`` over a one-element array, so filters
    on the result stay above the parse instead of repeating it.
    """
    schema = CHANGE_ENVELOPE if fields is None else T.StructType([CHANGE_ENVELOPE[f] for f in fields])
    return messages.select(*keep, F.inline(parse_whole_json(as_text(col), schema)))


def _first_member(col: str = "zSetEntries") -> Column:
    return decode_base64_text(first_element(F.col(col)))


def parse_envelopes(messages: DataFrame, col: str = "value") -> DataFrame:
    """The declared envelope fields, with ``n_entries`` for the entry array.

    ``n_entries`` is the number of sorted-set entries, 0 for an empty array
    and null when the field is missing.
    """
    entries = F.col("zSetEntries")
    return _envelopes(messages, col).select(
        *_ENVELOPE_FIELDS,
        F.when(entries.isNotNull(), F.size(entries)).cast("int").alias("n_entries"),
    )


def first_members(messages: DataFrame, col: str = "value") -> DataFrame:
    """``key`` and the still-encoded first member as ``customer``."""
    return _envelopes(messages, col, ("key", "zSetEntries")).select(
        "key", first_element("zSetEntries").alias("customer")
    )


def decode_change_feed(messages: DataFrame, col: str = "value") -> DataFrame:
    """``key`` (still base64) and the decoded text of the first member as ``customer``.

    The member is null when there is no entry or it is not valid base64.
    """
    return first_members(messages, col).select("key", decode_base64_text("customer").alias("customer"))


def customer_records(
    messages: DataFrame, col: str = "value", keep: Sequence[str] = (), fields: Sequence[str] = ("birthDay", "email")
) -> DataFrame:
    """Chosen ``fields`` of the first member of every message, nulls kept, after
    the message's columns in ``keep``."""
    members = _envelopes(messages, col, ("zSetEntries",), keep)
    schema = T.StructType([CUSTOMER[name] for name in fields])
    return members.select(*keep, F.inline(parse_whole_json(_first_member(), schema)))


def customer_birth_years(messages: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``email`` and ``birthYear`` for each customer write with both fields,
    after the message's columns in ``keep``.

    ``birthYear`` is the text of ``birthDay`` before its first ``-`` (all of it
    when there is none); empty strings pass and no date check is made.

    The member is flattened with ``inline`` like the envelope, so the
    not-null filter sits above the parse and cannot repeat it.
    """
    records = customer_records(messages, col, keep)
    return records.where(F.col("birthDay").isNotNull() & F.col("email").isNotNull()).select(
        *keep, "email", text_before("birthDay", "-").alias("birthYear")
    )
