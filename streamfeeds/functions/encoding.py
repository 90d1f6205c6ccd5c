"""Byte and base64 expressions for message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfeeds.functions._cols import ColumnOrName, to_col
from streamfeeds.functions.json import parse_json
from streamfeeds.schemas import CHANGE_ENTRY

# Standard base64 alphabet with '=' padding only at the end.
_PADDED_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def as_text(col: ColumnOrName) -> Column:
    """Message bytes read as UTF-8 text; null stays null."""
    return to_col(col).cast("string")


def decode_base64(col: ColumnOrName) -> Column:
    """Decode standard padded base64 to bytes.

    Null for null input and for text that is not valid padded base64 (such
    as ``a`` or ``aG!k=``), so one bad member never stops a job. Spark's own
    decoder also accepts unpadded input and embedded white space; the guard
    keeps only strictly padded text.
    """
    c = to_col(col)
    valid = c.rlike(_PADDED_BASE64) & (F.length(c) % 4 == 0)
    return F.when(valid, F.try_to_binary(c, F.lit("base64")))


def decode_base64_text(col: ColumnOrName) -> Column:
    """Decode standard padded base64 and read the bytes as UTF-8 text."""
    return decode_base64(col).cast("string")


def first_element(entries: ColumnOrName) -> Column:
    """``element`` of the first sorted-set entry, each given as JSON text; null when there is none."""
    return parse_json(F.get(to_col(entries), 0), CHANGE_ENTRY).getField("element")
