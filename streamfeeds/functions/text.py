"""Text expressions over log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfeeds.functions._cols import ColumnOrName, to_col


def contains(col: ColumnOrName, needle: str) -> Column:
    """True where ``col`` holds ``needle`` as a literal, case-sensitive substring.

    Null text gives null, which filters and ``count_if`` treat as false.
    """
    return to_col(col).contains(F.lit(needle))


def json_fragment(col: ColumnOrName) -> Column:
    """The JSON object cut out of a log line.

    ``{`` followed by the text between the line's first and second ``{`` (or
    the end of the line when there is no second one). Null when the line has
    no ``{``. A nested object is therefore cut at its inner brace, and text
    after the closing brace stays; the JSON reader ignores such trailing text.
    The split is limited to three pieces so a long line is not cut further.
    """
    pieces = F.split(to_col(col), r"\{", 3)
    return F.concat(F.lit("{"), F.get(pieces, 1))


def text_before(col: ColumnOrName, separator: str) -> Column:
    """The text before the first ``separator``, or all of it when there is none."""
    return F.substring_index(to_col(col), separator, 1)
