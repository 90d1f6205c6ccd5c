"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column`` expression, so it runs
inside the JVM (whole-stage code generation where Spark supports it) and works
the same on batch and streaming DataFrames.
"""

from streamfeeds.functions.encoding import as_text, decode_base64, decode_base64_text, first_element
from streamfeeds.functions.json import (
    is_json_object,
    json_object,
    leading_date,
    parse_json,
    parse_whole_json,
    plain_number,
    typed_field,
)
from streamfeeds.functions.text import contains, json_fragment, text_before

__all__ = [
    "as_text",
    "contains",
    "decode_base64",
    "decode_base64_text",
    "first_element",
    "json_fragment",
    "is_json_object",
    "json_object",
    "leading_date",
    "parse_json",
    "parse_whole_json",
    "plain_number",
    "text_before",
    "typed_field",
]
