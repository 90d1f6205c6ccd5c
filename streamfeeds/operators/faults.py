"""Messages that can't be decoded, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeeds.functions import as_text, decode_base64, is_json_object, parse_whole_json, typed_field
from streamfeeds.schemas import CHANGE_ENVELOPE


def faulty_messages(messages: DataFrame, feed: str, members: bool = False) -> DataFrame:
    """The messages of ``feed`` with a fault: where they stand, the first ``reason``, and their value.

    With ``members``, each message also has to carry a JSON object in base64 as
    the element of its first entry.
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    read = messages
    reason = F.when(size == 0, "no value").when(~is_json_object(as_text("value")), "not json")
    if members:
        envelope = T.StructType([CHANGE_ENVELOPE["zSetEntries"]])
        entries = F.get(parse_whole_json(as_text("value"), envelope), 0)["zSetEntries"]
        read = read.withColumn("element", typed_field(F.get(entries, 0), "element", "STRING"))
        read = read.withColumn("member", decode_base64("element"))
        reason = (
            reason.when(F.col("element").isNull(), "no member")
            .when(F.col("member").isNull(), "bad base64")
            .when(~is_json_object(as_text("member")), "bad member")
        )
    # Flattened from an array, so that the filter doesn't parse everything again.
    told = read.select("topic", "partition", "offset", F.explode(F.array(reason)).alias("reason"), "value")
    return told.where("reason IS NOT NULL").select(F.lit(feed).alias("feed"), "*")
