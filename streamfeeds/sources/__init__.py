"""Where the jobs read from: text logs, message topics and stored tables."""

from streamfeeds.sources.growing import stream_growing_lines
from streamfeeds.sources.tables import read_table
from streamfeeds.sources.text import read_lines, stream_line_table, stream_lines
from streamfeeds.sources.topics import read_kafka, read_topic_table, stream_topic_table

__all__ = [
    "read_kafka",
    "read_lines",
    "read_table",
    "read_topic_table",
    "stream_growing_lines",
    "stream_line_table",
    "stream_lines",
    "stream_topic_table",
]
