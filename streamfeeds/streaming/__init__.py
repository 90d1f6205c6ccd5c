"""Starting, sinking and restarting streaming queries."""

from streamfeeds.streaming.dealing import Deal, deal_keys
from streamfeeds.streaming.runs import join_state, run_to_table, small_files
from streamfeeds.streaming.sinks import (
    batch_writer,
    write_batches,
    write_console,
    write_kafka,
    write_table,
)

__all__ = [
    "Deal",
    "batch_writer",
    "deal_keys",
    "join_state",
    "run_to_table",
    "small_files",
    "write_batches",
    "write_console",
    "write_kafka",
    "write_table",
]
