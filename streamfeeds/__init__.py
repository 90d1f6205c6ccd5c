"""streamfeeds: Spark jobs that turn raw logs and message feeds into joined records.

Layers:

- ``functions``: column expressions (JSON parsing, base64, text cutting).
- ``sources``: log text, message topics (Kafka or stored tables), tables.
- ``operators``: DataFrame transforms that work on batch and streaming input.
- ``streaming``: sinks and a run-to-completion helper.
- ``plans``: the ready-to-run jobs over the stored feeds.
"""

__version__ = "0.1.0"
