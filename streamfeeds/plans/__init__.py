"""Ready-to-run jobs over the stored feeds.

Each job takes a session and the folder holding the tables
(``app_log_lines``, ``risk_topic``, ``change_topic``, ``documents``) and
returns a DataFrame. Streaming jobs run their stream over everything stored,
into a table that commits once per batch, and return that table.
"""
