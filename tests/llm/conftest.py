from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents; ``text`` may be null, and there is one more column."""

    def build(rows):
        return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, score string")

    return build
