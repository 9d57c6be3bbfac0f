from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(*rows):
        full = [(*row, None, None)[:4] for row in rows]
        docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
        # Names that the operators use themselves must not get in the way.
        return docs.selectExpr("*", "'x' AS id", "1 AS n", "'y' AS kept", "'z' AS score")

    return build
