"""Small document tables that the tests build, with the rows that real tables hold by accident."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts, or from ``(doc_id, text)`` pairs; extra columns clash with names used inside."""

    def make(texts, partitions: int = 3):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x", 7, "y") for i, t in rows]
        schema = DOCUMENTS + ", row string, epoch int, print string"
        return spark.createDataFrame(rows, schema).repartition(partitions, "doc_id")

    return make
