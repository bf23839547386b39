"""Helpers for tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from texts; ids count from 1."""
    def build(texts, **columns):
        rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
