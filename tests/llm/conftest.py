"""Small document tables that the tests build; all texts in them are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    """A function that makes a documents table, with a column whose name an operator also uses."""

    def make(rows):
        full = [(doc_id, text, "en", "src", None if text is None else len(text), "own") for doc_id, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, bucket string")

    return make
