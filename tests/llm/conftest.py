"""Fixture for building document DataFrames."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CLASHING_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(frame):
    """Build DataFrames from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to expose name collisions."""

    def make_documents(rows):
        padded_rows = [
            (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None)
            for row in rows
        ]
        extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
        return frame(DOCUMENTS_SCHEMA, *padded_rows).select("*", *extra_columns)

    return make_documents
