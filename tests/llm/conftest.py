"""Fixtures that build document DataFrames."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory for document DataFrames with three partitions and `CONFLICTING_COLUMNS`."""

    def make_documents(rows, schema=DOCUMENTS_SCHEMA):
        return (
            table(schema, rows)
            .repartition(3)
            .withColumns({c: lit(c) for c in CONFLICTING_COLUMNS})
        )

    return make_documents
