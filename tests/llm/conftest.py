"""Fixtures for the training-data operators."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def rng():
    return Random(7)


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for document DataFrames with extra columns to expose name collisions."""
    extra_cols = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    return (
        lambda rows: frame(DOCUMENTS_SCHEMA, *rows)
        .withColumns(extra_cols)
        .repartition(3)
    )
