"""Document fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``EDGE_CASE_ROWS``, with extra columns that collide with the operators' internal column names."""
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'x' AS `{n}`" for n in COLLIDING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def given_docs(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
