"""Document fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from plumbline.session import small_frame
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with those the operators use."""
    docs = small_frame(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    ).repartition(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return small_frame(spark, [], "doc_id long, text string")


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    docs = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
