"""Fixtures for the edge-case and empty document corpora."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeshape.llm.queries import read_documents
from tests.llm.corpus import as_table, generate_edge_case_documents, write_source


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return as_table(generate_edge_case_documents()).to_pylist()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory, odd_rows: list[dict]) -> str:
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in [*range(120), 4]] + [
        {"toxic": 1},
        {"doc_id": 5},
    ]
    return write_source(
        tmp_path_factory.mktemp("odd"), documents=odd_rows, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("none"))


@pytest.fixture
def odd(spark: SparkSession, odd_corpus: str) -> DataFrame:
    return read_documents(spark, odd_corpus)
