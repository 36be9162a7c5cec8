"""Shared fixtures for the stored test corpus."""

import pytest

from ratewright.llm.queries import read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    return dict(read_corpus_table(spark, corpus_dir).select("doc_id", "text").collect())
