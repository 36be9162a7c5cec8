"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ratewright.operators import joins
from ratewright.queries.book import Book
from ratewright.session import create_local_session, overridden
from ratewright.sources import sizing
from tests.books import write_empty_book, write_edge_case_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        2,
        {
            # Use two threads and allow one retry per task.
            "spark.master": "local[2,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-Xmn384m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plain_book(spark, data_root) -> Book:
    return Book(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def odd_book(spark, data_root, tmp_path_factory) -> Book:
    return Book(
        spark,
        write_edge_case_book(data_root / "sf0.001", tmp_path_factory.mktemp("odd")),
    )


@pytest.fixture(scope="session")
def empty_book(spark, data_root, tmp_path_factory) -> Book:
    return Book(
        spark, write_empty_book(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-dataset code paths for every stored table."""
    monkeypatch.setattr(sizing, "LARGE_BYTES", 1)
    monkeypatch.setattr(joins, "MIN_SIFTED_BYTES", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
