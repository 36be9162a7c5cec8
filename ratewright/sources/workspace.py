"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratewright.session import overridden
from ratewright.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, so sorted ids take very little space.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# A step's shuffle files are never read again once its output is materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, use a temporary directory in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewright-"))
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique checkpoint subdirectory that lasts until the application exits."""
    work_dir = f"{get_checkpoint_dir(spark)}/ratewright-{purpose}-{uuid.uuid4().hex}"
    FileSystem(spark, work_dir).create_temporary_folder(work_dir)
    return work_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a work directory and return a DataFrame that reads it back.

    This truncates the lineage: after executor loss, Spark rereads these files, not the source data.
    """
    return _read_materialized(df, f"{create_work_dir(df.sparkSession, purpose)}/rows")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary work directory that is deleted when the context exits.

    The directory is always newly created, and nothing outside it is deleted.
    """
    work_dir = create_work_dir(spark, purpose)
    try:
        with overridden(spark, _SHUFFLE_CLEANUP_CONFIG):
            yield work_dir
    finally:
        FileSystem(spark, work_dir).remove_temporary_folder(work_dir)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that writes its tables to a ``scratch_folder``."""
    with scratch_folder(spark, purpose) as work_dir:
        yield lambda df: _read_materialized(df, f"{work_dir}/{uuid.uuid4().hex}")


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
