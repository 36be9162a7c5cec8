"""Partition sizing that keeps the data per task stable as the input grows.

A policy takes about ten bytes in Parquet, so Spark's default 128 MB scan partition holds over ten
million policies: too many to sort or aggregate by id in memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from ratewright.session import overridden
from ratewright.sources.filesystem import FileSystem
from ratewright.sources.workspace import COMPACT_PARQUET_OPTIONS, materialize

# Inputs smaller than this many bytes need no tuning.
LARGE_BYTES = 4 << 20

# Target on-disk bytes per task.
TASK_BYTES = 12 << 20

# Target input bytes per partition directory. A write task keeps a file open in each directory, so
# their number is capped at MAX_GROUPS, beyond which the directories grow instead.
GROUP_BYTES = 4 << 20
MAX_GROUPS = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``."""
    files_by_dir: dict[str, list[str]] = {}
    for file in rows.inputFiles():
        files_by_dir.setdefault(file.rpartition("/")[0], []).append(file)
    return sum(
        FileSystem(rows.sparkSession, path).total_size(files)
        for path, files in files_by_dir.items()
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` total at least ``LARGE_BYTES``."""
    return get_input_size_bytes(rows) >= LARGE_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune partitioning so that task count, not task size, scales with ``rows``."""
    spark = rows.sparkSession
    size = get_input_size_bytes(rows)
    settings = {
        _SHUFFLE_PARTITIONS_KEY: str(
            max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                math.ceil(size / TASK_BYTES),
            )
        ),
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.files.openCostInBytes": str(TASK_BYTES // 64),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
    }
    with overridden(spark, settings if size >= LARGE_BYTES else {}):
        yield


def compute_with_sized_partitions(report_df: DataFrame) -> DataFrame:
    """Materialize a small report under ``sized_for`` if its input is large; otherwise keep it lazy."""
    if not is_large(report_df):
        return report_df
    with sized_for(report_df):
        return materialize(report_df, "report")


@contextmanager
def stored_in_groups(
    rows: DataFrame, path: str, key: Column | None = None
) -> Iterator[DataFrame]:
    """Write ``rows`` to the new directory ``path`` and yield a DataFrame that reads them back.

    Large tables are partitioned into subdirectories by a hash of ``key``, and each task reads from
    only one. Each task therefore gets few distinct keys with many rows per key, without a shuffle.
    """
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema)
    num_groups = min(math.ceil(get_input_size_bytes(rows) / GROUP_BYTES), MAX_GROUPS)
    if key is None or num_groups < 2:
        rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
        yield reader.parquet(path)
        return
    with_group_df = rows.withColumn("_group", pmod(F.hash(key), lit(num_groups)))
    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_groups + 1)}
    ):
        with_group_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            path, partitionBy="_group"
        )
    names = sorted(FileSystem(spark, path).names_in(path))
    partition_dirs = [
        f"{path}/{name}" for name in names if name.startswith("_group=")
    ] or [path]
    # Spark would otherwise split every directory into as many tasks as there are cores.
    tasks_per_dir = math.ceil(
        spark.sparkContext.defaultParallelism / len(partition_dirs)
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": str(tasks_per_dir)}):
        yield reduce(DataFrame.union, map(reader.parquet, partition_dirs))
