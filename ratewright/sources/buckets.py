"""Bucketed Parquet directories that can be joined on the bucket key without being shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.functions.literals import literal
from ratewright.operators.joins import look_up
from ratewright.sources.workspace import COMPACT_PARQUET_OPTIONS

# Adds columns derived from other columns in the same row.
DataFrameTransform = Callable[[DataFrame], DataFrame]


class BucketSpec(NamedTuple):
    """The bucket key and bucket count shared by all directories of a table."""

    key: str
    number: int

    @classmethod
    def for_session(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition, a count sized for the full portfolio."""
        return cls(key, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write(
        self, df: DataFrame, path: str, add_columns: DataFrameTransform = lambda df: df
    ) -> None:
        """Write ``df`` to a new bucketed directory. Skewed buckets are split across tasks."""
        rebalanced_df = add_columns(df.hint("rebalance", self.number, self.key))
        writer = rebalanced_df.write.options(**COMPACT_PARQUET_OPTIONS).bucketBy(
            self.number, self.key
        )
        with _temporary_table_name(df.sparkSession) as table:
            writer.sortBy(self.key).saveAsTable(table, format="parquet", path=path)

    def join(
        self, paths: Sequence[str], schema: StructType, other: DataFrame, how: str
    ) -> DataFrame:
        """Join each directory to ``other`` and union the results.

        ``how`` must be a join type that evaluates each stored row independently.
        """
        bucketed_dfs = (self._read(other.sparkSession, path, schema) for path in paths)
        joined_df = reduce(
            DataFrame.union, (look_up(df, other, how, self.key) for df in bucketed_dfs)
        )
        return joined_df.select(*dict.fromkeys([*schema.names, *joined_df.columns]))

    def _read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) INTO {self.number} BUCKETS LOCATION {literal(path)}"""
            )
            return spark.table(table).select(*schema.names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark only supports bucketing through catalog tables. Dropping an external table does not
    affect its files or any query plans that already reference them.
    """
    name = f"ratewright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
