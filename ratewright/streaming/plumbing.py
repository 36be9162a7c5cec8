"""The file source and two exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratewright.session import overridden
from ratewright.sources.filesystem import FileSystem
from ratewright.sources.schemas import TABLE_SCHEMAS
from ratewright.sources.store import Transaction, VersionedStore


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamDestination:
    """The root directory for a stream's output and checkpoint, and its trigger settings.

    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.
    ``state_partitions`` overrides the session's shuffle partition count, which is usually sized
    for batch jobs on the whole book. It cannot be changed once the checkpoint is created.
    """

    root: str
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append ``df`` to a Parquet sink. Its metadata log hides files from failed batches."""
        writer = df.writeStream.format("parquet").option("path", f"{self.root}/rows")
        return self._start(df.sparkSession, writer.option("compression", "zstd"))

    def appended(self, spark: SparkSession) -> DataFrame:
        """Read all rows committed by ``append``."""
        return spark.read.parquet(f"{self.root}/rows")

    def commit_batches(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[Transaction, DataFrame], object],
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch in its own store transaction.

        The commit records the batch id to make writes idempotent: a batch replayed after a crash
        is not applied twice.
        """
        store = self.store(df.sparkSession)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            query_metadata = FileSystem(store.spark, self.root).read_text(
                f"{self._checkpoint}/metadata"
            )
            commit_metadata = store.latest().notes
            last_batch_id = commit_metadata.get("batch_id", -1)
            if (
                batch_id < last_batch_id
                or commit_metadata.get("stream", query_metadata) != query_metadata
            ):
                raise RuntimeError(
                    f"the results in {self.root} come from another checkpoint"
                )
            if batch_id == last_batch_id:
                # A replayed batch must still run so that stateful operators commit their state.
                batch.write.format("noop").mode("append").save()
                return
            with store.commit(stream=query_metadata, batch_id=batch_id) as txn:
                write_batch(txn, batch)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
        return self._start(df.sparkSession, writer)

    def store(self, spark: SparkSession) -> VersionedStore:
        """Return the store that ``commit_batches`` writes to."""
        return VersionedStore(spark, f"{self.root}/tables")

    @property
    def _checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_config = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        # A query captures the session config at start, so a temporary override is enough.
        with overridden(spark, shuffle_config if self.state_partitions else {}):
            return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint)
