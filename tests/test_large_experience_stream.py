"""Tests for streaming experience by area with large micro-batches."""

from ratewright.queries.duckdb_sql import build_duckdb_sql
from ratewright.sources import sizing
from ratewright.streaming.experience import read_area_experience, start_area_experience
from ratewright.streaming.plumbing import StreamDestination, read_stream
from tests.support import assert_same_rows, run_duckdb


def test_large_batches_are_bucketed_without_dropping_claims(
    odd_book, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 16 << 10)
    spark = odd_book.spark
    tables = ("policies", "claims")
    destination = StreamDestination(str(tmp_path / "out"))
    for batch_id in (0, 1):
        for table in tables:
            batch_df = odd_book[table].filter(
                f"monotonically_increasing_id() % 2 = {batch_id}"
            )
            batch_df.write.parquet(f"{tmp_path}/{table}/{batch_id}")
        streams = (read_stream(spark, f"{tmp_path}/{table}", table) for table in tables)
        start_area_experience(*streams, destination).awaitTermination()
    experience_df = read_area_experience(spark, destination)
    expected = run_duckdb(build_duckdb_sql("experience_by_area"), odd_book.data_dir)
    assert_same_rows(experience_df, expected.select(experience_df.columns))
    first_version = destination.store(spark).version(1)
    bucket_size = (
        sizing.get_input_size_bytes(first_version.read("last_batch"))
        / first_version.buckets["arrivals"][1]
    )
    assert bucket_size <= sizing.TASK_BYTES
