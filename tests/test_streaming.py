"""Test that streaming results match batch results across restarts and micro-batch replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ratewright.operators.scenarios import get_base_multiplier
from ratewright.queries.duckdb_sql import build_duckdb_sql
from ratewright.session import ROCKSDB_STATE_CONFIG, overridden
from ratewright.streaming import claims, experience, policies
from ratewright.streaming.plumbing import StreamDestination, read_stream
from tests.support import assert_same_rows, run_duckdb, to_pandas


@pytest.fixture
def feed(odd_book, tmp_path):
    """Return a runner that streams each table in three files, the last two after a restart.

    The first micro-batch is replayed to simulate a crash between the sink write and the
    checkpoint commit.
    """
    destination = StreamDestination(str(tmp_path / "out"), state_partitions=2)

    def write_input_file(name, part):
        table = pq.read_table(Path(odd_book.data_dir) / f"{name}.parquet")
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(table[part::3], tmp_path / name / f"{part}.parquet")

    def run(start_query, *table_names):
        def process_available_files():
            streams = [
                read_stream(odd_book.spark, str(tmp_path / t), t, 1)
                for t in table_names
            ]
            start_query(*streams, destination).awaitTermination()

        for name in table_names:
            write_input_file(name, 0)
        process_available_files()
        for commit_file in (tmp_path / "out/checkpoint/commits").iterdir():
            commit_file.unlink()
        process_available_files()
        for name in table_names:
            write_input_file(name, 1)
            write_input_file(name, 2)
            process_available_files()
        return destination

    return run


def test_policy_scoring_matches_batch(odd_book, feed):
    def start_query(policies_df, destination):
        multiplier = get_base_multiplier(odd_book["scenarios"])
        return policies.start_policy_scoring(
            policies_df, odd_book.models(), multiplier, destination
        )

    scored_df = feed(start_query, "policies").appended(odd_book.spark)
    assert_same_rows(scored_df, odd_book.priced().select(scored_df.columns))


@pytest.mark.parametrize(
    "state_store", [{}, ROCKSDB_STATE_CONFIG], ids=["heap", "disk"]
)
def test_claim_rollup_matches_batch(odd_book, feed, state_store):
    with overridden(odd_book.spark, state_store):
        totals_df = claims.read_claim_rollup(
            odd_book.spark, feed(claims.start_claim_rollup, "claims")
        )
    rollup_df = totals_df.selectExpr(
        "policy_id", "claim_rows", "net_amount AS claim_amount"
    )
    assert_same_rows(
        rollup_df, run_duckdb(build_duckdb_sql("claim_rollup"), odd_book.data_dir)
    )
    totals_pdf = to_pandas(totals_df)
    assert totals_pdf["capped_amount"].equals(totals_pdf["net_amount"].clip(0, 200_000))
    assert (
        totals_pdf["at_cap"].equals(totals_pdf["net_amount"] >= 200_000)
        and totals_pdf["at_cap"].any()
    )


def test_existing_output_rejects_new_checkpoint(spark, feed, tmp_path):
    destination = feed(claims.start_claim_rollup, "claims")
    shutil.copytree(f"{destination.root}/tables", tmp_path / "copy/tables")
    stream = read_stream(spark, str(tmp_path / "claims"), "claims")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        claims.start_claim_rollup(
            stream, StreamDestination(str(tmp_path / "copy"))
        ).awaitTermination()


def test_daily_claim_checks(odd_book, feed):
    def start_query(notices_df, destination):
        return claims.start_claim_checks(notices_df, odd_book["policies"], destination)

    checks = claims.read_claim_checks(
        odd_book.spark, feed(start_query, "late_claims")
    ).collect()
    known_policy_ids = {
        row.policy_id for row in odd_book["policies"].select("policy_id").collect()
    } - {None}
    flags_by_day = {}
    for notice in {
        row.notice_id: row for row in odd_book["late_claims"].collect()
    }.values():
        amount = float("nan") if notice.claim_amount is None else notice.claim_amount
        flags = (
            1,
            notice.policy_id not in known_policy_ids,
            amount != amount,
            amount < 0,
            amount > 200_000,
        )
        flags_by_day.setdefault(
            notice.reported_at and notice.reported_at.date(), []
        ).append(flags)
    expected = {
        day: tuple(map(sum, zip(*flags))) for day, flags in flags_by_day.items()
    }
    assert {row.report_day: row[1:] for row in checks} == expected


def test_area_experience_handles_claims_arriving_before_and_after_policies(
    odd_book, feed
):
    destination = feed(experience.start_area_experience, "policies", "claims")
    expected = run_duckdb(build_duckdb_sql("experience_by_area"), odd_book.data_dir)
    result_df = experience.read_area_experience(odd_book.spark, destination)
    assert_same_rows(result_df, expected.drop_columns("sort_position"))
