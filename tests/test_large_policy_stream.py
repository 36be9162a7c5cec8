"""Tests that streaming scoring output is clustered by prediction."""

import pyarrow.parquet as pq

from ratewright.streaming.plumbing import StreamDestination, read_stream
from ratewright.streaming.policies import start_policy_scoring
from tests.books import policies, make_policy


def test_batch_output_is_sorted_by_premium(spark, tmp_path):
    policies_df = policies(
        spark,
        *(make_policy(policy_id, density=policy_id % 3) for policy_id in range(30))
    )
    policies_df.write.parquet(str(tmp_path / "inbox"))
    models = {"frequency": {"log_density": 1}, "severity": {}, "pure_premium": {}}
    stream_df = read_stream(spark, str(tmp_path / "inbox"), "policies")
    start_policy_scoring(
        stream_df, models, 1.0, StreamDestination(str(tmp_path))
    ).awaitTermination()
    (output_file,) = tmp_path.glob("rows/*.parquet")
    premiums = pq.read_table(output_file)["selected_pure_premium"].to_pylist()
    assert len(premiums) == 30 and premiums == sorted(premiums)
