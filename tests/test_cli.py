import pytest

from ratewright.cli import build_parser
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.store import VersionedStore
from tests.books import make_policy


def run_cli_job(spark, *arguments):
    options = build_parser().parse_args([str(argument) for argument in arguments])
    return options.job(spark, options)


@pytest.mark.parametrize("name", ["claim_rollup", "model_points"])
def test_query_result_is_saved_under_query_name(plain_book, tmp_path, name):
    result_df = run_cli_job(
        plain_book.spark, "query", name, plain_book.data_dir, "--out", tmp_path
    )
    assert (
        VersionedStore(plain_book.spark, str(tmp_path)).read(name).count()
        == result_df.count()
        > 0
    )


def test_ingest_reads_directories_and_quarantines_malformed_rows(spark, tmp_path):
    record = ",".join(str(make_policy(1)[name]) for name in POLICY_SCHEMA.names)
    csv_by_table = {
        "policies": f"{','.join(POLICY_SCHEMA.names)}\n{record}\n",
        "claims": "claim_amount,policy_id\n250,1.0\ncut short\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "broker.csv").write_text(text)
    model_points_df = run_cli_job(
        spark, "ingest", tmp_path / "policies", tmp_path / "claims", tmp_path / "out"
    )
    assert model_points_df.select("policy_id", "claim_amount").collect() == [(1, 250)]
    (rejected,) = (
        VersionedStore(spark, str(tmp_path / "out"))
        .read("book_claims_quarantine")
        .collect()
    )
    assert (rejected.file_name, rejected.line_no) == ("broker.csv", 3)


def test_rejects_invalid_sample_size_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["pricing-run", "anywhere", "--sample-size", "most"])
    assert "positive integer or 'full'" in capsys.readouterr().err
