"""Tests for the versioned store, keyed tables, working directories and file formats."""

import csv
import json
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from ratewright.functions.literals import literal
from ratewright.session import overridden
from ratewright.sources import store as store_module
from ratewright.sources.filesystem import FileSystem
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.model_store import load_models
from ratewright.sources.schemas import (
    CLAIM_SCHEMA,
    DOUBLE,
    STORED_MODEL_SCHEMA,
    STRING,
    build_schema,
)
from ratewright.sources.store import ConcurrentCommitError, VersionedStore
from ratewright.sources.tables import create_small_dataframe
from ratewright.sources.text_files import (
    read_csv,
    read_extract,
    read_json_object,
    write_csv,
    write_json_object,
)
from ratewright.sources.workspace import materialize, scratch_tables, get_checkpoint_dir
from tests.books import EDGE_CASE_STRINGS, claims
from tests.support import assert_same_rows

TEXT_AND_NUMBER_SCHEMA = build_schema(text=STRING, number=DOUBLE)


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path / "store with spaces"))


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_aborted_commit_leaves_store_unchanged(spark, store):
    store.replace("claims", claims(spark, (1, 10)))
    with pytest.raises(InterruptedError), store.commit(note="unfinished") as txn:
        txn.replace("claims", claims(spark, (2, 20)))
        txn.append("more", claims(spark, (3, 30)))
        raise InterruptedError
    assert store.read("claims").collect() == [(1, 10)]
    assert "more" not in store.latest() and store.latest().notes == {}


def test_readers_have_snapshot_isolation(spark, store):
    snapshot_df = store.replace("claims", claims(spark, (1, 10)))
    store.replace("claims", claims(spark, (2, 20)))
    assert (snapshot_df.collect(), store.read("claims").collect()) == (
        [(1, 10)],
        [(2, 20)],
    )


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.commit() as txn:
        txn.replace("claims", claims(spark, (1, 10)))
        store.replace("claims", claims(spark, (2, 20)))
    assert store.read("claims").collect() == [(2, 20)]


def test_ignores_unrelated_files_in_commit_log(spark, store, tmp_path):
    store.replace("claims", claims(spark, (1, 10)))
    for name in (".DS_Store", "000009.json.bak"):
        (tmp_path / "store with spaces/_commits" / name).write_text("stray")
    assert store.read("claims").collect() == [(1, 10)]
    store.replace("claims", claims(spark, (2, 20)))
    assert (store.latest().number, store.read("claims").collect()) == (2, [(2, 20)])


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="'claims'"):
        store.read("claims")


def test_upserts_and_deletes_survive_delta_merge_and_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    table = KeyedTable("losses")
    with store.commit() as txn:
        table.create(txn, claims(spark, (1, 1), (1, 2), (2, 3), (3, 4), (None, 5)))
    updates = [
        ([(1, 10)], [2]),
        ([(2, 20), (2, 20)], [3]),
        ([(4, 40)], []),
        ([(1, 11)], [4]),
    ]
    for upserts, deleted_keys in updates:
        with store.commit() as txn:
            table.update(
                txn,
                claims(spark, *upserts),
                claims(spark, *((key, 0) for key in deleted_keys)),
            )
    expected_df = claims(spark, (1, 11), (2, 20), (2, 20), (None, 5))
    assert_same_rows(table.read(store.latest()), expected_df)
    assert len(store.latest().paths("losses_changes")) == 2

    with store.commit() as txn:
        table.compact(txn)
    assert_same_rows(store.read("losses"), expected_df)
    assert "losses_changes" not in store.latest()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(claims(spark, (1, 10)), "test").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    with scratch_tables(spark, "test") as materialize_scratch:
        (file,) = materialize_scratch(claims(spark, (1, 10))).inputFiles()
        assert FileSystem(spark, file).exists(file)
    FileSystem(spark, file).remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists() and not FileSystem(spark, file).exists(file)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", None))


@pytest.mark.parametrize("read", [read_csv, read_extract])
def test_csv_round_trip(spark, tmp_path, read):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        'end\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        "2-5",
        "x" * 9999,
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -math.inf]
    df = create_small_dataframe(
        spark, [(t, n) for t in texts for n in numbers], TEXT_AND_NUMBER_SCHEMA
    )
    write_csv(df, str(tmp_path / "rows"))
    actual = read(spark, str(tmp_path / "rows"), TEXT_AND_NUMBER_SCHEMA).collect()
    assert sorted(actual, key=repr) == sorted(df.collect(), key=repr)


def test_read_extract_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text(
        '"","ClaimAmount",IDpol\n1,NA,1e+05\n2, 3.5 ,12.75\n3,"",9007199254740993\n'
    )
    expected = [(100_000, None), (12, 3.5), (2**53 + 1, None)]
    assert read_extract(spark, str(path), CLAIM_SCHEMA).collect() == expected


def test_read_extract_splits_large_file_into_partitions(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text("policy_id,claim_amount\n" + '"1","2.5"\n' * 1000)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_extract(spark, str(path), CLAIM_SCHEMA)
        assert df.rdd.getNumPartitions() > 1 and df.collect() == [(1, 2.5)] * 1000


@pytest.mark.parametrize("files", [1, 2, 9])
@pytest.mark.parametrize(
    "text", ["\n1,A\r\n2,A\r\n", "\r\n1,A\n2,A\r\n", "\n1,A\n \n2,A"]
)
def test_read_extract_values_are_independent_of_file_count(
    spark, tmp_path, text, files
):
    for file_index in range(files):
        (tmp_path / f"{file_index}.csv").write_bytes(f"number,text{text}".encode())
    rows = read_extract(spark, str(tmp_path), TEXT_AND_NUMBER_SCHEMA).collect()
    assert sorted(rows) == [("A", 1)] * files + [("A", 2)] * files


@pytest.mark.parametrize(
    "text, message",
    [
        ("policy_id\n1\n", "lacks the columns claim_amount"),
        ("policy_id,claim_amount\n1,pending\n", "pending"),
        ("policy_id,claim_amount\n1,2,3\n", "claims.csv"),
        ("policy_id,claim_amount,note\r1,2,x\r", "LF or CRLF"),
    ],
)
def test_read_extract_rejects_malformed_input(spark, tmp_path, text, message):
    (tmp_path / "claims.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_extract(spark, str(tmp_path / "claims.csv"), CLAIM_SCHEMA).collect()


def test_json_object_round_trip_preserves_nulls(spark, tmp_path):
    output_dir = str(tmp_path / "summary")
    write_json_object(
        create_small_dataframe(spark, [("€", None)], TEXT_AND_NUMBER_SCHEMA), output_dir
    )
    (file,) = Path(output_dir).glob("*.json")
    assert json.loads(file.read_text()) == {"text": "€", "number": None}
    assert read_json_object(spark, output_dir, TEXT_AND_NUMBER_SCHEMA).collect() == [
        ("€", None)
    ]


def test_sql_literal_round_trip(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "it's",
        -3,
        2**40,
        0.1,
        -1e-300,
        math.inf,
        [[1.5], [-2.0]],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_load_models_filters_by_version_and_known_terms(spark):
    rows = [
        ("current", "frequency", "area=A", 0.5),
        ("current", "frequency", "area=a", 1.0),
        ("current", "severity", "intercept", math.nan),
        ("current", "other", "intercept", 2.0),
        ("Current", "frequency", "intercept", 3.0),
    ]
    models = load_models(create_small_dataframe(spark, rows, STORED_MODEL_SCHEMA))
    assert models == {"frequency": {"area=A": 0.5}, "severity": {}, "pure_premium": {}}
    with pytest.raises(ValueError, match="more than one coefficient"):
        load_models(create_small_dataframe(spark, rows * 2, STORED_MODEL_SCHEMA))
