"""Tests for parsing delivered CSV files. The malformed lines are synthetic test data."""

import math
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from ratewright.operators.deliveries import audit_files, parse_lines
from ratewright.operators.model_points import build_database_points, build_model_points
from ratewright.operators.scenarios import get_base_multiplier
from ratewright.operators.scoring import score
from ratewright.plans.ingestion import (
    build_model_point_file,
    load_new_claim_files,
    load_policy_files,
    price_delivered_book,
)
from ratewright.queries import deliveries
from ratewright.session import overridden
from ratewright.sources.schemas import (
    BIGINT,
    CLAIM_SCHEMA,
    DOUBLE,
    FILE_LINE_SCHEMA,
    INT,
    POLICY_SCHEMA,
    STRING,
    build_schema,
)
from ratewright.sources.store import VersionedStore
from ratewright.sources.tables import create_small_dataframe
from tests.books import make_policy
from tests.support import assert_same_rows, get_physical_plan

CLAIM_HEADER = "policy_id,claim_amount"
ALL_TYPES_SCHEMA = build_schema(id=BIGINT, age=INT, amount=DOUBLE, name=STRING)


def make_delivery_df(spark, **files):
    """Build a DataFrame of file lines from ``f<id>=[header, line, ...]`` keyword arguments."""
    rows = [
        (int(name[1:]), *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    return create_small_dataframe(spark, rows, FILE_LINE_SCHEMA)


def reference_split_line(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (state == "quoted")
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return []
        else:
            fields[-1] += char
            state = "bare"
    return [] if state == "quoted" else fields


def reference_parse_value(text, data_type):
    if text in ("", "NA", "NaN"):
        return None
    if data_type == STRING:
        return text
    if not re.fullmatch("[-+.eE0-9]+", text.strip(" ")) or math.isinf(float(text)):
        raise ValueError(text)
    if data_type == DOUBLE:
        return float(text)
    int_value = int(Decimal(text)) if float(text) else 0
    limit = 2 ** (31 if data_type == INT else 63)
    if not -limit <= int_value < limit:
        raise ValueError(text)
    return int_value


def reference_accepted_rows(lines_df, schema):
    rows, accepted = lines_df.collect(), []
    headers = {
        file_id: reference_split_line(text)
        for file_id, line_no, text in rows
        if line_no == 1
    }
    for file_id, line_no, text in rows:
        header, fields = headers.get(file_id, []), reference_split_line(text)
        if line_no != 1 and text and len(fields) == len(header):
            try:
                values = [
                    reference_parse_value(fields[header.index(c.name)], c.dataType)
                    for c in schema
                ]
            except ValueError:
                continue
            accepted.append((file_id, line_no, *values))
    return accepted


def collect_accepted_rows(lines_df, schema):
    parsed_df = parse_lines(lines_df, schema).select(
        "reason", "file_id", "line_no", *schema.names
    )
    return {row[1:] for row in parsed_df.collect() if row.reason is None}


def test_parse_lines_matches_reference_parser_on_random_input(spark):
    rng = random.Random(11)
    tokens = [
        *'0019..+-eE  ""',
        "12",
        "NA",
        "NaN",
        "x",
        ",",
        "é",
        "\t",
        "\n",
        "2147483648",
        "d",
    ]

    def generate_field():
        text = "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 3, 5])))
        return rng.choice([text, "7", "-1.5e1", '"' + text.replace('"', '""') + '"'])

    lines = [",".join(generate_field() for _ in range(4)) for _ in range(6000)]
    lines_df = make_delivery_df(spark, f1=["name,amount,age,id", *lines])
    expected = set(reference_accepted_rows(lines_df, ALL_TYPES_SCHEMA))
    assert (
        len(expected) > 1000
        and collect_accepted_rows(lines_df, ALL_TYPES_SCHEMA) == expected
    )


def test_integer_parsing_truncates_without_precision_loss(spark):
    cases = {
        "12.75": 12,
        "1.2e+01": 12,
        " -.9 ": 0,
        "+5.": 5,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807999E18": 2**63 - 1,
        "-9223372036854775808.5": -(2**63),
        "0." + "9" * 60: 0,
        "0" * 50 + "7": 7,
        "0.00000000000000000000000000123e29": 123,
        "0e99999999999": 0,
        "5e-99999999999": 0,
        "9223372036854775808": "rejected",
        "1e19": "rejected",
        "1e99999999999": "rejected",
        "１２": "rejected",
    }
    lines_df = make_delivery_df(
        spark, f1=[CLAIM_HEADER, *(f"{text},1" for text in cases)]
    )
    rows = parse_lines(lines_df, CLAIM_SCHEMA).sort("line_no").collect()
    assert (
        dict(zip(cases, ("rejected" if r.reason else r.policy_id for r in rows)))
        == cases
    )


def test_parse_lines_reports_rejection_reasons(spark):
    bad_lines = [
        '1,"2',
        '1,"2"x',
        "1",
        "1,2,3",
        "1,pending",
        "1,1e999",
        "1,Infinity",
        CLAIM_HEADER,
    ]
    lines_df = make_delivery_df(
        spark, f1=[CLAIM_HEADER, *bad_lines], f2=["policy_id,amount", "1,2"]
    )
    rows = parse_lines(lines_df, CLAIM_SCHEMA).sort("file_id", "line_no").collect()
    assert [row.reason for row in rows] == [
        *["broken_quoting"] * 2,
        *["field_count"] * 2,
        *["bad_number:claim_amount"] * 3,
        "bad_number:policy_id",
        "bad_header",
    ]


def test_parses_long_quoted_field_and_duplicate_column_name(spark):
    remark = '"' + 'a, ""b"" ' * 100_000 + '"'
    lines_df = make_delivery_df(
        spark, f1=['claim_amount,remark,"policy_id",policy_id', f"5,{remark},1,x"]
    )
    assert collect_accepted_rows(lines_df, CLAIM_SCHEMA) == {(1, 2, 1, 5.0)}


def test_every_file_is_audited(spark):
    files = {
        "f1": [CLAIM_HEADER, "1,2", "", "1,2"],
        "f2": [CLAIM_HEADER, "1,2", CLAIM_HEADER],
        "f3": [CLAIM_HEADER, ""],
        "f4": ["policy_id"],
        "f5": [CLAIM_HEADER, "1,2"],
    }
    lines_df = make_delivery_df(spark, **files).filter("file_id <> 5 OR line_no > 1")
    assert sorted(audit_files(lines_df, CLAIM_SCHEMA).collect()) == [
        (1, 2, 2, 0, "ok"),
        (2, 2, 1, 1, "has_rejects"),
        (3, 0, 0, 0, "empty"),
        (4, 0, 0, 0, "bad_header"),
        (5, 1, 0, 1, "bad_header"),
    ]


def test_delivery_queries_match_reference_parser(odd_book):
    spark = odd_book.spark
    data_dir = odd_book.data_dir
    policy_rows = reference_accepted_rows(odd_book["policy_file_lines"], POLICY_SCHEMA)
    claim_rows = reference_accepted_rows(odd_book["claim_file_lines"], CLAIM_SCHEMA)
    assert Counter(
        deliveries.ingest_policy_files(spark, data_dir).collect()
    ) == Counter(policy_rows)
    assert Counter(deliveries.ingest_claim_files(spark, data_dir).collect()) == Counter(
        claim_rows
    )

    audit_rows = (
        deliveries.delivery_audit(spark, data_dir)
        .filter("accepted_lines > 0")
        .collect()
    )
    file_keys = [("policies", row[0]) for row in policy_rows] + [
        ("claims", row[0]) for row in claim_rows
    ]
    assert {row[:2]: row.accepted_lines for row in audit_rows} == Counter(file_keys)

    expected_df = build_database_points(
        create_small_dataframe(spark, [row[2:] for row in policy_rows], POLICY_SCHEMA),
        create_small_dataframe(spark, [row[2:] for row in claim_rows], CLAIM_SCHEMA),
    )
    assert_same_rows(deliveries.model_point_file_build(spark, data_dir), expected_df)


def test_claim_file_load_is_idempotent(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    first_file = [CLAIM_HEADER, "1,10", "1,10", "oops"]
    load_new_claim_files(store, make_delivery_df(spark, f1=first_file))
    for _ in range(2):
        loaded_df = load_new_claim_files(
            store, make_delivery_df(spark, f1=first_file, f2=[CLAIM_HEADER, "2,20"])
        )
        assert sorted(loaded_df.collect()) == [
            (1, 2, 1, 10),
            (1, 3, 1, 10),
            (2, 2, 2, 20),
        ]
        assert store.read("claims_quarantine").collect() == [
            (1, 4, "oops", "field_count")
        ]


def test_policy_load_overwrites_previous_load(plain_book, tmp_path):
    store = VersionedStore(plain_book.spark, str(tmp_path))
    lines_df = plain_book["policy_file_lines"]
    assert load_policy_files(store, lines_df).count() > 0
    assert load_policy_files(store, lines_df.filter("line_no = 1")).count() == 0


def test_invalid_delivery_raises_and_preserves_existing_model_points(
    plain_book, tmp_path
):
    store = VersionedStore(plain_book.spark, str(tmp_path))
    policy_lines_df = plain_book["policy_file_lines"]
    points_df = build_model_point_file(
        store, policy_lines_df, plain_book["claim_file_lines"]
    )
    with pytest.raises(ValueError, match="no line was accepted"):
        build_model_point_file(
            store, policy_lines_df, make_delivery_df(plain_book.spark, f1=["id", "1"])
        )
    assert_same_rows(store.read("model_points"), points_df)
    assert [row.reason for row in store.read("book_claims_quarantine").collect()] == [
        "bad_header"
    ]


def test_header_join_does_not_shuffle_lines(plain_book):
    with overridden(plain_book.spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        parsed_df = parse_lines(plain_book["policy_file_lines"], POLICY_SCHEMA)
        assert "Exchange hashpartitioning" not in get_physical_plan(parsed_df)


def test_delivery_pricing_preserves_extra_columns(spark, tmp_path):
    header = ",".join(POLICY_SCHEMA.names)
    record = ",".join(str(make_policy(7)[n]) for n in POLICY_SCHEMA.names)
    policy_lines_df = make_delivery_df(
        spark,
        f1=[
            f"remark,{header},Frequency,remark",
            f'" a, ""b"" ",{record},own,x',
            f"NA,{record},,y",
        ],
        f2=[f"{header},Remark,a.b,", f"{record},é,dot,blank", "cut short"],
    )
    store = VersionedStore(spark, str(tmp_path))
    claim_lines_df = make_delivery_df(spark, f1=[CLAIM_HEADER, "7,9"])
    models = {"frequency": {}, "severity": {}, "pure_premium": {}}
    priced_df = price_delivered_book(
        store, policy_lines_df, claim_lines_df, models, 2.0
    )
    expected_columns = [
        "extra_columns",
        "extra_",
        "a.b",
        "remark",
        "extra_Frequency",
        "extra_Remark",
    ]
    assert priced_df.columns[-6:] == expected_columns
    assert {(row.file_id, row.line_no): row[-6:] for row in priced_df.collect()} == {
        (1, 2): (2, None, None, ' a, "b" ', "own", None),
        (1, 3): (2, None, None, None, None, None),
        (2, 2): (3, "blank", "dot", None, None, "é"),
    }
    assert priced_df.select(
        "claim_amount", "technical_premium"
    ).distinct().collect() == [(9, 2)]
    assert store.read("book_policies_quarantine").collect() == [
        (2, 3, "cut short", "field_count")
    ]


def test_delivered_book_pricing_matches_direct_scoring(odd_book):
    spark = odd_book.spark
    data_dir = odd_book.data_dir
    loaders = (deliveries.ingest_policy_files, deliveries.ingest_claim_files)
    input_dfs = (load(spark, data_dir) for load in loaders)
    multiplier = get_base_multiplier(odd_book["scenarios"])
    priced_df = deliveries.delivered_book_pricing(spark, data_dir)
    expected_df = score(build_model_points(*input_dfs), odd_book.models(), multiplier)
    assert_same_rows(
        priced_df.drop("extra_columns", "remark"),
        expected_df.select(priced_df.columns[:-2]),
    )
    assert not priced_df.filter("remark IS NOT NULL AND extra_columns = 1").isEmpty()
