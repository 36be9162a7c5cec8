"""Test all operators on empty tables, duplicate rows, null IDs and conflicting column names."""

import os
from collections import Counter

import pytest

from ratewright.llm.decontamination import find_contamination, remove_contaminated
from ratewright.llm.fingerprints import fingerprint_documents
from ratewright.llm.language_model import (
    count_words,
    score_ppm,
    score_unigrams,
    train_ppm,
)
from ratewright.llm.lexicon import Lexicon
from ratewright.llm.mixing import allocate_budget, mix_sources, assign_cyclic_weights
from ratewright.llm.near_duplicates import group_near_duplicates, remove_near_duplicates
from ratewright.llm.personal_data import find_personal_data, redact_personal_data
from ratewright.llm.queries import TOKENIZER_FILENAME
from ratewright.llm.secret_scan import find_secrets
from ratewright.llm.token_counts import count_prefix_tokens
from ratewright.llm.toxicity import remove_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_multiset,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LEXICON = Lexicon({"idiot": 2.0})


def make_benchmark_df(df):
    return df.sparkSession.sql("SELECT 1L AS item_id, 'found in no document' AS text")


def get_tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


REPORT_TRANSFORMS = {
    "personal_data": find_personal_data,
    "ppm": lambda df: score_ppm(df, train_ppm(df), broadcast_keys=0),
    "unigrams": lambda df: score_unigrams(df, count_words(df), broadcast_keys=0),
    "near_duplicates": group_near_duplicates,
    "mixing": lambda df: allocate_budget(df, assign_cyclic_weights(df, [1])),
    "token_counts": lambda df: count_prefix_tokens(df, get_tokenizer_path()),
    "toxicity": lambda df: score_toxicity(df, LEXICON),
    "fingerprints": fingerprint_documents,
    "secrets": find_secrets,
    "decontamination": lambda df: find_contamination(df, make_benchmark_df(df)),
}
FILTER_TRANSFORMS = {
    "toxicity": lambda df: remove_toxic(df, LEXICON),
    "near_duplicates": remove_near_duplicates,
    "decontamination": lambda df: remove_contaminated(df, make_benchmark_df(df)),
    "personal_data": redact_personal_data,
    "mixing": lambda df: mix_sources(df, assign_cyclic_weights(df, [1])).drop("epoch"),
}


@pytest.mark.parametrize("name", REPORT_TRANSFORMS)
def test_report_returns_one_row_per_input_row(spark, name):
    ids = [1, 1, 1, None, None, 2]
    texts = ["a b", "a b", "c", "a b", None, ""]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, ids, source=[None] * len(ids))
    )
    report = REPORT_TRANSFORMS[name](docs_df).collect()
    assert Counter(row.doc_id for row in report) == Counter(ids)
    assert max(Counter(repr(row) for row in report if row.doc_id == 1).values()) >= 2
    assert REPORT_TRANSFORMS[name](docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("name", FILTER_TRANSFORMS)
def test_filter_returns_clean_rows_unchanged(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    ids = [None, *range(1, len(texts))]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, ids, source=[None] * len(texts))
    )
    filtered_df = FILTER_TRANSFORMS[name](docs_df)
    assert (filtered_df.dtypes, collect_as_multiset(filtered_df)) == (
        docs_df.dtypes,
        collect_as_multiset(docs_df),
    )
    assert FILTER_TRANSFORMS[name](docs_df.limit(0)).collect() == []
