"""Test the corpus pipeline on known cases. The insult and email address are synthetic."""

import pytest

import corpus_pipeline
from ratewright.llm.queries import read_corpus_table
from ratewright.sources.workspace import materialize
from tests.llm.corpus import collect_as_multiset, make_documents, generate_text

CLEAN_DOC_IDS = set(range(40))
TOXIC_DOC_IDS = set(range(40, 50))
COPY, NEAR_COPY, QUOTING, PRIVATE, NULL = range(50, 55)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    benchmark_text = generate_text(500, 20)
    texts = [generate_text(i, 100) for i in sorted(CLEAN_DOC_IDS)]
    texts += [f"grobnix {generate_text(i, 100)} grobnix" for i in sorted(TOXIC_DOC_IDS)]
    texts += [
        texts[0],
        f"{texts[1]} more",
        f"{generate_text(60, 100)} {benchmark_text}",
        "ask ann@example.org",
        None,
    ]
    sources = ["web" if i % 3 else "books" for i in range(len(texts))]
    tables = {
        "documents": make_documents(spark, texts, source=sources).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(
            [(i, int(i in TOXIC_DOC_IDS)) for i in range(46)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{root}/full/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


def test_each_stage_affects_only_expected_documents(spark, folder):
    docs_df = read_corpus_table(spark, f"{folder}/full")
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(range(NULL + 1))
    dropped_ids_by_stage = [TOXIC_DOC_IDS, {COPY, NEAR_COPY}, {QUOTING}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, f"{folder}/full"), name),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    redacted_row = docs_df.filter(docs_df.doc_id == PRIVATE).first()
    assert (redacted_row.text, redacted_row.n_chars) == ("ask <EMAIL>", 11)

    mixed_df = corpus_pipeline.run(spark, f"{folder}/full")
    assert collect_as_multiset(mixed_df) == collect_as_multiset(
        corpus_pipeline.mix(spark, docs_df, f"{folder}/full")
    )
    word_count = sum(len((row.text or "").split()) for row in mixed_df.collect())
    assert word_count == pytest.approx(4002, abs=100)


def test_empty_tables_produce_empty_mix(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").collect() == []
