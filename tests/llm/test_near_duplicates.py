"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from ratewright.llm import near_duplicates
from ratewright.llm.components import connected_components
from ratewright.llm.near_duplicates import (
    TILE_BYTES,
    group_near_duplicates,
    remove_near_duplicates,
)
from ratewright.llm.queries import near_duplicate_report
from ratewright.llm.shingles import SimilarityConfig
from ratewright.sources.workspace import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_multiset,
    make_documents,
    collect_sorted_by_id,
    reference_tokenize,
    generate_text,
    generate_words,
)


def brute_force_near_duplicates(texts, shingle_size):
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        tokens = reference_tokenize(text)
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = {
                i: low if label == high else label for i, label in component.items()
            }
    return [(i, len(shingles[i]), component[i], component[i] == i) for i in shingles]


def make_edge_case_texts():
    """Build near-threshold variants, an overlap chain, boilerplate, duplicates and short texts."""
    rng = random.Random(4)
    base_words = generate_words(0, 120)
    chain_words = generate_words(1, 400)
    variants = []
    for seed in range(150):
        edits = dict(
            zip(rng.sample(range(120), rng.randint(1, 4)), generate_words(seed + 9, 4))
        )
        variants.append(
            " ".join(edits.get(i, word) for i, word in enumerate(base_words))
        )
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 240, 8)]
    boilerplate = [
        f"{generate_text(2, 70)} {generate_text(seed + 200, seed)}"
        for seed in range(1, 40)
    ]
    short_texts = ["a b", "A  b\n", "b a", "a b c d e", "É", "é", "x " * 50, "x " * 60]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        *boilerplate,
        *short_texts,
        *[generate_text(3, 30)] * 50,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 30_000])
def test_groups_match_brute_force_at_any_tile_size(spark, tile_bytes):
    texts = make_edge_case_texts()
    rows = collect_sorted_by_id(
        group_near_duplicates(make_documents(spark, texts), tile_bytes=tile_bytes)
    )
    assert rows == brute_force_near_duplicates(dict(enumerate(texts)), 5)


def test_templated_documents_do_not_form_large_candidate_groups(spark, monkeypatch):
    def link_with_size_check(
        candidates, similarity, original_link=near_duplicates._link_meeting
    ):
        assert candidates.num_rows < 50
        return original_link(candidates, similarity)

    monkeypatch.setattr(near_duplicates, "_link_meeting", link_with_size_check)
    texts = [
        f"{generate_text(0, 150)} {generate_text(seed, 50)}" for seed in range(1, 2000)
    ]
    duplicates_df = group_near_duplicates(
        make_documents(spark, [*texts, f"{texts[7]} more"])
    ).filter("NOT kept")
    assert [(row.doc_id, row.component_id) for row in duplicates_df.collect()] == [
        (len(texts), 7)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(5, 200_000)
    texts = ["a b c d", "a b c d e", "k l m", "k l m n"]
    texts += [long_text, f"{long_text} end", long_text + generate_text(6, 100_000)]
    ids = [2**62 + i for i in range(len(texts))]
    rows = collect_sorted_by_id(
        group_near_duplicates(
            make_documents(spark, texts[:4], ids[:4]), SimilarityConfig(1)
        )
    )
    rows += collect_sorted_by_id(
        group_near_duplicates(make_documents(spark, texts[4:], ids[4:]))
    )
    assert [row.component_id - 2**62 for row in rows] == [0, 0, 2, 3, 4, 4, 6]


def test_removes_duplicate_rows_but_keeps_all_null_ids(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    ids = [1, 1, 2, None, None, 1, 3, 4]
    texts = [first] * 5 + [second, None, None]
    expected = {
        (1, first): 1,
        (None, first): 2,
        (1, second): 1,
        (3, None): 1,
        (4, None): 1,
    }
    assert (
        collect_as_multiset(remove_near_duplicates(make_documents(spark, texts, ids)))
        == expected
    )


def test_rejects_sketch_too_small_for_threshold():
    assert SimilarityConfig().min_matches == 30
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=10)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    with scratch_tables(spark, "test") as materialize:
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long"), materialize
        ).collect()
    assert dict(components) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 200), 100
    )


def test_report_matches_brute_force_on_stored_corpus(spark, corpus_dir, corpus_texts):
    assert collect_sorted_by_id(
        near_duplicate_report(spark, corpus_dir)
    ) == brute_force_near_duplicates(corpus_texts, 4)
