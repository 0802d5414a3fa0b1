import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    near_duplicate_components,
    generate_text,
)
from tillcast.llm import near_duplicates, queries
from tillcast.llm.components import connected_components
from tillcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillcast.llm.set_sketch import estimate_jaccard, merge_sketches, sketch_sets
from tillcast.session import create_local_dataframe


def build_sketches(*sets):
    return sketch_sets(
        np.concatenate(sets),
        np.repeat(np.arange(len(sets)), list(map(len, sets))),
        len(sets),
    )


def elements(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def assert_matches_brute_force(result_df, texts, shingle_size):
    actual = collect_by_doc_id(result_df)
    assert {
        doc_id: row[1:3] for doc_id, row in actual.items()
    } == near_duplicate_components(texts, shingle_size)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual.values())


def test_merged_sketches_equal_the_sketch_of_the_union():
    pool = elements(0, 50_000)
    sketches = build_sketches(pool[:1], pool[:300], pool[200:], pool[:0])
    assert np.array_equal(merge_sketches(sketches), build_sketches(pool)[0])
    assert np.array_equal(merge_sketches(sketches[:2]), build_sketches(pool[:300])[0])
    assert sketches[0].all() and not sketches[3].any()


@pytest.mark.parametrize(
    "n_first, n_second, n_common",
    [(9, 9, 8), (500, 400, 400), (3000, 1000, 500), (5, 5, 0)],
)
def test_jaccard_estimate_is_unbiased_and_at_least_as_precise_as_minhash(
    n_first, n_second, n_common
):
    pools = [elements(seed, n_first + n_second - n_common) for seed in range(200)]
    first, second = (
        build_sketches(*(pool[subset] for pool in pools))
        for subset in (slice(n_first), slice(-n_second, None))
    )
    exact_jaccard = n_common / len(pools[0])
    estimates = estimate_jaccard(
        first, second, np.full(200, n_first), np.full(200, n_second)
    )
    assert (first == second).mean() == pytest.approx(exact_jaccard, abs=0.005)
    assert estimates.mean() == pytest.approx(exact_jaccard, abs=0.005)
    assert (
        estimates.std()
        <= 1.15 * (exact_jaccard * (1 - exact_jaccard) / 512) ** 0.5 + 0.001
    )


def test_connected_components_on_shuffled_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 2000)),
        (7000, 7000),
        (100, 5000),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 2000), 5000], 100
    )


def test_sample_corpus_matches_brute_force(spark, corpus_folder, corpus):
    texts = {doc_id: row.text for doc_id, row in corpus.items()}
    assert_matches_brute_force(
        queries.near_duplicate_groups(spark, corpus_folder), texts, 2
    )


def test_groups_spanning_many_tiles_match_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 8 * near_duplicates.DOCUMENT_WEIGHT
    )
    words = generate_text(1, 400).split()
    texts = [
        *(
            apply_random_edits(generate_text(0, 100), seed, 2 + seed % 5)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 100, 10)),
        *[generate_text(2, 30)] * 50,
        *(" ".join(words[300 : 300 + n_words]) for n_words in (51, 41, 32)),
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(2)),
        dict(enumerate(texts)),
        2,
    )


def make_templated_pages(suffix_lengths, first_seed=1):
    """Generate synthetic pages with a shared 150-word prefix and a unique suffix."""
    return [
        f"{generate_text(0, 150)} {generate_text(seed, n_words)}"
        for seed, n_words in enumerate(suffix_lengths, first_seed)
    ]


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return an accumulator that counts candidate pairs across all tiles."""
    counter = spark.sparkContext.accumulator(0)
    original_estimate = near_duplicates._estimate
    generate_candidate_pairs = near_duplicates._generate_candidate_pairs

    def estimate_spy(tiles, config):
        counter.add(generate_candidate_pairs(tiles).shape[1])
        return original_estimate(tiles, config)

    monkeypatch.setattr(near_duplicates, "_estimate", estimate_spy)
    return counter


def test_finds_near_duplicates_among_templated_pages_with_few_comparisons(
    spark, comparisons
):
    pages = make_templated_pages([25, 50] * 2000)
    edited_pages = [
        apply_random_edits(page, seed, 2) for seed, page in enumerate(pages[:100])
    ]
    duplicates_df = find_near_duplicates(
        documents(spark, pages + edited_pages), SimilarityConfig(2)
    ).filter("NOT kept")
    assert dict(duplicates_df.select("doc_id", "component_id").collect()) == {
        len(pages) + doc_id: doc_id for doc_id in range(100)
    }
    assert comparisons.value < 20 * len(pages)


def test_large_clusters_around_similarity_threshold_match_brute_force(spark):
    texts = make_templated_pages([16 + i % 23 for i in range(400)])
    texts += [
        apply_random_edits(page, seed, 1)
        for page in make_templated_pages([30, 30, 45], 1000)
        for seed in range(40)
    ]
    texts += [
        apply_random_edits(generate_text(2000, 100), seed, 3 + (seed > 10))
        for seed in range(300)
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(2)),
        dict(enumerate(texts)),
        2,
    )


def test_key_with_two_texts_merges_their_components(spark):
    first = generate_text(0, 200)
    second = generate_text(1, 200)
    rows = [
        (1, first),
        (1, second),
        (2, apply_random_edits(first, 0, 1)),
        (3, apply_random_edits(second, 0, 1)),
        (4, generate_text(2, 200)),
    ]
    actual = find_near_duplicates(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    ).collect()
    assert sorted((row.doc_id, row.component_id) for row in actual) == [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]


def test_edge_case_texts_match_brute_force(spark):
    prefix = generate_text(0, 60_000)
    long_texts = [
        f"{prefix} {generate_text(1, 60_000)}",
        f"{prefix} {generate_text(2, 60_000)}",
        f"{prefix} {generate_text(2, 59_000)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "Two  words",
        "two\nWORDS ",
        "école",
        "École",
        *long_texts,
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["id", "kept", "digest", "n_shingles"], lit(0))
    )
    assert_matches_brute_force(find_near_duplicates(docs), dict(enumerate(texts)), 5)


def test_handles_null_and_duplicate_keys(spark):
    text = generate_text(0, 200)
    rows = [
        (None, text),
        (None, text),
        (4, text),
        (4, text),
        (6, text),
        *[(5, apply_random_edits(text, 0, 1))] * 2,
        (7, "other"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").withColumn(
        "kept", lit("mine")
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated) == [
        (doc_id, "mine") for doc_id in (0, 0, 4, 4, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
