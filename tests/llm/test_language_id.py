import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, generate_text
from tillcast.llm import language_id, queries
from tillcast.llm.language_id import (
    LanguageModel,
    NgramProfiles,
    design_codewords,
    fit_language_model,
    identify_language,
)
from tillcast.session import create_local_dataframe

# Nine synthetic languages with eight-letter alphabets; adjacent languages share six letters.
ALPHABETS = {
    f"l{index}": "abcdefghijklmnopqrstuvwxyz"[2 * index : 2 * index + 8]
    for index in range(9)
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    edge_case_rows = [(text, "l0") for text in EDGE_CASE_TEXTS[:3]] + [
        (generate_text(0, 9), None),
        ("123", "digits"),
    ]
    return create_local_dataframe(
        spark, rows + edge_case_rows, "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_folder, corpus):
    predictions = collect_by_doc_id(queries.document_languages(spark, corpus_folder))
    assert predictions.keys() == corpus.keys()
    is_correct = [
        row.lang_pred == corpus[doc_id].lang
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert len(is_correct) > len(corpus) / 4 and np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert np.mean([row.ambiguous for row in predictions.values()]) < 0.01


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(n_languages):
    codewords = design_codewords(n_languages)
    assert (
        min((left != right).mean() for left, right in combinations(codewords, 2)) >= 0.3
    )
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = design_codewords(4)
    corrupted_margins = 3.0 * codewords * np.array([-1, 1, 1, 1, 1, 1, 1])
    uniform_model = LanguageModel(
        tuple("abcd"), codewords, np.ones(codewords.shape), np.zeros(0)
    )
    assert uniform_model.decode(corrupted_margins).argmax(axis=1).tolist() == [
        0,
        1,
        2,
        3,
    ]

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    tied_margins = 3.0 * codewords[1:2]
    tied_margins[0, flipped_bits] *= -1
    reliability = np.ones(codewords.shape)
    reliability[1, flipped_bits] = 0.1
    assert uniform_model.decode(tied_margins)[0, 0] == pytest.approx(
        uniform_model.decode(tied_margins)[0, 1]
    )
    assert (
        LanguageModel(tuple("abcd"), codewords, reliability, np.zeros(0)).decode(
            tied_margins
        )[0, 1]
        > 0.9
    )


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_profile_counts_each_ngram_once_regardless_of_window_size(monkeypatch, window):
    monkeypatch.setattr(language_id, "WINDOW", window)
    profiles = NgramProfiles.of(pa.array(["Abc, abc! x", "", "é"]))
    # " abc " has 3 + 4 + 3 + 2 n-grams, and " x " has 1 + 2 + 1.
    assert profiles.offsets.tolist() == [0, 16, 16, 20]
    assert sorted(profiles.values[:16] ** 2 * 28) == pytest.approx([1] * 4 + [2] * 12)


def test_distinguishes_many_similar_languages(spark, model):
    assert model.languages == tuple(ALPHABETS)
    texts = [generate_text(99, 25, alphabet).upper() for alphabet in ALPHABETS.values()]
    assert [
        row.lang_pred
        for row in identify_language(documents(spark, texts), model).collect()
    ] == list(ALPHABETS)


def test_model_is_independent_of_partitioning(labelled):
    baseline_model, repartitioned_model = (
        fit_language_model(df, max_rows=90)
        for df in (labelled, labelled.repartition(5))
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)


def test_model_is_unaffected_by_many_null_non_alphabetic_and_duplicate_texts(
    spark, labelled
):
    noise_text = lit([None, "404", generate_text(0, 60, ALPHABETS["l4"])])[
        (col("id") % 3).cast("int")
    ]
    noise_df = spark.range(600_000).select(noise_text, lit("l4"))
    baseline_model, noisy_model = (
        fit_language_model(df, max_rows=90)
        for df in (labelled, labelled.union(noise_df))
    )
    assert noisy_model.languages == tuple(ALPHABETS) and np.array_equal(
        baseline_model.weights, noisy_model.weights
    )


def test_sampling_selects_lowest_hashes_per_language_within_row_and_byte_limits(spark):
    rows = [(generate_text(seed, 5), "common") for seed in range(3000)] + [
        (generate_text(0, 50_000), "rare")
    ]
    df = create_local_dataframe(spark, rows, "text string, lang string")
    lowest_hash_rows = (
        df.filter("lang = 'common'").orderBy(xxhash64("text", lit(0))).take(20)
    )
    profiles = [
        NgramProfiles.of(pa.array([text])).buckets.tolist()
        for text, _ in [rows[-1], *lowest_hash_rows]
    ]
    for max_bytes, n_common in ((10**9, 20), (2 * 8 * sum(map(len, profiles[1:8])), 7)):
        sample = language_id._sample_training_profiles(
            df, "text", "lang", 40, max_bytes, 0
        )
        assert sorted(sample["buckets"].to_pylist()) == sorted(profiles[: 1 + n_common])


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_most_texts_in_unseen_language_are_flagged_ambiguous(
    spark, corpus_folder, left_out
):
    docs = queries.read_table(spark, corpus_folder, "documents")
    is_unseen = col("lang") == left_out
    model = fit_language_model(docs.filter(~is_unseen).filter("doc_id % 3 > 0"))
    predictions = identify_language(
        docs.filter(is_unseen | (docs.doc_id % 3 == 0)), model
    )
    ambiguous_rates = dict(
        predictions.groupBy(is_unseen).agg(avg(col("ambiguous").cast("int"))).collect()
    )
    assert ambiguous_rates[True] > 0.85 and ambiguous_rates[False] < 0.01


def test_scores_match_reference_implementation(spark, model):
    def hash_to_bucket(ngram):
        hash_value = 0
        for char in ngram:
            hash_value = (
                (hash_value ^ (language_id.WORD_BOUNDARY if char == " " else ord(char)))
                * 0x9E3779B1
                % 2**32
            )
        return hash_value >> (32 - language_id.BUCKET_BITS)

    def predict(text):
        words = [f" {word} " for word in re.findall("[a-z]+", text.lower())]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        ]
        counts = Counter(hash_to_bucket(ngram) for ngram in ngrams if ngram != " ")
        margins = [
            sum(
                weights[bucket] * math.sqrt(n / counts.total())
                for bucket, n in counts.items()
            )
            for weights in model.weights
        ]
        likelihoods = {
            lang: math.exp(
                -sum(
                    reliability * math.log1p(math.exp(-bit * margin))
                    for reliability, bit, margin in zip(*params, margins)
                )
            )
            for lang, *params in zip(
                model.languages, model.reliability, model.codewords
            )
        }
        return max(likelihoods, key=likelihoods.get), pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), abs=1e-3
        )

    texts = [
        generate_text(seed, 1 + seed).title().replace(" ", ", ") for seed in range(20)
    ]
    assert [
        row[2:4] for row in identify_language(documents(spark, texts), model).collect()
    ] == list(map(predict, texts))


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = f"{generate_text(1, 2000, ALPHABETS['l0'])} {generate_text(2, 150_000, ALPHABETS['l8'])}"
    docs = documents(spark, [*EDGE_CASE_TEXTS, mixed_language_text]).withColumns(
        {"score": lit("old"), "note": lit(1)}
    )
    predictions = identify_language(docs.union(docs), model).drop("text")
    assert predictions.columns == ["doc_id", "score", "note", "lang_pred", "ambiguous"]
    rows = sorted(predictions.collect())
    assert rows[::2] == rows[1::2]
    assert {
        row.doc_id
        for row in rows
        if (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
    } == {0, 1, 2, 4}
    assert (rows[-1].lang_pred, rows[-1].ambiguous) == ("l8", False)


def test_text_in_unseen_script_ties_and_is_ambiguous(spark):
    binary_model = fit_language_model(
        create_local_dataframe(
            spark, [("aaa", "a"), ("bbb", "b")], "text string, lang string"
        )
    )
    assert identify_language(documents(spark, ["щука"]), binary_model).first()[2:] == (
        "a",
        0.5,
        True,
    )


def test_handles_empty_input(spark, labelled, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(labelled.limit(0))
    assert identify_language(documents(spark, ["some words"]), empty_model).first()[
        2:
    ] == ("und", 0, True)
