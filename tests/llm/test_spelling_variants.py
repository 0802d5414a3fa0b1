"""All words and misspellings in this file are synthetic test data."""

import random
from collections import Counter
from itertools import combinations, product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, nullif

from tests.helpers import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    extract_letter_tokens,
    generate_text,
    spelling_groups,
)
from tillcast.llm import gram_index, queries
from tillcast.llm.gram_index import GramDictionary, find_one_edit_pairs
from tillcast.llm.spelling_variants import (
    VariantRules,
    group_spellings,
    extract_word_occurrences,
)
from tillcast.session import create_local_dataframe


def make_vocabulary_df(spark, words):
    return create_local_dataframe(spark, enumerate(words), "id long, word string")


def make_occurrences_df(spark, counts):
    return create_local_dataframe(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


@pytest.mark.parametrize("max_frequency", [0, 5, 60, 10**6])
def test_one_edit_pairs_match_brute_force_for_any_max_frequency(spark, max_frequency):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("abé😀\0", [12, 6, 2, 1, 1], k=rng.randint(2, 13)))
        for _ in range(1500)
    }
    words |= {"a" * length for length in range(2, 20)}
    actual = (
        find_one_edit_pairs(make_vocabulary_df(spark, sorted(words)), max_frequency)
        .select("one.word", "other.word")
        .collect()
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in actual) == expected
        and len(expected) > 1000
    )


def test_frequent_substrings_yield_longer_grams_than_rare_ones(spark):
    words = [f"{first}{second}tion" for first, second in product("bcdfg", repeat=2)]
    grams = GramDictionary.build(
        make_vocabulary_df(spark, words), max_frequency=10
    ).decompose(pa.array(["xqtion"]))
    gram_strings = {
        "_____xqtion_____"[start + 5 : stop + 5]
        for start, stop in zip(grams.start, grams.stop)
    }
    assert gram_strings == {"x", "q", "tion__", "ion___", "on____", "n_____"}


def test_dictionary_respects_max_size(spark, monkeypatch):
    monkeypatch.setattr(gram_index, "MAX_DICTIONARY_SIZE", 500)
    vocabulary_df = make_vocabulary_df(
        spark, set(generate_text(0, 5000, "abcde").split())
    )
    assert 0 < len(GramDictionary.build(vocabulary_df, max_frequency=0).hashes) < 500


def test_words_with_common_prefix_probe_only_short_posting_lists(spark):
    rng = random.Random(0)
    words = sorted(
        {
            "international" + "".join(rng.choices(ascii_lowercase, k=8))
            for _ in range(20_000)
        }
    )
    index = gram_index._index(
        pa.array(words),
        GramDictionary.build(make_vocabulary_df(spark, words), max_frequency=64),
    )
    posting_list_sizes = Counter(index["lists"].flatten().to_pylist())
    assert max(posting_list_sizes.values()) == len(words)
    assert (
        max(
            posting_list_sizes[probe_key]
            for probe_key in index["reads"].flatten().to_pylist()
        )
        <= 64
    )


def test_grams_affected_by_one_edit_do_not_exceed_word_bound(spark):
    words = sorted(set(generate_text(0, 200, "abc").split()))
    dictionary = GramDictionary.build(make_vocabulary_df(spark, words), max_frequency=8)

    def count_grams(word):
        return Counter(dictionary.decompose(pa.array([word])).hash)

    for word, bound in zip(
        words, gram_index._index(pa.array(words), dictionary)["bound"], strict=True
    ):
        edits = product(range(len(word) + 1), ["", *"abc"], (0, 1))
        variants = {
            word[:position] + letter + word[position + n_deleted :]
            for position, letter, n_deleted in edits
        }
        assert (
            max(
                (count_grams(word) - count_grams(variant)).total()
                for variant in variants
            )
            <= bound
            < count_grams(word).total()
        )


def test_sample_corpus_matches_reference_implementation(spark, corpus_folder, corpus):
    counts = Counter(
        token for doc in corpus.values() for token in extract_letter_tokens(doc.text)
    )
    assert collect_sorted_rows(
        queries.find_spelling_variants(spark, corpus_folder)
    ) == spelling_groups(counts)


def test_preferred_form_selection_applies_tie_breaks_and_thresholds(spark):
    counts = {
        "colour": 5,
        "colours": 25,
        "coloré": 5,
        "colore": 25,
        "colorz": 25,
        "colors": 26,
        "color": 900,
    }
    counts |= {"coluor": 5, "kolour": 4, None: 7}
    assert collect_sorted_rows(
        group_spellings(
            make_occurrences_df(
                spark, counts | {"marker": 5, "market": 25, "marked": 25}
            )
        )
    ) == [
        ("colore", None, "colore", 25, 3, None),
        ("colors", None, "colors", 26, 4, None),
        ("colorz", None, "colorz", 25, 3, None),
        ("coloré", "colors", "colors", 5, 3, 26),
        ("colour", "colours", "colours", 5, 1, 25),
        ("colours", None, "colours", 25, 2, None),
        ("coluor", None, "coluor", 5, 0, None),
        ("marked", None, "marked", 25, 2, None),
        ("marker", "marked", "marked", 5, 2, 25),
        ("market", None, "market", 25, 2, None),
    ]


def test_long_variant_chain_resolves_to_single_root(spark, no_broadcasts):
    counts = {"go" + "o" * i: 2**i for i in range(10)}
    actual = group_spellings(
        make_occurrences_df(spark, counts),
        VariantRules(min_length=2, min_count=1, min_ratio=2),
    ).collect()
    assert {row.word: row.form for row in actual if row.form} == {
        word: word + "o" for word in list(counts)[:-1]
    }
    assert {row.root for row in actual} == {max(counts)}


def test_handles_edge_case_rows(spark):
    long_word = generate_text(0, 10_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLES Écoles écoles ECOLES ecole×",
        f"{long_word} {long_word[:30_000]}{long_word[30_001:]}",
    ] * 5
    texts.append(
        f"{generate_text(1, 150_000, 'abcdefg')} {'lastword ' * 25} {'lastwort ' * 5}"
    )
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["word", "n", "id", "form"], lit(0))
    )
    result_df = group_spellings(
        extract_word_occurrences(docs.withColumn("doc_id", nullif("doc_id", lit(8))))
    )
    assert collect_sorted_rows(result_df) == spelling_groups(
        Counter(token for text in texts for token in extract_letter_tokens(text))
    )


@pytest.mark.parametrize("texts", [[], [None, "too rare to count"]])
def test_input_without_eligible_words_returns_no_rows(spark, texts):
    assert (
        group_spellings(extract_word_occurrences(documents(spark, texts))).collect()
        == []
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="ratio"):
        VariantRules(min_ratio=1)
