import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.helpers import get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    uses_python_udf,
    get_shingles,
)
from tillcast.llm.fingerprints import (
    DIRECT_PROBES,
    Fingerprinter,
    add_fingerprints,
    as_hex,
)
from tillcast.llm.queries import document_fingerprints, read_table
from tillcast.session import create_local_dataframe


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    df = create_local_dataframe(spark, pairs, "one string, other string")
    fingerprints = [fingerprinter.fingerprint(col(name)) for name in df.columns]
    return np.array(
        [row[0] for row in df.select(fingerprinter.likeness(*fingerprints)).collect()]
    )


def jaccard(left_text, right_text):
    left_shingles = get_shingles(left_text, 5)
    right_shingles = get_shingles(right_text, 5)
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


@pytest.mark.parametrize("n_words", [5, 7, 20, 300])
def test_fingerprint_matches_reference_implementation(spark, n_words):
    def hash_rows(rows, schema, hash_fn):
        df = create_local_dataframe(spark, rows, schema)
        return [row[0] for row in df.select(hash_fn(*df.columns)).collect()]

    text, bins = generate_text(0, n_words), {}
    for shingle_hash in sorted(
        hash_rows(
            [(list(shingle),) for shingle in get_shingles(text, 5)],
            "s array<string>",
            xxhash64,
        )
    ):
        bins.setdefault((shingle_hash >> 60) + 8, shingle_hash)
    probe_keys = [
        (bin_id, probe) for bin_id in range(16) for probe in range(-DIRECT_PROBES, 16)
    ]
    probe_hashes = dict(zip(probe_keys, hash_rows(probe_keys, "a int, b int", F.hash)))

    def find_donor_hash(bin_id):
        probes = [
            probe_hashes[bin_id, ~attempt] % 16 for attempt in range(DIRECT_PROBES)
        ]
        return next(
            bins[i]
            for i in probes + sorted(range(16), key=lambda i: probe_hashes[bin_id, i])
            if i in bins
        )

    densified_hashes = hash_rows(
        [(find_donor_hash(bin_id), bin_id) for bin_id in range(16)],
        "a long, b int",
        xxhash64,
    )
    expected = bytes(
        bins.get(bin_id, densified_hashes[bin_id]) & 0xFF for bin_id in range(16)
    ).hex()
    fingerprinted = add_fingerprints(
        documents(spark, [text]), Fingerprinter(n_bins=16, bits=8)
    )
    assert (
        fingerprinted.select(as_hex(fingerprinted.fingerprint)).first()[0] == expected
    )


@pytest.mark.parametrize(
    ("n_words", "n_edits", "bits"), [(20, 1, 4), (400, 25, 4), (400, 25, 1)]
)
def test_jaccard_estimate_is_unbiased(spark, n_words, n_edits, bits):
    pairs = [
        (
            generate_text(seed, n_words),
            apply_random_edits(generate_text(seed, n_words), seed, n_edits),
        )
        for seed in range(150)
    ]
    errors = estimate_similarities(spark, pairs, Fingerprinter(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.09


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark,
            [
                (generate_text(seed, 3), generate_text(-1.5 - seed, 3))
                for seed in range(200)
            ],
        ).max()
        < 0.15
    )


def test_long_texts_are_not_truncated(spark):
    pair = (
        f"{generate_text(0, 60_000)} {generate_text(1, 60_000)}",
        f"{generate_text(0, 60_000)} {generate_text(2, 60_000)}",
    )
    assert estimate_similarities(spark, [pair])[0] == pytest.approx(1 / 3, abs=0.15)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("fingerprint", lit("old"))
    fingerprinted = add_fingerprints(docs.union(docs))
    assert fingerprinted.columns == docs.columns
    fingerprints = [
        row[1]
        for row in sorted(
            fingerprinted.select("doc_id", as_hex(fingerprinted.fingerprint)).collect()
        )
    ]
    assert fingerprints[::2] == fingerprints[1::2] and {
        len(fingerprint) for fingerprint in fingerprints
    } == {128}
    assert (
        len(set(fingerprints[:6])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert (
        estimate_similarities(spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)) == 1
    ).all()
    assert add_fingerprints(documents(spark, [])).collect() == []


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, corpus_folder):
    fingerprinted = add_fingerprints(read_table(spark, corpus_folder, "documents"))
    assert not uses_python_udf(fingerprinted) and "Exchange" not in get_executed_plan(
        fingerprinted
    )


def test_query_fingerprints_match_for_identical_texts_and_differ_for_unrelated_texts(
    spark, corpus_folder, corpus
):
    fingerprints = dict(document_fingerprints(spark, corpus_folder).collect())
    assert fingerprints.keys() == corpus.keys() and {
        len(fingerprint) for fingerprint in fingerprints.values()
    } == {128}
    assert len(
        {(doc.text, fingerprints[doc_id]) for doc_id, doc in corpus.items()}
    ) == len({doc.text for doc in corpus.values()})
    shingles_by_fingerprint = {
        fingerprints[doc_id]: get_shingles(doc.text, 5)
        for doc_id, doc in corpus.items()
    }
    for doc_id, doc in corpus.items():
        shingles = get_shingles(doc.text, 5)
        matched_shingles = shingles_by_fingerprint[fingerprints[doc_id]]
        assert len(shingles & matched_shingles) >= 0.9 * len(
            shingles | matched_shingles
        )
