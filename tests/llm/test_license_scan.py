import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
    uses_python_udf,
)
from tillcast.llm import queries
from tillcast.llm.license_scan import format_labels, scan_licenses
from tillcast.llm.license_templates import NOTICES, Template
from tillcast.session import create_local_dataframe

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# A synthetic license notice of twenty distinct words.
NOTICE = [f"w{index}" for index in range(20)]


def expected_base_phrase_stats(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_sample_corpus_matches_reference_in_single_native_scan(
    spark, corpus_folder, corpus
):
    result = queries.document_licenses(spark, corpus_folder)
    assert (
        not uses_python_udf(result)
        and get_executed_plan(result).count("regexp_extract_all") == 1
    )
    scanned = collect_by_doc_id(result)
    assert {doc_id: row[1:6] for doc_id, row in scanned.items()} == {
        doc_id: expected_base_phrase_stats(doc.text) for doc_id, doc in corpus.items()
    }
    for doc_id, row in scanned.items():
        assert ("gpl-3" in row.labels) == (
            "General Public License, version 3" in corpus[doc_id].text
        )
        assert row.base_labels in row.labels and row.score == bool(row.labels)


def test_edge_case_texts_match_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY-NC cc_by_nc\ncc by nc",
        "under the mit the mit license; under the MİT license; under the mit licenseé; cc by",
        "under the mit under the MIT license Apache License, Version 2.0, Apache License Version 20",
        f"{generate_text(0, 150_000)} released under the MIT license",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scanned = sorted(queries.document_licenses(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in scanned] == [
        expected_base_phrase_stats(text) for text in texts
    ]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    cases = {
        "verbatim twice": ["x", *NOTICE, *NOTICE],
        "words added": [*NOTICE[:10], "x", "y", *NOTICE[10:]],
        "words missing": [*NOTICE[:9], *NOTICE[11:]],
        "word changed": [*NOTICE[:9], "x", *NOTICE[10:]],
        "exactly enough": NOTICE[:15],
        "too little": NOTICE[:14],
        "far apart": [*NOTICE[:10], *["x"] * 30, *NOTICE[10:]],
    }
    docs = documents(spark, [" ".join(words) for words in cases.values()])
    rows = sorted(
        scan_licenses(docs, [Template("own", " ".join(NOTICE), 0.75)]).collect()
    )
    spans = [
        [(span.first_word, span.last_word, span.similarity) for span in row.spans]
        for row in rows
    ]
    assert dict(zip(cases, spans)) == {
        "verbatim twice": [(1, 20, 1), (21, 40, 1)],
        "words added": [(0, 21, 20 / 22)],
        "words missing": [(0, 17, 0.9)],
        "word changed": [(0, 19, 0.95)],
        "exactly enough": [(0, 14, 0.75)],
        "too little": [],
        "far apart": [],
    }


def scan_labels(spark, texts, *templates):
    scanned = scan_licenses(documents(spark, texts), *templates)
    return [
        labels
        for _, labels in sorted(
            scanned.select("doc_id", format_labels(scanned.spans)).collect()
        )
    ]


def test_detects_notice_regardless_of_surrounding_text(spark):
    rng = random.Random(0)

    def surround_with_fragments(words, notice_words):
        fragments = [
            " ".join(notice_words[i : i + rng.randint(3, 6)])
            for i in rng.choices(range(len(notice_words)), k=16)
        ]
        return " ".join([*fragments[:8], *words, *fragments[8:]])

    notices = NOTICES * 5
    texts = [
        surround_with_fragments(notice.text.split(), notice.text.split())
        for notice in notices
    ]
    *detected_labels, repeated_suffix_labels = scan_labels(
        spark, [*texts, NOTICES[0].text + " in the software" * 600]
    )
    assert (
        all(
            notice.label in labels.split(",")
            for notice, labels in zip(notices, detected_labels)
        )
        and repeated_suffix_labels == "mit"
    )

    borderline_match = [*NOTICE[:8], "x", "y", *NOTICE[8:15]]
    texts = [surround_with_fragments(borderline_match, NOTICE) for _ in range(50)]
    assert (
        scan_labels(spark, texts, [Template("own", " ".join(NOTICE), 0.75)])
        == ["own"] * 50
    )


def test_distinguishes_similarly_worded_licenses(spark):
    gnu_labels = {notice.text: notice.label for notice in NOTICES if notice.family}
    expected = gnu_labels | {
        text.replace("This", "Our"): label for text, label in gnu_labels.items()
    }
    expected |= {
        "CC BY-NC-ND 4.0": "cc-by-nc,cc-by-nc-nd",
        "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    }
    assert scan_labels(spark, expected) == list(expected.values())


def test_handles_null_keys_duplicates_column_name_collisions_and_empty_input(spark):
    rows = [
        (None, "cc by nc"),
        (1, "a cc by nc"),
        (1, "a cc by nc"),
        (1, "another text"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        dict.fromkeys(["key", "words", "n_words", "start", "label", "spans"], lit(0))
    )
    actual = sorted(
        (row.n_words, row.doc_id, len(row.spans))
        for row in scan_licenses(docs).collect()
    )
    assert actual == [(2, 1, 0), (3, None, 1), (4, 1, 1)]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than"):
        scan_licenses(documents(spark, []), [Template("short", "MIT license")])
