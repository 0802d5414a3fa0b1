import shutil
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import collect_sorted_rows, stopped_at
from tests.llm.failures import losing_shuffle_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    near_duplicate_components,
    generate_text,
    compute_rule_counts,
    split_words,
)
from tillcast.llm.queries import PIECE_MODEL, read_table, resolve_tokenizer_path
from tillcast.session import create_local_dataframe
from tillcast.sources.scratch import materialize
from tillcast.sources.versioned import CommitLog

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "ambiguous",
    "n_words",
    "size",
    "epoch",
    "original",
    "id",
]


def run_pipeline(spark, folder, rows):
    docs = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "n_tokens"], lit("mine"))
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(folder)).collect()


@pytest.fixture(scope="module")
def after(spark, corpus_folder):
    """Run the pipeline on the sample corpus and return the output rows keyed by stage name."""
    docs = read_table(spark, corpus_folder, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_folder))
        results[name] = docs.collect()
    return results


def test_all_stages_except_last_preserve_row_contents(after, corpus):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(row.asDict() == corpus[row.doc_id].asDict() for row in after[name])


def test_filters_keep_clean_documents_and_drop_low_quality_ones(after, corpus, quality):
    assert len(after["language_id"]) > 0.99 * len(corpus)
    retained_ids = {row.doc_id for row in after["quality_rules"]}
    rule_counts = {
        doc_id: compute_rule_counts(corpus[doc_id].text)
        for doc_id in quality
        if quality[doc_id]
    }
    clean_ids = {
        doc_id
        for doc_id, (n_words, *_, n_repeats) in rule_counts.items()
        if n_words >= max(10, 5 * n_repeats)
    }
    assert len(clean_ids & retained_ids) > 0.99 * len(clean_ids)
    assert sum(not quality[doc_id] for doc_id in retained_ids & quality.keys()) <= 1


def test_near_dedup_keeps_one_document_per_component(after):
    components = near_duplicate_components(
        {row.doc_id: row.text for row in after["quality_rules"]}, 5
    )
    assert sorted(row.doc_id for row in after["near_dedup"]) == sorted(
        {root for _, root in components.values()}
    )
    assert len(after["near_dedup"]) < len(components)


def test_source_mixing_resamples_documents_and_all_are_tokenized(after):
    copy_counts = Counter(row.doc_id for row in after["source_mixing"])
    assert {copy_counts[row.doc_id] for row in after["near_dedup"]} == {0, 1, 2}
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text))
        for row in after["source_mixing"]
    )
    assert (
        sorted((row.doc_id, row.token_ids) for row in after["sentence_pieces"])
        == expected
    )


def test_every_output_prefix_preserves_source_proportions(after, corpus):
    sorted_rows = sorted(after["sentence_pieces"], key=lambda row: row.position)
    assert [row.position for row in sorted_rows] == list(range(len(sorted_rows)))
    sizes = np.array([len(split_words(corpus[row.doc_id].text)) for row in sorted_rows])
    for source in {row.source for row in sorted_rows}:
        source_sizes = sizes * [row.source == source for row in sorted_rows]
        assert (
            np.abs(
                np.cumsum(source_sizes - sizes * source_sizes.sum() / sizes.sum())
            ).max()
            <= 3 * 2048 + source_sizes.max()
        )


def test_saved_models_reproduce_filtering_on_unlabeled_corpus(
    spark, corpus_folder, after, tmp_path
):
    docs = read_table(spark, corpus_folder, "documents").drop("lang")
    unlabeled_folder = str(tmp_path)
    with pytest.raises(ValueError, match="name a language_model"):
        corpus_pipeline.keep_identified_languages(spark, docs, unlabeled_folder)
    corpus_pipeline.main([corpus_folder, f"{tmp_path}/models", "--models-only"])
    shutil.copy(tmp_path / "models" / "pipeline.json", unlabeled_folder)
    filtered_df = corpus_pipeline.keep_good_quality(
        spark,
        corpus_pipeline.keep_identified_languages(spark, docs, unlabeled_folder),
        unlabeled_folder,
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == sorted(
        (row.doc_id,) for row in after["quality_rules"]
    )


def test_near_duplicate_shingle_size_is_configurable(spark, tmp_path):
    docs = documents(
        spark, [generate_text(0, 100), apply_random_edits(generate_text(0, 100), 0, 4)]
    )
    assert (
        corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).count() == 2
    )
    (tmp_path / "pipeline.json").write_text('{"shingle_words": 2}')
    assert (
        corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).count() == 1
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [(100 + i, text, "xx", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(1, generate_text(1, 200), "xx", "web")] * 2 + [
        (2, apply_random_edits(generate_text(1, 200), 0, 1), "xx", "web")
    ]
    rows += [
        (3, generate_text(3, 50), None, None),
        (None, generate_text(4, 50), "xx", "web"),
    ]
    rows += [(5, generate_text(5, 100_000, "abcd"), "xx", "a")]
    result = run_pipeline(spark, tmp_path, rows)
    assert Counter(row.doc_id for row in result) == {1: 4, 3: 2, 5: 2}
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"mine"}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []


def test_cli_output_is_unaffected_by_shuffle_file_loss(
    spark, corpus_folder, after, tmp_path
):
    with losing_shuffle_files(spark, seconds_apart=1):
        corpus_pipeline.main([corpus_folder, str(tmp_path)])
    for name, rows in after.items():
        assert sorted(spark.read.parquet(f"{tmp_path}/{name}").collect()) == sorted(
            rows
        )


def test_resumes_after_interruption_and_restarts_on_input_or_config_change(
    spark, tmp_path, monkeypatch
):
    calls, output_folder = [], f"{tmp_path}/out"

    def make_divisibility_stage(divisor):
        def stage(spark, docs, folder):
            calls.append(divisor)
            return docs.filter(docs.doc_id % divisor == 0)

        return f"by_{divisor}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_divisibility_stage(2), make_divisibility_stage(3)],
    )
    docs = documents(spark, ["text"] * 12)
    for name in corpus_pipeline.INPUT_TABLES:
        docs.write.parquet(f"{tmp_path}/{name}.parquet")
    with stopped_at(CommitLog, "commit", after_calls=2):
        corpus_pipeline.run_and_write_stages(spark, str(tmp_path), output_folder)
    assert collect_sorted_rows(
        corpus_pipeline.run_and_write_stages(spark, str(tmp_path), output_folder)
    ) == [("by_2", 12, 6), ("by_3", 6, 2)]
    assert calls == [2, 3, 3]

    docs.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        corpus_pipeline.run_and_write_stages(spark, str(tmp_path), output_folder)
    ) == [("by_2", 24, 12), ("by_3", 12, 4)]
    assert spark.read.parquet(f"{output_folder}/by_3").count() == 4

    (tmp_path / "pipeline.json").write_text('{"min_similarity": 0.9}')
    corpus_pipeline.run_and_write_stages(spark, str(tmp_path), output_folder)
    assert calls == [2, 3, 3, 2, 3, 2, 3]
