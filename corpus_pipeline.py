"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. It
processes the full output of the previous stage. All stages but the last preserve the ``documents`` schema.

The directory may contain a ``pipeline.json`` that sets any of the ``PipelineConfig`` fields.

Usage: ``python corpus_pipeline.py <input folder> <output folder>``.
"""

from __future__ import annotations

import hashlib
import json
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, size, struct, xxhash64

from tillcast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from tillcast.llm.mixing import in_training_order, with_training_position
from tillcast.llm.model_files import read_model, write_model
from tillcast.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillcast.llm.piece_vocabulary import PieceVocabulary
from tillcast.llm.quality_rules import Forest, apply_quality_rules, fit_quality_rules
from tillcast.llm.queries import (
    PIECE_MODEL,
    build_cyclic_mix,
    read_table,
    resolve_tokenizer_path,
)
from tillcast.llm.sentence_pieces import encode_pieces
from tillcast.operators.joins import union_by_name
from tillcast.session import build_session, create_local_dataframe
from tillcast.sources import filesystem
from tillcast.sources.outputs import publish_parquet
from tillcast.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillcast.sources.versioned import CommitLog

INPUT_TABLES = ("documents", "labels")
SETTINGS_FILE = "pipeline.json"


@dataclass(frozen=True)
class PipelineConfig:
    """Near-duplicate detection parameters and optional paths of saved models to load instead of fitting new ones."""

    language_model: str | None = None
    quality_model: str | None = None
    shingle_words: int = 5
    min_similarity: float = 0.8

    @classmethod
    def read(cls, spark: SparkSession, sf_dir: str) -> PipelineConfig:
        path = f"{sf_dir}/{SETTINGS_FILE}"
        return (
            cls(**json.loads(filesystem.read_text(spark, path)))
            if filesystem.exists(spark, path)
            else cls()
        )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous or unknown, including null texts and texts with no letters.

    Without a saved model, one is fitted on the rows that have a ``lang``. If there are texts to classify but no
    training data, raises ``ValueError`` rather than dropping them all. Texts are never truncated, and ties count as
    ambiguous. Retained rows are unchanged regardless of their other column names, and duplicate rows are kept or
    dropped together.
    """
    predictions = identify_language(
        _with_original_row(docs), _load_or_fit_language_model(spark, docs, sf_dir)
    )
    return predictions.filter(~col("ambiguous")).select("original.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or the tree ensemble, including null and empty texts.

    Without a saved model, the ensemble is fitted on the ``labels`` table. Texts are never truncated, and a metric
    exactly at its threshold passes. Retained rows are unchanged regardless of their other column names, and duplicate
    rows are kept or dropped together.
    """
    scored = apply_quality_rules(
        _with_original_row(docs), _load_or_fit_quality_model(spark, docs, sf_dir)
    )
    return scored.filter("kept").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near-duplicates.

    By default, documents match if they share at least 80% of their five-word shingles (the threshold is inclusive).
    Texts are never truncated. Documents with no words or a null id never match and are retained. Rows with the same id
    are kept or dropped together, and retained rows are unchanged.
    """
    config = PipelineConfig.read(spark, sf_dir)
    return drop_near_duplicates(
        docs, SimilarityConfig(config.shingle_words, config.min_similarity)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix, ordered by mix slot.

    Documents are never split or modified; each is placed at the slot of its first word. A null source is treated as a
    separate source. Documents with no words or a null id are excluded. Rows with the same id are returned
    consecutively in every epoch that samples any of them.
    """
    return in_training_order(
        docs, build_cyclic_mix(docs.filter(col("doc_id").isNotNull()))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``token_ids`` and token count ``n_tokens``, without truncation.

    ``position`` numbers all rows, including duplicates, in the order the previous stage wrote them. Null and empty
    texts produce no tokens. Existing columns with these three names are overwritten.
    """
    encoded = encode_pieces(
        with_training_position(docs),
        PieceVocabulary.read(resolve_tokenizer_path(PIECE_MODEL)),
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input at any stage yields an empty result.

    Each stage's output is checkpointed as Parquet in shared scratch storage, so losing an executor recomputes
    at most part of one stage. Each checkpoint is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def run_and_write_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, write each result to ``<output>/<stage>``, and return input and output row counts per stage.

    An interrupted run resumes after its last completed stage. All stages rerun if an input file has since been added,
    removed or rewritten, or if the config or a saved model has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    log = CommitLog(spark, output)
    checksum = _compute_input_checksum(spark, sf_dir)
    if log.entry.get("inputs") != checksum:
        log.commit({"inputs": checksum, "rows": {"documents": docs.count()}})
    for name, stage in STAGES:
        if name not in log.entry["rows"]:
            with scratch_scope():
                n_rows = publish_parquet(
                    stage(spark, docs, sf_dir), log.path(name)
                ).count()
            log.commit({"inputs": checksum, "rows": log.entry["rows"] | {name: n_rows}})
        docs = spark.read.parquet(log.path(name))
    names, counts = zip(*log.entry["rows"].items(), strict=True)
    return create_local_dataframe(
        spark,
        zip(names[1:], counts, counts[1:]),
        "stage string, rows_in long, rows_out long",
    )


def save_models(spark: SparkSession, sf_dir: str, folder: str) -> PipelineConfig:
    """Save the models that the stages use on this corpus to a new folder, with a ``pipeline.json`` that names them.

    A corpus that has a copy of that file is judged alike, and needs neither ``lang`` values nor ``labels``.
    """
    folder = filesystem.qualify_path(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    model_paths = {
        "language_model": f"{folder}/languages.json",
        "quality_model": f"{folder}/quality.json",
    }
    config = replace(PipelineConfig.read(spark, sf_dir), **model_paths)
    write_model(
        spark, _load_or_fit_language_model(spark, docs, sf_dir), config.language_model
    )
    identified_docs = keep_identified_languages(spark, docs, sf_dir)
    write_model(
        spark,
        _load_or_fit_quality_model(spark, identified_docs, sf_dir),
        config.quality_model,
    )
    filesystem.write_text(
        spark, f"{folder}/{SETTINGS_FILE}", json.dumps(asdict(config), indent=2)
    )
    return config


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "input",
        help=f"folder with documents.parquet, and labels.parquet or {SETTINGS_FILE}",
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; a stopped run goes on from there",
    )
    parser.add_argument(
        "--models-only",
        action="store_true",
        help="only fit the models, and save them to the output",
    )
    args = parser.parse_args(argv)
    if args.models_only:
        save_models(build_session(), args.input, args.output)
    else:
        run_and_write_stages(build_session(), args.input, args.output).show()


def _load_or_fit_language_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> LanguageModel:
    if path := PipelineConfig.read(spark, sf_dir).language_model:
        return read_model(spark, LanguageModel, path)
    model = fit_language_model(
        docs if "lang" in docs.columns else docs.withColumn("lang", lit(None))
    )
    if not model.languages and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            f"No text has a lang to learn from; name a language_model in {sf_dir}/{SETTINGS_FILE}"
        )
    return model


def _load_or_fit_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> Forest:
    if path := PipelineConfig.read(spark, sf_dir).quality_model:
        return read_model(spark, Forest, path)
    return fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))


def _compute_input_checksum(spark: SparkSession, sf_dir: str) -> str:
    """Hash the config, the saved models, and the path, size and modification time of each non-empty input file."""
    config = PipelineConfig.read(spark, sf_dir)
    tables = [
        name
        for name in INPUT_TABLES
        if filesystem.exists(spark, f"{sf_dir}/{name}.parquet")
    ]
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    file_hashes = union_by_name(
        read_table(spark, sf_dir, name).select(file_hash) for name in tables
    ).distinct()
    models = [
        filesystem.read_text(spark, path)
        for path in (config.language_model, config.quality_model)
        if path
    ]
    inputs = [asdict(config), models, file_hashes.agg(bit_xor("file")).first()[0]]
    return hashlib.sha256(json.dumps(inputs).encode()).hexdigest()


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so columns added by operators cannot overwrite the originals."""
    return docs.select(struct("*").alias("original"), "text")


if __name__ == "__main__":
    main()
