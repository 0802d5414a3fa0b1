"""Predefined corpus queries. Each takes ``(spark, folder)``, where ``folder`` contains the Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has ``doc_id`` and a 0/1
``quality``. ``conversations`` has one row per message, with ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    to_json,
)

from tillcast.llm.byte_pairs import BytePairEncoder
from tillcast.llm.chat_transcripts import format_conversations
from tillcast.llm.fingerprints import add_fingerprints, as_hex
from tillcast.llm.language_id import fit_language_model, identify_language
from tillcast.llm.license_scan import format_labels, scan_licenses
from tillcast.llm.license_templates import BASE_PHRASES, TEMPLATES
from tillcast.llm.merkle_manifest import build_manifest
from tillcast.llm.mixing import Mix, measure_documents, mix_sources, set_targets
from tillcast.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tillcast.llm.piece_vocabulary import PieceVocabulary
from tillcast.llm.quality_classifier import fit_quality_classifier, score_quality
from tillcast.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from tillcast.llm.sentence_pieces import encode_pieces
from tillcast.llm.sharding import ShardLayout, shard_by_bytes
from tillcast.llm.spelling_variants import (
    VariantRules,
    group_spellings,
    extract_word_occurrences,
)
from tillcast.llm.token_shards import ShardFormat, read_shards, write_shards
from tillcast.operators.ordering import sum_before, with_scans
from tillcast.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Assign each row to a fold by the CRC32 of its key, so other tools can reproduce the split."""
    return crc32(col(key_col).cast("string").cast("binary")) % n_folds


def build_cyclic_mix(docs: DataFrame) -> Mix:
    """Weight the sources 5, 2, 1, 5, ... in name order, and mix 150% of the total word count over at most 2 epochs."""
    doc_sizes = measure_documents(docs)
    sources = doc_sizes.select(
        "source", col("source").isNull().alias("unnamed")
    ).distinct()
    ranked_sources = with_scans(
        sources, [], ["unnamed", "source"], place=sum_before(lit(1))
    )
    weights = ranked_sources.withColumn(
        "weight", lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    )
    return mix_sources(
        doc_sizes, set_targets(doc_sizes, weights, MIX_SCALE, MAX_EPOCHS)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", assign_fold("doc_id", 3) == 1
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality. One fifth of the labels are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    model = fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model, threshold=threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def canonical_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as turns and as ChatML, inferring any missing message roles."""
    return format_conversations(read_table(spark, folder, "conversations"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, with the similarity of its best-matching span as ``score``.

    Matches of the three base phrases are also reported separately: their count and the first and last start offsets.
    """
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(
            [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
        ),
    )
    return scanned.select(
        "doc_id",
        col("n_words").cast("long"),
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint as a 128-character hex string."""
    docs = add_fingerprints(read_table(spark, folder, "documents"))
    return docs.select("doc_id", as_hex(docs.fingerprint).alias("fingerprint"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts with at least 80% word-bigram similarity."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that ``build_cyclic_mix`` samples from each document, and their schedule slots."""
    mix = build_cyclic_mix(read_table(spark, folder, "documents"))
    schedule_cols = ["first_slot", "last_slot", "n_blocks"]
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *schedule_cols
    )


def sentence_piece_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded text."""
    vocabulary = PieceVocabulary.read(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encode_pieces(
        read_table(spark, folder, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality filter flags, the counts used by the fixed rules, and the model score."""
    docs = read_table(spark, folder, "documents")
    scored = apply_quality_rules(
        docs, fit_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    return scored.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "score")


def build_token_shards(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to scratch space as token shards, then read the records back."""
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    shards_path = f"{create_scratch_folder(spark, 'shards').path}/shards"
    write_shards(
        read_table(spark, folder, "documents"),
        shards_path,
        encoder,
        ShardFormat(separator_id=encoder.n_ids),
    )
    return (
        read_shards(spark, shards_path)
        .withColumn("tokens_sha256", sha2("token_bytes", 256))
        .drop("token_bytes")
    )


def build_document_shards(
    spark: SparkSession, folder: str, n_shards: int = 40
) -> DataFrame:
    """Write all documents to scratch space in shards balanced by byte size, then read the rows back.

    ``law`` names the balancing strategy. ``grown_shard``, the assignment with ``n_shards + 1`` shards, is null because
    under this strategy it depends on the other documents. Null text has the same checksum as empty text.
    """
    shards = shard_by_bytes(
        read_table(spark, folder, "documents"), ShardLayout(n_shards)
    )
    return shards.write(
        f"{create_scratch_folder(spark, 'shards').path}/shards"
    ).rows.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle manifest, with its inclusion proof."""
    return build_manifest(read_table(spark, folder, "documents")).proofs()


def find_spelling_variants(
    spark: SparkSession, folder: str, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return the corpus vocabulary, mapping each likely misspelling to its much more frequent canonical form."""
    return group_spellings(
        extract_word_occurrences(
            read_table(spark, folder, "documents"), rules.min_length
        ),
        rules,
    )
