import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import expr, lit

from tests.llm.failures import losing_shuffle_files
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tillcast.llm import queries, token_shards
from tillcast.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from tillcast.llm.feistel import FeistelPermutation
from tillcast.llm.token_shards import (
    ShardFormat,
    iterate_sequences,
    read_shards,
    write_shards,
)
from tillcast.session import create_local_dataframe

SEPARATOR = 50256


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(tokenizer, texts, sequence_length, separator=SEPARATOR):
    """Return the packed token sequences in document order and the token count excluding padding."""
    tokens = [
        token
        for text in texts
        for token in (*tokenizer.encode_ordinary(text or ""), separator)
    ]
    return np.array(tokens + [separator] * (-len(tokens) % sequence_length)).reshape(
        -1, sequence_length
    ), len(tokens)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 65, 100_003])
def test_permutation_is_bijective_and_round_trips(size):
    indices = np.arange(size)
    permutation = FeistelPermutation(size, "key")
    assert np.array_equal(np.sort(permutation.apply(indices)), indices)
    assert np.array_equal(permutation.invert(permutation.apply(indices)), indices)


def test_permutation_is_uncorrelated_depends_on_key_and_supports_large_domains():
    indices = np.arange(50_000)
    permuted_a, permuted_b = (
        FeistelPermutation(50_000, key).apply(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.02
    )
    large_permutation = FeistelPermutation(3 * 10**15, "a")
    assert np.array_equal(
        large_permutation.invert(large_permutation.apply(indices)), indices
    )
    with pytest.raises(ValueError):
        large_permutation.apply([-1])


def test_per_word_encoding_matches_tiktoken(library):
    rng = random.Random(0)
    fragments = [
        *" \n\r\t\x1c\x85\xa0\N{EM SPACE}\N{ZERO WIDTH SPACE}😀'.",
        "  ",
        "'s",
        "word",
        "12",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encoded = BytePairEncoder(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS)
    ).encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_writes_all_sample_corpus_tokens(spark, corpus_folder, corpus, library):
    sequences, n_tokens = packed(
        library, [corpus[doc_id].text for doc_id in sorted(corpus)], 2048
    )
    rows = sorted(queries.build_token_shards(spark, corpus_folder).collect())
    assert (
        [row.slot for row in rows]
        == sorted(row.sequence for row in rows)
        == list(range(len(sequences)))
    )
    assert sum(row.n_tokens for row in rows) == n_tokens
    assert all(
        row.tokens_sha256
        == hashlib.sha256(sequences[row.sequence].astype("<u2")).hexdigest()
        for row in rows
    )


@pytest.mark.parametrize(("id_bytes", "separator"), [(2, SEPARATOR), (4, 70_000)])
def test_shards_have_a_fixed_stride_and_resume_at_any_slot(
    spark, tmp_path, encoder, library, id_bytes, separator
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join([generate_text(0, 1000)] * 100),
        *(generate_text(seed, 40) for seed in range(50)),
    ]
    docs = (
        documents(spark, texts)
        .repartition(id_bytes)
        .withColumns(dict.fromkeys(["id", "slot", "run"], lit(0)))
    )
    folder = f"{tmp_path}/shards"
    layout = write_shards(
        docs,
        folder,
        encoder,
        ShardFormat(separator, 100, 700, id_bytes, key="second epoch"),
    )

    sequences, n_tokens = packed(library, texts, 100, separator)
    sequences_by_slot = sequences[layout.permutation.invert(np.arange(len(sequences)))]
    file_sizes = [path.stat().st_size for path in sorted(Path(folder).glob("part-*"))]
    assert layout.n_tokens == n_tokens and len(file_sizes) == layout.n_shards > 3
    assert (
        set(file_sizes[:-1]) == {700 * layout.stride}
        and sum(file_sizes) == len(sequences) * layout.stride
    )
    for first_slot in (0, 700, 1234, len(sequences)):
        assert [
            row.tolist() for row in iterate_sequences(folder, first_slot)
        ] == sequences_by_slot[first_slot:].tolist()
    resumed_rows = sorted(
        read_shards(spark, folder, 1234)
        .select("slot", "shard", "byte_offset", "token_bytes")
        .collect()
    )
    assert resumed_rows[0][:3] == (1234, 1, 534 * layout.stride)
    assert (
        b"".join(row.token_bytes for row in resumed_rows)
        == sequences_by_slot[1234:].astype(layout.id_type).tobytes()
    )


def test_null_keys_sort_first_and_duplicate_rows_are_preserved(
    spark, tmp_path, encoder, library
):
    docs = create_local_dataframe(
        spark,
        [(9, "last"), (3, "twice"), (None, "first"), (3, "twice")],
        "doc_id long, text string",
    )
    write_shards(docs, f"{tmp_path}/shards", encoder, ShardFormat(SEPARATOR, 32))
    expected, _ = packed(library, ["first", "twice", "twice", "last"], 32)
    assert np.array_equal(list(iterate_sequences(f"{tmp_path}/shards")), expected)


def test_empty_input_writes_no_sequences_and_overwrite_is_rejected(
    spark, tmp_path, encoder
):
    folder = f"{tmp_path}/shards"
    assert (
        write_shards(
            documents(spark, []), folder, encoder, ShardFormat(SEPARATOR)
        ).n_shards
        == 0
    )
    assert read_shards(spark, folder).collect() == list(iterate_sequences(folder)) == []
    with pytest.raises(FileExistsError):
        write_shards(
            documents(spark, ["text"]), folder, encoder, ShardFormat(SEPARATOR)
        )


def test_rejects_token_id_overflow(spark, tmp_path, encoder):
    with pytest.raises(Exception, match="does not fit in 2 bytes"):
        write_shards(
            documents(spark, ["text"]),
            f"{tmp_path}/shards",
            encoder,
            ShardFormat(70_000),
        )


def test_slot_assignment_is_unaffected_by_shuffle_file_loss(
    spark, no_broadcasts, tmp_path, encoder, library
):
    texts = [generate_text(seed, 60) for seed in range(200)]
    folder = f"{tmp_path}/shards"
    docs = documents(spark, texts).repartition(4, "doc_id")
    with losing_shuffle_files(spark, seconds_apart=0.1):
        layout = write_shards(
            docs, folder, encoder, ShardFormat(SEPARATOR, 64, sequences_per_shard=20)
        )
    sequences, _ = packed(library, texts, 64)
    sequences_by_slot = sequences[layout.permutation.invert(np.arange(len(sequences)))]
    assert np.array_equal(list(iterate_sequences(folder)), sequences_by_slot)


class ByteEncoder:
    def encode(self, texts):
        return pa.array(
            [list(text.encode()) for text in texts.to_pylist()], pa.list_(pa.int32())
        )


@pytest.mark.parametrize("is_stored_by_id", [True, False])
def test_id_gaps_split_runs_only_when_runs_interleave(
    spark, tmp_path, monkeypatch, is_stored_by_id
):
    run_counts = []
    original_cut = token_shards._cut_at_sequences
    monkeypatch.setattr(
        token_shards,
        "_cut_at_sequences",
        lambda *args: run_counts.append(args[0].count()) or original_cut(*args),
    )
    docs = (
        spark.range(0, 900, 1, 3)
        .filter("id % 3 > 0")
        .selectExpr("id AS doc_id", "repeat(id, id % 4) AS text")
    )
    input_df = (
        docs
        if is_stored_by_id
        else docs.repartition(4, expr("doc_id DIV 3")).sortWithinPartitions("doc_id")
    )
    write_shards(
        input_df,
        f"{tmp_path}/shards",
        ByteEncoder(),
        ShardFormat(separator_id=0, sequence_length=4096),
    )
    expected = [
        byte for _, text in sorted(docs.collect()) for byte in f"{text}\0".encode()
    ]
    assert (
        next(iterate_sequences(f"{tmp_path}/shards"))[: len(expected)].tolist()
        == expected
    )
    assert run_counts == [3 if is_stored_by_id else 300]


@pytest.mark.parametrize(("runs_per_block", "n_stretches"), [(1024, 4), (4, 8)])
def test_start_offsets_are_joined_per_file_split_not_per_run(
    spark, tmp_path, monkeypatch, runs_per_block, n_stretches
):
    lookup_sizes = []
    monkeypatch.setattr(token_shards, "RUNS_PER_BLOCK", runs_per_block)
    monkeypatch.setattr(
        token_shards,
        "broadcast_if_small",
        lambda lookup: lookup_sizes.append(lookup.count()) or lookup,
    )
    # Simulate four file splits of five runs each. One task reads splits 0 and 2; the other reads splits 3 and 1.
    ids_df = spark.range(0, 4 * 5120, 1, 2).selectExpr(
        "array(0, 2, 3, 1)[int(id DIV 5120)] * 5120 + id % 5120 AS id"
    )
    docs = ids_df.selectExpr("2 * id AS doc_id", "repeat(id, id % 3) AS text")
    write_shards(
        docs,
        f"{tmp_path}/shards",
        ByteEncoder(),
        ShardFormat(separator_id=0, sequence_length=2**17),
    )
    expected = [
        byte for _, text in sorted(docs.collect()) for byte in f"{text}\0".encode()
    ]
    assert (
        next(iterate_sequences(f"{tmp_path}/shards"))[: len(expected)].tolist()
        == expected
    )
    assert lookup_sizes == [n_stretches]
