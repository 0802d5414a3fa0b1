import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from tests.helpers import get_executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, generate_text
from tillcast.llm import queries
from tillcast.llm.piece_vocabulary import PieceVocabulary
from tillcast.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tillcast.session import create_local_dataframe


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return PieceVocabulary.read(model_file)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_corpus_matches_sentencepiece(spark, corpus_folder, corpus, library):
    result_df = queries.sentence_piece_digests(spark, corpus_folder)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    encoded = {doc_id: library.encode(row.text) for doc_id, row in corpus.items()}
    assert collect_by_doc_id(result_df) == {
        doc_id: (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(library.decode(token_ids)),
        )
        for doc_id, token_ids in encoded.items()
    }


def test_encoding_matches_sentencepiece_on_edge_case_texts(vocabulary, library):
    rng = random.Random(0)
    edge_case_fragments = [
        *" ▁\n\r\t\x00😀\U0010ffff�a=-",
        "  ",
        "<s>",
        "<unk>",
        "<0x41>",
    ]
    texts = [
        *vocabulary.pieces,
        *(
            "".join(rng.choices(vocabulary.pieces, k=6)).replace(" ", "")
            for _ in range(3000)
        ),
        *(
            "".join(rng.choices(edge_case_fragments, k=rng.randint(1, 20)))
            for _ in range(3000)
        ),
        *(
            pattern * n + suffix
            for pattern in (*" a-=*", "ab")
            for n in range(1, 70)
            for suffix in ("", "the", "\n")
        ),
    ]
    token_ids = PieceEncoder(vocabulary).encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert PieceDecoder(vocabulary).decode(token_ids) == library.decode(
        token_ids.to_pylist()
    )


def test_decoding_matches_sentencepiece_on_non_canonical_id_sequences(
    vocabulary, library
):
    rng = random.Random(0)
    pieces = (
        "<unk> <s> </s> ▁ ▁▁ ▁the a <0x20> <0xE2> <0x96> <0x81> <0xC3> <0xFF>".split()
    )
    token_ids = [
        library.piece_to_id(rng.choices(pieces, k=rng.randint(1, 8)))
        for _ in range(5000)
    ]
    assert PieceDecoder(vocabulary).decode(pa.array(token_ids)) == library.decode(
        token_ids
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join([generate_text(0, 1000)] * 150),
        generate_text(1, 5000).replace(" ", ""),
    ]
    docs = documents(spark, texts).withColumns(
        {"token_ids": lit("old"), "decoded": lit(0)}
    )
    rows = sorted(
        decode_pieces(encode_pieces(docs.union(docs), vocabulary), vocabulary)
        .drop("text")
        .collect()
    )
    assert rows[::2] == rows[1::2]
    assert [row[1:] for row in rows[::2]] == [
        (library.encode(text or ""), text or "") for text in texts
    ]


def test_handles_null_ids_and_empty_input(spark, vocabulary):
    token_ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([None],), ([-1, 99_999],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in decode_pieces(token_ids_df, vocabulary).collect()
    ] == ["", "", " ⁇ ", " ⁇  ⁇ "]
    assert encode_pieces(documents(spark, []), vocabulary).collect() == []


def test_rejects_model_that_collapses_whitespace(model_file, tmp_path):
    collapse_whitespace_spec = bytes([3 << 3 | 2, 2, 4 << 3, 1])
    (tmp_path / "other.model").write_bytes(
        Path(model_file).read_bytes() + collapse_whitespace_spec
    )
    with pytest.raises(ValueError, match="keep every space"):
        PieceVocabulary.read(f"{tmp_path}/other.model")
