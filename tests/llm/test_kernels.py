import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, unhex

from tests.llm.texts import EDGE_CASE_TEXTS, split_words
from tillcast.llm import kernels, memo
from tillcast.llm.kernels import (
    CHUNK_ROWS,
    CHUNK_SIZE,
    TextParts,
    with_kernel_columns,
    iter_chunk_slices,
    sum_segments,
    sanitize_text,
)


def test_chunks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a"] * (CHUNK_ROWS + 1) + ["b" * 2 * CHUNK_SIZE, "c"])
    bounds = [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts)]
    assert bounds == [
        (0, CHUNK_ROWS),
        *((row, row + 1) for row in range(CHUNK_ROWS, CHUNK_ROWS + 3)),
    ]


def test_words_are_split_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = TextParts.words(pa.array(texts))
    actual = list(zip(words.owner, words.distinct.take(words.code).to_pylist()))
    assert actual == [
        (index, word) for index, text in enumerate(texts) for word in split_words(text)
    ]


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_kernel_receives_invalid_utf8_as_replacement_characters(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text"), lit(7).alias("_")
    )
    annotated = with_kernel_columns(
        df,
        sanitize_text("text"),
        lambda texts: {"text": pc.utf8_upper(texts)},
        "text string",
    )
    assert annotated.first().asDict() == {"text": "A\N{REPLACEMENT CHARACTER}B", "_": 7}


def test_arrow_batch_limit_is_set_only_if_not_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(kernels.BATCH_BYTES_CONFIG_KEY, "1000")
    for session, expected in (
        (default_session, kernels.BATCH_BYTES),
        (tuned_session, 1000),
    ):
        kernels.limit_arrow_batch_bytes(session)
        assert session.conf.get(kernels.BATCH_BYTES_CONFIG_KEY) == str(expected)


def test_cache_limits_entry_count_and_key_length(monkeypatch):
    monkeypatch.setattr(memo, "MAX_ENTRIES", 3)
    cache = memo.BoundedCache(len)
    assert [cache["x" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= memo.MAX_KEY_LENGTH
