import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.failures import losing_shuffle_files
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, generate_text
from tillcast.llm import queries
from tillcast.llm.sharding import Histogram, ShardLayout, shard_by_bytes
from tillcast.session import create_local_dataframe


def expected_row_size(text):
    return len((text or "").encode()) + 16


def assert_balanced_and_contiguous(rows, layout):
    slots_by_shard = defaultdict(list)
    shard_sizes = np.zeros(layout.n_shards)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert (
        all(
            sorted(slots) == list(range(len(slots)))
            for slots in slots_by_shard.values()
        )
        and min(slots_by_shard) >= 0
    )
    boundary_errors = np.abs(
        shard_sizes.cumsum() - shard_sizes.mean() * np.arange(1, layout.n_shards + 1)
    )
    assert (
        boundary_errors.max()
        <= max(layout.tolerance * shard_sizes.mean(), max(row.size for row in rows) / 2)
        + 1e-6
    )


def test_sample_corpus_round_trips_through_shards(spark, corpus_folder, corpus):
    actual = collect_by_doc_id(queries.build_document_shards(spark, corpus_folder))
    expected = {
        doc_id: (expected_row_size(doc.text), zlib.crc32(doc.text.encode()), "bytes")
        for doc_id, doc in corpus.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    assert_balanced_and_contiguous(actual.values(), ShardLayout(40))


def test_zero_tolerance_shards_match_global_sort(spark):
    keys = [None, -(2**63) + 1, -5, *(i**5 for i in range(400)), 2**63 - 1]
    rows = [(key, "é" * (i * 37 % 101)) for i, key in enumerate(keys)]
    byte_offsets = np.cumsum([0, *(expected_row_size(text) for _, text in rows)])
    boundaries = [
        int(np.abs(byte_offsets - byte_offsets[-1] * shard / 7).argmin())
        for shard in range(8)
    ]
    expected = [
        (shard, slot)
        for shard in range(7)
        for slot in range(boundaries[shard + 1] - boundaries[shard])
    ]

    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        5
    )
    shards = shard_by_bytes(
        docs, ShardLayout(7, tolerance=0, part_bytes=2000), order=[col("doc_id")]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(shards.rows.select("doc_id", "shard", "slot"))
    ] == expected
    assert collect_sorted_rows(shards.index) == list(
        zip(range(7), np.diff(boundaries), np.diff(byte_offsets[boundaries]))
    )


def test_uses_few_histogram_passes_and_one_shuffle_and_is_partition_invariant(
    spark, monkeypatch
):
    passes, original_count = [], Histogram.count
    monkeypatch.setattr(
        Histogram, "count", lambda *args: passes.append(1) or original_count(*args)
    )

    def build_sharded_df(n_partitions):
        docs = spark.range(0, 30_000, 1, n_partitions).selectExpr(
            "id AS doc_id", "repeat(id, id % 9 + 1) AS text"
        )
        return shard_by_bytes(docs, ShardLayout(10)).rows

    result_df = build_sharded_df(3)
    assert 2 < len(passes) <= 5 and get_executed_plan(result_df).count("Exchange") == 1
    assert_balanced_and_contiguous(result_df.collect(), ShardLayout(10))
    assert collect_sorted_rows(build_sharded_df(7)) == collect_sorted_rows(result_df)


def test_identical_texts_are_colocated_unless_heavily_skewed(spark):
    texts = (
        [generate_text(seed, 10) for seed in range(200)] * 3
        + [generate_text(-1, 10)] * 400
        + [generate_text(-2, 60)]
    )
    rows = shard_by_bytes(documents(spark, texts), ShardLayout(9)).rows.collect()
    assert_balanced_and_contiguous(rows, ShardLayout(9))
    n_shards_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert n_shards_by_text.pop(generate_text(-1, 10)) >= 4 and set(
        n_shards_by_text.values()
    ) == {1}


def test_heavily_duplicated_rows_are_balanced_across_shards(spark):
    rows = [(None, "same")] * 900 + [
        (doc_id, generate_text(doc_id, 3)) for doc_id in range(300)
    ]
    layout = ShardLayout(6)
    actual = shard_by_bytes(
        create_local_dataframe(spark, rows, "doc_id long, text string"), layout
    ).rows.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, layout)


def test_large_shards_are_written_in_ordered_parts_despite_shuffle_file_loss(
    spark, tmp_path
):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(600)])
    layout = ShardLayout(2, part_bytes=8000)
    with losing_shuffle_files(spark, seconds_apart=0.2):
        shards = shard_by_bytes(docs, layout).write(f"{tmp_path}/shards")
    assert collect_sorted_rows(shards.rows.select(docs.columns)) == collect_sorted_rows(
        docs
    )
    for shard, n_rows, n_bytes in shards.index.collect():
        parts = [
            pq.read_table(file)
            for file in sorted(
                Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet")
            )
        ]
        part_sizes = [sum(part["size"].to_pylist()) for part in parts]
        assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
            range(n_rows)
        )
        assert (
            sum(part_sizes) == n_bytes
            and len(parts) > 3
            and max(part_sizes) <= 2 * layout.part_bytes
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (99, generate_text(0, 200_000)),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        dict.fromkeys(
            ["Size", "shard", "slot", "key", "row", "part", "a.b"], lit("mine")
        )
    )
    result_df = shard_by_bytes(docs, ShardLayout(5)).rows
    assert result_df.columns == [
        "doc_id",
        "text",
        "key",
        "row",
        "part",
        "a.b",
        "size",
        "slot",
        "shard",
    ]
    actual = result_df.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (*row, *["mine"] * 4, expected_row_size(row[1])) for row in rows
    )
    assert_balanced_and_contiguous(actual, ShardLayout(5))


@pytest.mark.parametrize("texts, n_shards", [([], 3), (["only"], 3), (["a", "b"], 1)])
def test_handles_empty_input_single_row_and_single_shard(
    spark, tmp_path, texts, n_shards
):
    shards = shard_by_bytes(documents(spark, texts), ShardLayout(n_shards)).write(
        f"{tmp_path}/shards"
    )
    assert sorted(row.slot for row in shards.rows.collect()) == list(range(len(texts)))
    assert shards.index.agg(count("*"), F.sum("n_rows")).first() == (
        n_shards,
        len(texts),
    )


def test_rejects_layout_with_zero_shards():
    with pytest.raises(ValueError, match="number of shards"):
        ShardLayout(0)
