"""Tests for Merkle manifests. All tampering is simulated."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.failures import losing_shuffle_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    merkle_leaf,
    merkle_proofs,
    generate_text,
    uses_python_udf,
    sha256,
)
from tillcast.llm import merkle_manifest, queries
from tillcast.llm.merkle_manifest import (
    Manifest,
    MerkleTreeConfig,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tillcast.session import create_local_dataframe

SMALL_TREE_CONFIG = MerkleTreeConfig(fields=("doc_id", "source", "text"), fanout=3)
ROWS = [(key, "ab"[key % 2], f"text {key}") for key in range(12)] + [
    (None, "a", "no key"),
    *[(50, "b", "twice")] * 2,
]


def table(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )


def assert_matches_reference_proofs(proofs, rows, fanout):
    actual = [
        (row.leaf, row.subroot, row.root, [tuple(step) for step in row.proof])
        for row in proofs.collect()
    ]
    assert sorted(actual) == sorted(merkle_proofs(rows, fanout))


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(table(spark, ROWS), SMALL_TREE_CONFIG)


def test_sample_corpus_matches_reference_with_one_window_per_level(
    spark, corpus_folder, corpus
):
    proofs = queries.build_merkle_proofs(spark, corpus_folder)
    plan = get_executed_plan(proofs)
    assert (
        not uses_python_udf(proofs)
        and "Join" not in plan
        and plan.count("Exchange") == plan.count("Window ") == 3
    )
    assert_matches_reference_proofs(
        proofs,
        [[doc[name] for name in MerkleTreeConfig().fields] for doc in corpus.values()],
        16,
    )


def test_multi_window_trees_of_varying_height_tolerate_worker_loss(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(merkle_manifest, "RUNS_PER_WINDOW", 2)
    source_sizes = {
        None: 2,
        "": 1,
        "B": 3,
        "a": 4,
        "b": 9,
        "c": 10,
        "é": 1,
        "�": 27,
        "😀": 28,
        "hot": 100,
    }
    rows = [
        (i * 7919 % 1000 - 500, source, "text")
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    with losing_shuffle_files(spark, seconds_apart=0.1):
        assert_matches_reference_proofs(
            build_manifest(
                table(spark, rows).repartition(3), SMALL_TREE_CONFIG
            ).proofs(),
            rows,
            3,
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (key, "odd", text)
        for key, text in enumerate([*EDGE_CASE_TEXTS, "-", generate_text(0, 200_000)])
    ]
    rows += [
        (None, None, None),
        (None, "odd", "x"),
        (3, "odd", "same key"),
        rows[3],
        rows[3],
    ]
    docs = table(spark, rows).withColumns(
        dict.fromkeys(["tree", "key", "digest", "position", "leaf"], lit(0))
    )
    edge_case_manifest = build_manifest(docs, SMALL_TREE_CONFIG)
    assert_matches_reference_proofs(edge_case_manifest.proofs(), rows, 3)
    assert [
        (row.status, row.verified) for row in edge_case_manifest.verify(docs).collect()
    ] == [("intact", True)] * len(rows)


def test_single_row_root_equals_leaf_hash(spark):
    proofs = build_manifest(table(spark, ROWS[:1]), SMALL_TREE_CONFIG).proofs()
    leaf = sha256("1:01:a6:text 0")
    assert collect_sorted_rows(
        proofs.select("leaf", "subroot", "root", proof_digest(proofs.proof))
    ) == [(*[leaf] * 3, sha256(""))]


def test_handles_empty_input(spark):
    empty_manifest = build_manifest(table(spark, []), SMALL_TREE_CONFIG)
    assert empty_manifest.root is None and empty_manifest.proofs().collect() == []
    assert collect_sorted_rows(
        empty_manifest.verify(table(spark, ROWS[:1])).select("status", "verified")
    ) == [("unlisted", False)]


def test_root_can_be_recomputed_from_row_and_proof(spark, manifest):
    docs_with_proofs = table(spark, ROWS[:12]).join(
        manifest.proofs().select("doc_id", "proof"), "doc_id"
    )
    assert (
        collect_sorted_rows(
            docs_with_proofs.select(
                compute_root_from_proof(
                    SMALL_TREE_CONFIG.leaf(), docs_with_proofs.proof
                )
            )
        )
        == [(manifest.root,)] * 12
    )


def test_reloaded_manifest_reports_every_change_type(spark, manifest, tmp_path):
    manifest.write(f"{tmp_path}/manifest")
    reloaded_manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    assert (reloaded_manifest.shape, reloaded_manifest.root) == (
        SMALL_TREE_CONFIG,
        manifest.root,
    )
    modified_rows = [
        (0, "a", "Text 0"),
        (1, "a", "text 1"),
        *ROWS[3:12],
        ROWS[3],
        (None, "a", None),
        ROWS[-1],
        (99, "c", ""),
    ]
    results = reloaded_manifest.verify(table(spark, modified_rows)).collect()
    expected = {
        (0, "altered"): 1,
        (1, "altered"): 1,
        (None, "altered"): 1,
        (2, "missing"): 1,
        (50, "missing"): 2,
    }
    expected |= {(3, "unlisted"): 1, (99, "unlisted"): 1} | {
        (key, "intact"): 1 for key in range(3, 12)
    }
    assert Counter((row.doc_id, row.status) for row in results) == expected
    assert all(row.verified == (row.status == "intact") for row in results)
    root_after_one_change = merkle_proofs([modified_rows[0], *ROWS[1:]], 3)[0][2]
    assert [row.folded_root for row in results if row.doc_id == 0] == [
        root_after_one_change
    ]


def test_tampered_row_fails_verification_even_with_forged_leaf(spark, manifest):
    forged_row = (0, "a", "forged")
    leaves = manifest.group_levels[0].replace(
        merkle_leaf(ROWS[0]), merkle_leaf(forged_row), "digest"
    )
    forged_manifest = replace(
        manifest, group_levels=[leaves, *manifest.group_levels[1:]]
    )
    assert (
        not forged_manifest.verify(table(spark, [forged_row, *ROWS[1:]]))
        .filter("doc_id = 0")
        .first()
        .verified
    )


def test_change_affects_only_its_own_group_subroot(spark, manifest):
    modified_manifest = build_manifest(table(spark, ROWS[1:]), SMALL_TREE_CONFIG)
    assert modified_manifest.root != manifest.root
    assert [
        row.source
        for row in modified_manifest.subroots().subtract(manifest.subroots()).collect()
    ] == ["a"]
