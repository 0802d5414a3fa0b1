"""Document quality filtering with two fixed rules and gradient-boosted trees over text statistics.

Monotonic constraints make the trees behave like rules. All else being equal, more symbols or more repetition can
never increase a document's score, even for feature values that the training sample does not cover.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.boosting import (
    Node,
    compute_bin_edges,
    grow_tree,
    compute_residuals_and_hessians,
    prior_logit,
    sigmoid,
    to_bins,
)
from tillcast.llm.kernels import with_kernel_columns, sanitize_text
from tillcast.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
    collect_labelled_features,
)

N_BINS = 128
LEARNING_RATE = 0.2

# -1 makes the score non-increasing in the feature; 1 would make it non-decreasing.
MONOTONE_CONSTRAINTS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "capital_share": -1,
    "letterless_word_share": -1,
    "top_word_share": -1,
    "stutter_share": -1,
    "repeat_word_share": -1,
    "duplicate_line_share": -1,
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. Roots come first, and a right child follows its left sibling.

    A leaf has an infinite threshold and is its own left child, so every traversal can run for exactly ``depth`` steps.
    """

    intercept: float
    n_trees: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
    ) -> Forest:
        edges = compute_bin_edges(features, N_BINS)
        intercept = prior_logit(labels)
        bins = to_bins(features, edges)
        logits = np.full(len(labels), intercept)
        trees = []
        for _ in range(n_trees):
            trees.append(
                grow_tree(
                    bins,
                    *compute_residuals_and_hessians(logits, labels),
                    depth,
                    constraints,
                )
            )
            logits += LEARNING_RATE * trees[-1].predict(bins)
        return cls(intercept, n_trees, depth, *_flatten_trees(trees, edges))

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(np.arange(self.n_trees), (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return sigmoid(self.intercept + self.value[nodes].sum(axis=1))


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    max_rows: int = 20_000,
) -> Forest:
    """Fit the trees on the text statistics of at most ``max_rows`` documents labelled 1 (keep) or 0 (reject).

    Rows with a null label or key are skipped, and null text is treated as empty. If there are no labels, the trees
    score every text 0.5, so only the fixed rules filter documents.
    """
    if unknown_features := constraints.keys() - FEATURES:
        raise ValueError(f"Unknown features: {sorted(unknown_features)}")
    signs = np.sign([constraints.get(name, 0) for name in FEATURES])
    return Forest.fit(
        *collect_labelled_features(
            docs, labels, key_col, text_col, label_col, max_rows
        ),
        signs,
    )


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    text_col: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the quality filter flags and their supporting counts. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them repeated.
    - ``score``: the predicted probability of label 1. ``kept``: not ``base_failed``, and ``score >= min_score``.

    Each row is evaluated independently on its full text, so duplicate rows are kept and get the same result. Null
    and empty texts have zero counts and fail. Values exactly at a threshold pass. Existing columns with these names
    are overwritten. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> dict:
        counts = compute_text_counts(texts)
        return counts | {"score": forest.predict(build_feature_matrix(counts))}

    output_schema = ", ".join(
        [*(f"{name} long" for name in REPORTED_COUNTS), "score double"]
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    flag_cols = {"base_failed": failed, "kept": ~failed & (col("score") >= min_score)}
    return with_kernel_columns(
        docs, sanitize_text(text_col), score_batch, output_schema
    ).withColumns(flag_cols)


def _flatten_trees(trees: list[Node], edges: list[np.ndarray]) -> list[np.ndarray]:
    """Flatten the trees breadth-first into feature, threshold, left-child and value arrays."""
    queue, rows = list(trees), []
    for node_idx, node in enumerate(queue):
        if node.left is None:
            rows.append((0, np.inf, node_idx, LEARNING_RATE * node.value))
        else:
            rows.append((node.feature, edges[node.feature][node.cut], len(queue), 0.0))
            queue += [node.left, node.right]
    return [np.array(column) for column in zip(*rows, strict=True)]
