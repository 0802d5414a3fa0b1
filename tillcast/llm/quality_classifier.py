"""Quality scoring with a generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker 2013).

Shallow trees are boosted round-robin on one feature at a time, then on the few feature pairs that best explain the
residuals. Each term's trees are summed into a single lookup table, so a text's log odds are a sum of table entries
and every table can be plotted for inspection.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.boosting import (
    compute_bin_edges,
    grow_tree,
    compute_residuals_and_hessians,
    prior_logit,
    sigmoid,
    to_bins,
)
from tillcast.llm.kernels import with_kernel_columns, sanitize_text
from tillcast.llm.text_statistics import (
    compute_text_counts,
    build_feature_matrix,
    collect_labelled_features,
)

N_BINS = 64
TREE_DEPTH = 2
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """Additive classifier. ``tables`` maps a feature index, or a pair of them, to per-bin log-odds contributions."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        cycles: int = 40,
        n_pairs: int = 6,
    ) -> AdditiveModel:
        edges = compute_bin_edges(features, N_BINS)
        intercept = prior_logit(labels)
        bins = to_bins(features, edges)
        logits = np.full(len(labels), intercept)
        main_terms = [_Term((feature,), bins, edges) for feature in range(len(edges))]
        main_effects, logits = _fit_cyclic_boosting(main_terms, logits, labels, cycles)

        derivatives = compute_residuals_and_hessians(logits, labels)
        pairs = sorted(
            combinations(range(len(edges)), 2),
            key=lambda pair: -_Term(pair, bins, edges).promise(*derivatives),
        )
        interaction_terms = [_Term(pair, bins, edges) for pair in pairs[:n_pairs]]
        interactions, _ = _fit_cyclic_boosting(
            interaction_terms, logits, labels, cycles
        )
        return cls(intercept, edges, main_effects | interactions)

    def predict(self, features: np.ndarray) -> np.ndarray:
        bins = to_bins(features, self.edges)
        return sigmoid(
            self.intercept
            + sum(table[tuple(bins[list(term)])] for term, table in self.tables.items())
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, using full-text statistics computed in Spark.

    Rows with a null label or key are skipped, and null text is treated as empty. If there are no labels, the model
    scores every text 0.5.
    """
    return AdditiveModel.fit(
        *collect_labelled_features(docs, labels, key_col, text_col, label_col, max_rows)
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored independently on its full text, so duplicate rows are kept and get the same score. Null text
    is treated as empty. Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": model.predict(build_feature_matrix(compute_text_counts(texts)))
        }

    scored = with_kernel_columns(
        docs, sanitize_text(text_col), score_batch, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _Term:
    """A model term over the bin grid of one or two features. Trees are fit on per-cell aggregates instead of rows."""

    def __init__(
        self, features: tuple[int, ...], bins: np.ndarray, edges: list[np.ndarray]
    ) -> None:
        self.features = features
        self.shape = tuple(len(edges[feature]) + 1 for feature in features)
        self.grid = np.indices(self.shape).reshape(len(features), -1)
        self.cell_of_row = np.ravel_multi_index(tuple(bins[list(features)]), self.shape)

    def steps(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Fit a shallow tree and return its log-odds update for each cell."""
        cell_sums = [
            np.bincount(self.cell_of_row, weights, self.grid.shape[1])
            for weights in (residuals, hessians)
        ]
        return grow_tree(self.grid, *cell_sums, TREE_DEPTH).predict(self.grid)

    def promise(self, residuals: np.ndarray, hessians: np.ndarray) -> float:
        """Return a first-order estimate of the loss reduction from fitting one tree on this term."""
        return float(
            (residuals * self.steps(residuals, hessians)[self.cell_of_row]).sum()
        )


def _fit_cyclic_boosting(
    terms: list[_Term], logits: np.ndarray, labels: np.ndarray, cycles: int
) -> tuple[dict[tuple[int, ...], np.ndarray], np.ndarray]:
    """Boost the terms round-robin. Small updates spread an effect across correlated features regardless of order."""
    tables = {term.features: np.zeros(term.shape) for term in terms}
    for term in terms * cycles:
        updates = LEARNING_RATE * term.steps(
            *compute_residuals_and_hessians(logits, labels)
        )
        tables[term.features] += updates.reshape(term.shape)
        logits = logits + updates[term.cell_of_row]
    return tables, logits
