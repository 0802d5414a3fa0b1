"""Exactly reproducible fine-tuning with full-batch Adam updates.

There is no dropout and no shuffling, and all arithmetic is in double precision. The result therefore does
not depend on row order, on the cluster, or on where a run was interrupted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.models.network import Network
from tillcast.models.perceptron import adam_update, backpropagate, forward
from tillcast.models.shards import Shards, packed_shards
from tillcast.session import create_local_dataframe
from tillcast.sources.versioned import CommitLog

LOSSES_SCHEMA = "n_updates int, loss double, val_loss double"
LABEL_VARIANCE = "label_variance"


def fine_tune(
    inputs: DataFrame,
    features: Sequence[str],
    initial_network: Network,
    n_updates: int,
    checkpoint_dir: str,
    learning_rate: float = 0.001,
) -> tuple[Network, DataFrame]:
    """Return the network after ``n_updates``, with training and validation loss initially and after each update.

    ``inputs`` holds one transformed row per group of rows with identical features: ``label`` is the group mean, and
    ``LABEL_VARIANCE`` may be omitted if labels are constant within each group. Weights and optimizer state are
    checkpointed after every update. A run resumes from a checkpoint with the same data, initial weights and learning
    rate; checkpoints from other runs are ignored.
    """
    spark = inputs.sparkSession
    log = CommitLog(spark, checkpoint_dir)
    if LABEL_VARIANCE not in inputs.columns:
        inputs = inputs.withColumn(LABEL_VARIANCE, lit(0.0))
    with packed_shards(inputs, [*features, LABEL_VARIANCE], dtype=np.float64) as shards:
        if shards.train.n_rows == 0:
            return initial_network, create_local_dataframe(
                spark, [(n, None, None) for n in range(n_updates + 1)], LOSSES_SCHEMA
            )

        run_key = f"{shards.digest} {learning_rate} {hashlib.sha256(initial_network.weights.tobytes()).hexdigest()}"
        weights, moments, losses = (
            initial_network.weights.copy(),
            np.zeros((2, len(initial_network.weights))),
            [],
        )
        if log.entry.get("run") == run_key and len(log.entry["losses"]) <= n_updates:
            weights, moments = np.array(log.entry["weights"]), np.array(
                log.entry["moments"]
            )
            losses = log.entry["losses"]

        for step in range(len(losses) + 1, n_updates + 1):
            loss, val_loss, gradient = _evaluate(shards, initial_network.sizes, weights)
            losses.append((step - 1, loss, val_loss))
            adam_update(weights, moments, gradient, step, learning_rate)
            log.commit(
                {
                    "run": run_key,
                    "weights": weights.tolist(),
                    "moments": moments.tolist(),
                    "losses": losses,
                }
            )
        loss, val_loss, _ = _evaluate(shards, initial_network.sizes, weights)
    return Network(initial_network.sizes, weights), create_local_dataframe(
        spark, [*losses, (n_updates, loss, val_loss)], LOSSES_SCHEMA
    )


def _evaluate(
    shards: Shards, layer_sizes: tuple[int, ...], weights: np.ndarray
) -> tuple[float, float | None, np.ndarray]:
    """Compute the training loss, validation loss and training loss gradient in a single pass.

    A group's mean squared error is the squared error against its mean label plus its label variance, which does not
    contribute to the gradient.
    """
    read_shards = shards.reader()

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, _ in read_shards(batches):
            arrays, variances = (
                shard.features[:, :-1],
                shard.labels,
                shard.counts,
            ), shard.features[:, -1]
            train_arrays = (array[shard.train] for array in arrays)
            train_error, gradient, _ = backpropagate(
                weights, layer_sizes, *train_arrays, n_learned=0
            )
            features, labels, counts = (array[shard.valid] for array in arrays)
            val_error = (
                np.square(forward(weights, layer_sizes, features) - labels) @ counts
            )
            within_group_errors = [
                variances[split] @ shard.counts[split]
                for split in (shard.train, shard.valid)
            ]
            errors = np.add([train_error, val_error], within_group_errors)
            yield pa.record_batch(
                {"shard": [shard.number], "totals": [np.r_[errors, gradient]]}
            )

    totals = shards.add_up(
        shards.packed.drop("ids").mapInArrow(
            evaluate_partition, "shard bigint, totals array<double>"
        )
    )
    return (
        shards.train.loss(totals[0]),
        shards.valid.loss(totals[1]),
        totals[2:] / shards.train.n_rows,
    )
