"""Queries for train/validation splits, id codes, target encodings and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.features.codes import first_seen_codes
from tillcast.features.encoding import backtest_encodings, fit_encodings
from tillcast.features.inputs import EmbeddingFeatures, EncodedFeatures
from tillcast.features.rows import select_model_rows
from tillcast.features.splits import (
    count_unseen_ids,
    last_training_month,
    with_random_split,
    with_time_split,
)
from tillcast.plans.modelling import (
    publish_monthly_table,
    random_split_rows,
    save,
    time_split_rows,
)
from tillcast.queries.workspace import load_modelling_sales, scratch_path
from tillcast.schemas import MONTH
from tillcast.sources.outputs import publish_parquet
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize


def random_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the model rows partitioned by the seeded 90/10 split, and return each row's assignment."""
    rows = with_random_split(select_model_rows(load_modelling_sales(spark, sf_dir)))
    return publish_parquet(rows, scratch_path(spark, "random_split"), ["split"]).select(
        "row_no", "split"
    )


def time_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's time-based split assignment and counts of rows with ids unseen in training."""
    rows = materialize(select_model_rows(load_modelling_sales(spark, sf_dir)))
    threshold = last_training_month(rows)
    split_rows = publish_parquet(
        with_time_split(rows, threshold), scratch_path(spark, "time_split"), ["split"]
    )
    return count_unseen_ids(split_rows).select(
        MONTH,
        lit(threshold).alias("threshold"),
        "split",
        "n_rows",
        "n_unseen_shop",
        "n_unseen_item",
    )


def first_seen_id_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign dense codes to shops and items in order of first appearance."""
    return first_seen_codes(load_modelling_sales(spark, sf_dir))


def target_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the target encoding of every shop and item, using the random training split."""
    rows = with_random_split(select_model_rows(load_modelling_sales(spark, sf_dir)))
    return publish_parquet(fit_encodings(rows), scratch_path(spark, "encodings"))


def backtest_target_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate how well encodings fitted on all earlier months predict each month's daily units."""
    return backtest_encodings(select_model_rows(load_modelling_sales(spark, sf_dir)))


def encoded_model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four features and the label for the target-encoded network."""
    rows = random_split_rows(load_modelling_sales(spark, sf_dir))
    features = EncodedFeatures.fit(rows)
    save(spark, features, scratch_path(spark, "features"))
    return features.transform(rows).select(
        "row_no", "split", *features.NUMERIC, "label"
    )


def embedding_model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids, month features and label for the embedding network."""
    rows = time_split_rows(load_modelling_sales(spark, sf_dir))
    features = EmbeddingFeatures.fit(rows)
    save(spark, features, scratch_path(spark, "features"))
    return features.transform(rows).select(
        "row_no", "split", *features.EMBEDDED, *features.NUMERIC, "label"
    )


def build_monthly_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return units and point-in-time features per shop, item and month, including rows with no sales."""
    return publish_monthly_table(
        RetailData.from_snapshot(spark, sf_dir), scratch_path(spark, "features")
    )
