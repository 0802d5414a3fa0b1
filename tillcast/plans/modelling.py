"""Training, scoring and forecasting jobs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.features.inputs import EmbeddingFeatures, EncodedFeatures
from tillcast.features.monthly import build_monthly_features
from tillcast.features.rows import TARGET, select_model_rows, aggregate_by_features
from tillcast.features.splits import is_training, with_random_split, with_time_split
from tillcast.models.demand import EmbeddingModel, EncodedModel
from tillcast.models.forecast import MonthlyForecaster
from tillcast.models.full_batch import LABEL_VARIANCE, fine_tune
from tillcast.models.settings import (
    EMBEDDING_SETTINGS,
    ENCODED_SETTINGS,
    TrainingSettings,
)
from tillcast.operators.cleaning import merge_shops
from tillcast.session import run_concurrently, unsorted_writes
from tillcast.sources.outputs import publish_csv, publish_parquet, publishing
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.training_files import read_training_files

PREDICTION_COLUMNS = ("row_no", TARGET, "label", "scaled_prediction", "predicted_units")

Model = EncodedModel | EmbeddingModel


def random_split_rows(clean_sales: DataFrame) -> DataFrame:
    """Return materialized model rows with a random 10% held out for validation."""
    return materialize(with_random_split(select_model_rows(clean_sales)))


def time_split_rows(clean_sales: DataFrame) -> DataFrame:
    """Return materialized model rows with the last 10% of months held out for validation."""
    return with_time_split(materialize(select_model_rows(clean_sales)))


def save(
    spark: SparkSession,
    artifact: Model | EncodedFeatures | EmbeddingFeatures,
    path: str,
) -> None:
    """Publish a model or its fitted features, replacing any previous version only after all parts are written."""
    with publishing(spark, path) as staging_path:
        artifact.write(staging_path)


@scratch_scope()
def train_encoded_model(
    spark: SparkSession,
    clean_csv_folder: str,
    output_folder: str,
    settings: TrainingSettings = ENCODED_SETTINGS,
) -> DataFrame:
    """Train the target-encoded network on CSV files of clean sales, and return its held-out predictions.

    Writes ``model``, ``loss_history``, ``predictions`` and ``import_report``. An interrupted run resumes from
    ``checkpoints``.
    """
    files = read_training_files(spark, clean_csv_folder)
    rows = random_split_rows(files.rows)
    model, history = EncodedModel.train(rows, settings, f"{output_folder}/checkpoints")
    return _publish_training_outputs(
        model, rows, output_folder, loss_history=history, import_report=files.report
    )


@scratch_scope()
def train_embedding_model(
    spark: SparkSession,
    clean_csv_folder: str,
    output_folder: str,
    settings: TrainingSettings = EMBEDDING_SETTINGS,
) -> DataFrame:
    """Train the embedding network on CSV files of clean sales, and return its held-out predictions.

    Writes ``model``, ``loss_history``, ``predictions``, ``import_report`` and ``id_vectors``. An interrupted run
    resumes from ``checkpoints``.
    """
    files = read_training_files(spark, clean_csv_folder)
    rows = time_split_rows(files.rows)
    model, history = EmbeddingModel.train(
        rows, settings, f"{output_folder}/checkpoints"
    )
    tables = {
        "loss_history": history,
        "import_report": files.report,
        "id_vectors": model.describe_ids(rows),
    }
    return _publish_training_outputs(model, rows, output_folder, **tables)


@scratch_scope()
def continue_training(
    model: EncodedModel, split_rows: DataFrame, n_updates: int, output_folder: str
) -> DataFrame:
    """Fine-tune a model's network up to a total of ``n_updates`` full-batch updates, and return the losses.

    Writes the new ``weights``. A later call with the same folder resumes from ``checkpoints``.
    """
    features = model.features
    checkpoint_folder = f"{output_folder}/checkpoints"
    aggregated = features.transform(materialize(aggregate_by_features(split_rows)))
    inputs = aggregated.withColumn(
        LABEL_VARIANCE, features.label_scaler.scale_variance(col("variance"))
    )
    network, losses = fine_tune(
        inputs, features.NUMERIC, model.network, n_updates, checkpoint_folder
    )
    publish_parquet(
        network.to_table(split_rows.sparkSession), f"{output_folder}/weights"
    )
    return losses


def score_pairs(model: Model, data: RetailData, calendar_month: int) -> DataFrame:
    """Predict each forecast pair's units on a day with sales in ``calendar_month`` (1 to 12)."""
    return model.predict(
        merge_shops(data.pairs, data.rules).withColumn("month", lit(calendar_month))
    )


@scratch_scope()
def publish_forecast(
    data: RetailData, output_folder: str, month: date | None = None
) -> DataFrame:
    """Forecast every pair's total units in ``month``, by default the first month after the reporting calendar.

    Writes the full forecast to ``forecast``, and ``ID,item_cnt_month`` CSV files to ``forecast_csv``.
    """
    month_number = data.rules.month_number(month or data.rules.end_month)
    forecast = publish_parquet(
        MonthlyForecaster(data).forecast(month_number), f"{output_folder}/forecast"
    )
    totals = (
        forecast.select("pair_id", "forecast_units")
        .orderBy("pair_id")
        .toDF("ID", "item_cnt_month")
    )
    publish_csv(totals, f"{output_folder}/forecast_csv")
    return forecast


@scratch_scope()
def publish_monthly_table(data: RetailData, output_folder: str) -> DataFrame:
    """Write the monthly features to ``monthly_table``, partitioned by ``split`` (training, validation, scoring)."""
    features = build_monthly_features(data)
    with unsorted_writes(features.sparkSession, n_folders=3):
        return publish_parquet(
            features, f"{output_folder}/monthly_table", ["split"]
        ).select(features.columns)


def _publish_training_outputs(
    model: Model, split_rows: DataFrame, output_folder: str, **tables: DataFrame
) -> DataFrame:
    """Write the model, its held-out predictions and any extra tables concurrently; return the predictions."""
    spark = split_rows.sparkSession
    outputs = {
        "predictions": model.predict(split_rows.filter(~is_training())).select(
            *PREDICTION_COLUMNS
        ),
        **tables,
    }
    writes = [
        partial(publish_parquet, df, f"{output_folder}/{name}")
        for name, df in outputs.items()
    ]
    return run_concurrently(
        spark, [*writes, partial(save, spark, model, f"{output_folder}/model")]
    )[0]
