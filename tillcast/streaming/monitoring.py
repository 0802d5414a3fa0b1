"""Monitor a model's prediction error on streaming sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillcast.features.rows import select_model_rows
from tillcast.models.demand import EncodedModel
from tillcast.models.evaluation import mean_squared_error
from tillcast.operators.cleaning import ungrouped_clean_sales
from tillcast.schemas import MONTH
from tillcast.sources.retail_data import RetailData
from tillcast.streaming.base import BatchTable, StreamJob


class ModelErrorStream(StreamJob):
    """Scores incoming sales with a fixed model and appends each prediction to ``predictions``."""

    SCHEMA = (
        "row_no bigint, date_block_num int, item_id_seen boolean, item_cnt_day int, "
        "label double, scaled_prediction double, predicted_units bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        data: RetailData,
        model: EncodedModel,
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._data = data
        self._model = model
        self.predictions = BatchTable(spark, f"{folder}/predictions", self.SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        model_df = select_model_rows(
            ungrouped_clean_sales(self._data.replacing(sales_train=batch_df))
        )
        self.predictions.append(self._model.predict(model_df), batch_id)

    def result(self) -> DataFrame:
        """Return the scaled MSE and unseen-item row count per month. Both rise when the model needs retraining."""
        return (
            self.predictions.read()
            .groupBy(MONTH)
            .agg(
                count("*").alias("n_rows"),
                count_if(~col("item_id_seen")).alias("n_unseen_item"),
                mean_squared_error("label", col("scaled_prediction")).alias("mse"),
            )
        )
