"""Tests for the monthly training table and forecast file scoring. Invalid lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from tests import tiny_chain
from tests.helpers import (
    get_executed_plan,
    make_retail_data,
    collect_sorted_rows,
    write_files,
)
from tillcast.features.monthly import build_monthly_features
from tillcast.plans.forecast_scoring import evaluate_forecasts
from tillcast.plans.modelling import publish_monthly_table


def test_features_match_expected_values_and_are_partitioned_by_split(
    spark, tiny, tmp_path
):
    publish_monthly_table(
        make_retail_data(spark, sales_test=[(1, 7, 7)]), str(tmp_path)
    )
    features_df = publish_monthly_table(tiny, str(tmp_path))
    assert collect_sorted_rows(
        features_df.filter(
            "shop_id = 10 AND item_id = 1 AND date_block_num IN (0, 1, 2, 13, 31, 34)"
        )
    ) == [
        (1, 10, 1, "train", 4, 3, 0, 0, 0, 6, 3, 1),
        (2, 10, 1, "train", 0, 4, 3, 0, 0, 4, 4, 1),
        (13, 10, 1, "train", 0, 0, 0, 0, 4, 0, 0, 12),
        (31, 10, 1, "valid", 0, 0, 0, 0, 0, 0, 0, 30),
        (34, 10, 1, "score", None, 0, 0, 0, 0, 0, 1, 33),
    ]
    scoring_df = spark.read.parquet(f"{tmp_path}/monthly_table/split=score").select(
        "shop_id", "months_since_sale"
    )
    assert collect_sorted_rows(scoring_df) == [
        (10, 33),
        (10, 34),
        (24, 33),
        (39, 1),
        (39, 3),
        (55, None),
    ]


def test_features_have_no_target_leakage_and_no_shuffle_after_explode(tiny):
    scaled_units = when(col("date_block_num") >= 1, 3).otherwise(1) * col(
        "item_cnt_day"
    )
    modified_data = tiny.replacing(
        sales_train=tiny.sales.withColumn("item_cnt_day", scaled_units)
    )
    baseline_df, modified_df = (
        build_monthly_features(data).filter("date_block_num <= 1").drop("units")
        for data in (tiny, modified_data)
    )
    assert "Exchange" not in get_executed_plan(baseline_df).partition("Generate")[0]
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(modified_df) != []


def test_exploded_rows_are_written_without_sorting_by_split(
    spark, tiny, tmp_path, monkeypatch
):
    spark.sql(
        "CREATE TABLE by_split (n long, split string) USING parquet PARTITIONED BY (split)"
    )
    sort_flags = []
    original_write = DataFrameWriter.parquet

    def write_plan_has_sort():
        return (
            "Sort"
            in spark.sql(
                "EXPLAIN INSERT INTO by_split SELECT id, string(id) FROM range(3)"
            ).first()[0]
        )

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: sort_flags.append(write_plan_has_sort()) or original_write(*args),
    )
    publish_monthly_table(tiny, f"{tmp_path}/out")
    assert (sort_flags[-1], write_plan_has_sort()) == (False, True)


def test_forecast_lines_are_scored_or_rejected_with_reason(spark, tiny, tmp_path):
    lines = [
        "Forecast,item_id,shop_id",
        "1.5,1,10",
        "5e-1,1,11",
        "700,2,23",
        "",
        "1,1,99",
        "1,,10",
        "NaN,1,10",
        '"1,1',
    ]
    input_dir = write_files(
        tmp_path / "in", {"north/2013-02.csv": lines, "date_block_num=33/empty.csv": []}
    )
    # Five shops and four items. Two pairs sold 4 and 699 units in February; two pairs sold 3 each in January.
    assert collect_sorted_rows(
        evaluate_forecasts(input_dir, tiny, f"{tmp_path}/out")
    ) == [
        (
            1,
            "all",
            20,
            2,
            703,
            702.0,
            5 / 20,
            (16 + 699**2) / 20,
            (1 + 9 + 699**2) / 20,
        ),
        (1, "listed", 3, 1, 4, 2.0, 4 / 3, 16 / 3, 10 / 3),
        (33, "all", 20, 0, 1, 0.0, 1 / 20, 1 / 20, 1 / 20),
        (33, "listed", 3, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    reasons = enumerate(
        ["unknown_shop_id", "unknown_item_id", "no_finite_forecast", "malformed"],
        start=6,
    )
    expected_rejected = [
        ("north/2013-02.csv", line_no, reason, lines[line_no - 1])
        for line_no, reason in reasons
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/rejected_lines"))
        == expected_rejected
    )


def test_shop_item_pair_with_multiple_ids_is_counted_once(
    spark, tmp_path, no_broadcasts
):
    data = make_retail_data(
        spark,
        **tiny_chain.TABLES | {"sales_test": [(1, 10, 1), (2, 11, 1), (3, None, 1)]},
    )
    files = {
        "a.csv": ["ID,item_cnt_month", "2,9", "3,1", "4,1"],
        "b.csv": ["ID,item_cnt_month", "1,3"],
    }
    scores_df = evaluate_forecasts(
        write_files(tmp_path / "in", files), data, f"{tmp_path}/out", date(2013, 2, 1)
    )
    assert collect_sorted_rows(scores_df)[1] == (
        1,
        "listed",
        1,
        1,
        4,
        3.0,
        1.0,
        16.0,
        1.0,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_lines").select(
        "line_text", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("3,1", "unknown_shop_id"),
        ("4,1", "unknown_pair_id"),
    ]


@pytest.mark.parametrize(
    "name, header, complaint",
    [
        ("2015-11.csv", "ID,item_cnt_month", "Month 34 cannot be scored"),
        ("forecast.csv", "ID,item_cnt_month", "Name the month"),
        ("2013-02.csv", "shop_id,item_cnt_month", "2013-02.csv needs a column"),
    ],
)
def test_invalid_forecast_files_raise_value_error(
    tiny, tmp_path, name, header, complaint
):
    with pytest.raises(ValueError, match=complaint):
        evaluate_forecasts(
            write_files(tmp_path / "in", {name: [header, "1,1"]}),
            tiny,
            f"{tmp_path}/out",
        )
