"""Compare cumulative scans over groups spanning many partitions with a pure Python reference."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_rows
from tillcast.operators.ordering import max_before, min_after, sum_before, with_scans
from tillcast.session import create_local_dataframe

SCHEMA = "id long, shop string, value long"


def run_scans(spark, rows, group_cols):
    value = col("value")
    scans = {
        "total": sum_before(value),
        "highest": max_before(value),
        "lowest": min_after(value),
    }
    return with_scans(
        create_local_dataframe(spark, rows, SCHEMA), group_cols, ["id"], **scans
    )


@pytest.mark.parametrize("by", [[], ["shop"]])
@pytest.mark.parametrize("in_slices", [False, True])
def test_scans_match_python_reference(spark, request, by, in_slices):
    if in_slices:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(4)
    rows = [
        (row_id, rng.choice([None, None, None, "a", "b"]), rng.randint(-999, 999))
        for row_id in range(400)
    ]
    # The long run of nulls leaves entire partitions without a non-null value.
    rows = [
        (row_id, shop, None if 60 < row_id < 330 else value)
        for row_id, shop, value in rows
    ] + [(400, "alone", None)]

    expected = []
    for row_id, shop, value in rows:
        group = [
            (other_id, other_value)
            for other_id, other_shop, other_value in rows
            if other_value is not None and (not by or other_shop == shop)
        ]
        preceding = [
            other_value for other_id, other_value in group if other_id < row_id
        ]
        following = [
            other_value for other_id, other_value in group if other_id > row_id
        ]
        expected.append(
            (
                row_id,
                shop,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert collect_sorted_rows(run_scans(spark, rows, by)) == expected


def test_single_group_is_split_into_balanced_partitions(spark, no_broadcasts):
    result_df = run_scans(
        spark, [(row_id, "only", 1) for row_id in range(4000)], ["shop"]
    )
    partition_sizes = [
        spark.read.parquet(path).count() for path in result_df.inputFiles()
    ]
    assert 0 < max(partition_sizes) < 1500


def test_empty_input_returns_empty_result_with_scan_columns(spark):
    result_df = run_scans(spark, [], ["shop"])
    assert result_df.isEmpty() and result_df.columns == [
        "id",
        "shop",
        "value",
        "total",
        "highest",
        "lowest",
    ]
