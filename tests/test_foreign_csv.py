"""Tests for CSV files produced by other tools. All files, including malformed lines, are synthetic."""

import re
from datetime import date

import pytest

from tests.helpers import (
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    write_files,
)
from tillcast.plans.modelling import train_embedding_model, train_encoded_model
from tillcast.sources.inference import read_inferred, read_inferred_feeds

TRAINING_FILES = {
    "a.csv": [
        "date,date_block_num,shop_id,item_id,item_cnt_day",
        *["2013-01-02,0,10,1,2"] * 2,
        "",
        "2013-02-30,1,10,1,2",
    ],
    "more/b.csv": [
        ',item_cnt_day,note,item_id,"shop_id",date_block_num,date\r',
        '0,3.0,"a, b",2,24,33,2015-10-31\r',
        "1,1.0,,2,,33,2015-10-31\r",
        "2,1.0,short\r",
    ],
}


def test_inferred_feed_filter_is_pushed_down_to_scan(spark, tmp_path):
    files = {"prices.csv": ["id,price", "1,2.5"], "codes.csv": ["code", "7"]}
    prices = read_inferred_feeds(spark, write_files(tmp_path, files))["prices"]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for df in (prices.rows, prices.rejected):
            (scan,) = re.findall(
                r"FileScan parquet \[[^]]*line_text.*", get_executed_plan(df)
            )
            assert re.search(r"PushedFilters: \[[^]]*EqualTo\(\w+,prices\)", scan)


@pytest.mark.parametrize("route", ["spark", "no_broadcasts"])
def test_inferred_feeds_preserve_lines_and_line_numbers_in_edge_cases(
    spark, tmp_path, request, route
):
    request.getfixturevalue(route)
    files = {
        "ids_1.csv": ["", "5,5", "", "6"],
        "ids_2.csv": ["id,n", *["1,"] * 40],
        "bare.csv": ["only"],
        "nameless.csv": ["", "1"],
        "empty.csv": [],
        "7.csv": ["x", "y"],
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "50",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        feeds = read_inferred_feeds(spark, write_files(tmp_path, files))
    assert {
        name: (
            feed.header,
            collect_sorted_rows(feed.rows),
            collect_sorted_rows(feed.rejected),
        )
        for name, feed in feeds.items()
    } == {
        "": (["x"], [("7.csv", 2, "y")], []),
        "bare": (["only"], [], []),
        "ids": (
            ["id", "n"],
            [
                ("ids_1.csv", 2, 5, 5),
                *(("ids_2.csv", line_no, 1, None) for line_no in range(2, 42)),
            ],
            [("ids_1.csv", 4, "wrong_field_count", "6")],
        ),
        "nameless": ([], [], [("nameless.csv", 2, "wrong_field_count", "1")]),
    }
    empty_df = read_inferred(spark, f"{tmp_path}/empty.csv")
    assert (empty_df.columns, empty_df.count()) == ([], 0)
