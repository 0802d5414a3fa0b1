"""Tests for database build and maintenance jobs, including crash recovery."""

import re

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array

from tests import tiny_chain
from tests.helpers import (
    get_executed_plan,
    make_retail_data,
    collect_sorted_rows,
    session_settings,
    stopped_at,
    write_files,
)
from tillcast.operators import keys
from tillcast.operators.keys import find_orphans, mark_cascade_deletes
from tillcast.operators.net_sales import summarize_shop_sales
from tillcast.plans.appending import append_delivery
from tillcast.plans.incremental import MonthlyBaseStore
from tillcast.plans.maintenance import (
    delete_with_cascade,
    preview_cascade,
    purge_incomplete_sales,
    upsert_items,
)
from tillcast.plans.net_reports import publish_net_reports
from tillcast.schemas import FEEDS
from tillcast.sources.database import Database
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize
from tillcast.sources.versioned import CommitLog, VersionedTable

# Synthetic invalid lines for the tests.
LATE_FILES = {
    "items_2.csv": [
        "item_name,item_id,item_category_id",
        "again,1,40",
        "no id,,40",
        "lost,5,999",
        "short",
    ],
    "sales_train_2.csv": [
        tiny_chain.SALES_HEADER,
        "1.1.2013,0,10,5,1,1",
        "1.1.2013,0,77,1,1,1",
        "1.1.2013,0,,,1,1",
    ],
}

parametrize_crash_points = pytest.mark.parametrize(
    "stop", [(CommitLog, "commit"), (Database, "_register")]
)


@pytest.fixture
def stocked(database, tiny):
    database.rebuild({feed.name: tiny.table(feed.name) for feed in FEEDS})
    return database


def collect_keys(database, table):
    return [row[0] for row in collect_sorted_rows(database.table(table))]


def parse_partition_months(paths):
    return sorted(int(re.search(r"date_block_num=(\d+)", path)[1]) for path in paths)


def make_sales_csv_lines(*counts):
    return [
        tiny_chain.SALES_HEADER,
        *(f"1.1.2013,0,10,1,1,{count}" for count in counts),
    ]


@pytest.mark.parametrize("stop", [(CommitLog, "commit"), (Database, "_move_in", 7)])
def test_append_is_idempotent_after_crash_and_preserves_existing_files(
    spark, stocked, tmp_path, stop
):
    files = LATE_FILES | {
        "shops.csv": ["header", "new,77", "again,77", "stored,10"],
        "test.csv": ["header", "1,99,99", "5,77,1", "6,77,5"],
        "sales_train_3.csv": [
            tiny_chain.SALES_HEADER,
            "1.1.2016,36,10,1,1,1",
            "1.1.2016,,10,1,1,1",
        ],
    }
    delivery_dir = write_files(tmp_path / "in", files)
    old_files = set(stocked.table("sales_train").inputFiles())
    with stopped_at(*stop):
        append_delivery(stocked, delivery_dir)
    reopened_db = Database(spark, stocked.name)
    report = (
        append_delivery(reopened_db, delivery_dir)
        if stop[0] is CommitLog
        else reopened_db.table("append_report")
    )
    assert collect_sorted_rows(report) == [
        ("catalog_items", 4, 1, 1, 1, 1, 0, 4),
        ("item_categories", 4, 0, 0, 0, 0, 0, 4),
        ("sales_test", 4, 0, 1, 0, 1, 1, 5),
        ("sales_train", 12, 0, 0, 0, 1, 4, 16),
        ("shops", 8, 0, 1, 1, 0, 1, 9),
    ]
    assert (
        append_delivery(reopened_db, delivery_dir)
        .filter("rows_before <> rows_after")
        .isEmpty()
    )
    assert collect_keys(reopened_db, "sales_train") == [*range(1, 13), 14, 15, 16, 17]
    assert (16, "01.01.2016", 36, 10, 1, 1.0, 1) in collect_sorted_rows(
        reopened_db.table("sales_train")
    )
    assert [
        row[2] for row in collect_sorted_rows(reopened_db.table("shops_quarantine"))
    ] == ["repeated_key", "already_stored"]
    assert old_files < set(reopened_db.table("sales_train").inputFiles())


@pytest.mark.parametrize("job", [append_delivery])
def test_rejects_duplicate_file_names_without_committing(stocked, tmp_path, job):
    files = tiny_chain.FILES | {"sales_train/sales_train.csv": make_sales_csv_lines(1)}
    version = stocked.log.version
    with pytest.raises(
        ValueError,
        match="both named sales_train.csv: .*/sales_train.csv and .*/sales_train/sales",
    ):
        job(stocked, write_files(tmp_path / "in", files))
    assert stocked.log.version == version


def test_keys_in_skipped_file_do_not_block_corrected_rows(stocked, tmp_path):
    delivery_dir = write_files(
        tmp_path / "in", {"items_1.csv": ["header", "unknown category,5,999"]}
    )
    append_delivery(stocked, delivery_dir)
    report = append_delivery(
        stocked,
        write_files(
            delivery_dir, {"items_2.csv": ["header", "corrected,5,40", "again,5,40"]}
        ),
    )
    assert collect_sorted_rows(report.filter("feed = 'catalog_items'")) == [
        ("catalog_items", 4, 0, 0, 1, 0, 1, 5)
    ]
    assert (5, "corrected", 40) in collect_sorted_rows(stocked.table("catalog_items"))


def test_purge_rewrites_only_affected_partitions(stocked):
    files_before = set(stocked.table("sales_train").inputFiles())
    assert stocked.log.superseded() == []
    purge_incomplete_sales(stocked)
    assert parse_partition_months(
        files_before & set(stocked.table("sales_train").inputFiles())
    ) == [0, 31, 33]
    assert parse_partition_months(stocked.log.superseded()) == [1, 30]


def test_backfill_from_database_prunes_partitions(
    spark, stocked, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        VersionedTable,
        "replace",
        lambda _, df, *args, **kwargs: plans.append(get_executed_plan(df)),
    )
    MonthlyBaseStore(spark, f"{tmp_path}/base").rewrite(
        RetailData(stocked.table), [1, 33]
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*date_block_num#\d+ IN \(1,33\)", plans[0]
    )


def test_purge_is_idempotent(stocked):
    schema = stocked.table("sales_train").schema
    purged_months = purge_incomplete_sales(stocked).filter("rows_deleted > 0")
    assert collect_sorted_rows(purged_months) == [
        (1, 4, 1, 0, 1, 3),
        (30, 2, 0, 1, 1, 1),
    ]
    version = stocked.log.version
    assert purge_incomplete_sales(stocked).filter("rows_deleted > 0").isEmpty()
    assert (stocked.log.version, stocked.table("sales_train").schema) == (
        version,
        schema,
    )


def test_purge_aggregates_precomputed_shop_counts_by_month(stocked):
    counts = materialize(summarize_shop_sales(stocked.table("sales_train")))
    purged_months = purge_incomplete_sales(stocked, counts).filter("rows_deleted > 0")
    assert collect_sorted_rows(purged_months) == [
        (1, 4, 1, 0, 1, 3),
        (30, 2, 0, 1, 1, 1),
    ]


@parametrize_crash_points
def test_interrupted_purge_causes_no_data_loss(spark, stocked, stop):
    with stopped_at(*stop):
        purge_incomplete_sales(stocked)
    assert stocked.table("sales_train").count() == 12
    reopened_db = Database(spark, stocked.name)
    purge_incomplete_sales(reopened_db)
    assert collect_keys(reopened_db, "sales_train") == [1, 2, 3, 4, 5, 6, 7, 10, 11, 12]


@parametrize_crash_points
def test_interrupted_cascade_delete_completes_on_rerun(spark, stocked, stop):
    conditions = {
        "item_categories": col("item_category_id") == 40,
        "shops": col("shop_id").isin(24, 55, 999),
    }
    with stopped_at(*stop):
        delete_with_cascade(stocked, conditions)
    reopened_db = Database(spark, stocked.name)
    delete_with_cascade(reopened_db, conditions)

    deleted = (
        reopened_db.table("deleted_rows")
        .groupBy("table_name")
        .agg(sort_array(collect_list("row_key")))
    )
    assert dict(deleted.collect()) == {
        "item_categories": [40],
        "shops": [24, 55],
        "catalog_items": [2],
        "sales_train": [4, 5, 6, 7],
        "sales_test": [2, 3],
    }
    assert collect_keys(reopened_db, "sales_train") == [1, 2, 3, 8, 9, 10, 11, 12]
    assert collect_keys(reopened_db, "sales_test") == [1, 4]
    assert find_orphans(RetailData(reopened_db.table)).isEmpty()
    assert delete_with_cascade(reopened_db, conditions).isEmpty()


def test_cascade_delete_rewrites_only_affected_tables_and_partitions(
    stocked, monkeypatch
):
    files_before = {
        feed.name: set(stocked.table(feed.name).inputFiles()) for feed in FEEDS
    }
    plans = []
    original_write = CommitLog.write_partitions
    monkeypatch.setattr(
        CommitLog,
        "write_partitions",
        lambda *args: plans.append(get_executed_plan(args[1])) or original_write(*args),
    )
    deleted = delete_with_cascade(stocked, {"catalog_items": col("item_id") == 4})
    assert collect_sorted_rows(deleted) == [("catalog_items", 4), ("sales_train", 10)]
    replaced_files = {
        name: files - set(stocked.table(name).inputFiles())
        for name, files in files_before.items()
    }
    assert [name for name, files in replaced_files.items() if files] == [
        "catalog_items",
        "sales_train",
    ]
    assert parse_partition_months(replaced_files["sales_train"]) == [30]
    assert re.search(r"PartitionFilters: \[[^]]*date_block_num#\d+ = 30", plans[0])
    assert collect_keys(stocked, "sales_train") == [*range(1, 10), 11, 12]


def test_cascade_delete_handles_emptied_and_null_partitions(spark, stocked):
    undated_sales = [(13, None, None, 39, 1, 1.0, 1), (14, None, None, 10, 1, 1.0, 1)]
    stocked.store(
        {},
        append={
            "sales_train": make_retail_data(spark, sales_train=undated_sales).sales
        },
    )
    delete_with_cascade(stocked, {"shops": col("shop_id") == 39})
    assert collect_keys(Database(spark, stocked.name), "sales_train") == [
        *range(1, 12),
        14,
    ]


@pytest.mark.parametrize("max_filter_keys", [0, 1, 1000])
def test_cascade_filter_and_join_strategies_mark_same_rows(
    spark, monkeypatch, max_filter_keys
):
    monkeypatch.setattr(keys, "MAX_FILTER_KEYS", max_filter_keys)
    ids = [
        (None, None),
        (None, 2),
        (24, None),
        (10, None),
        (None, 1),
        (77, 77),
        (10, 1),
        (10, 2),
        (55, 1),
        (24, 2),
    ]
    sales = [
        (row_no, None, 0, shop, item, 1.0, 1) for row_no, (shop, item) in enumerate(ids)
    ]
    conditions = {
        "item_categories": col("item_category_id") == 40,
        "shops": col("shop_id").isin(24, 55, 77),
    }
    marked_sales = mark_cascade_deletes(
        make_retail_data(spark, **tiny_chain.TABLES | {"sales_train": sales}),
        conditions,
    )["sales_train"]
    expected = [shop in (24, 55) or item == 2 for shop, item in ids]
    assert collect_sorted_rows(marked_sales.select("row_no", "deleted")) == list(
        enumerate(expected)
    )


def test_cascade_preview_is_read_only_and_pushes_down_key_filters(stocked):
    version = stocked.log.version
    preview = preview_cascade(
        stocked, {"catalog_items": col("item_id") == 4, "shops": col("shop_id") == 39}
    )
    assert collect_sorted_rows(preview.filter("table_name = 'sales_train'")) == [
        ("sales_train", 30, 1),
        ("sales_train", 33, 1),
    ]
    plan = get_executed_plan(preview)
    assert "Join" not in plan and re.search(
        r"sales_train.*PushedFilters: \[Or\(.*EqualTo\(shop_id,39\)", plan
    )
    assert stocked.log.version == version


def test_delete_rejects_unknown_table(stocked):
    with pytest.raises(ValueError, match="No such tables"):
        delete_with_cascade(stocked, {"shop": lit(True)})


def test_upsert_items_is_idempotent(stocked, tmp_path):
    delivery_dir = write_files(
        tmp_path / "in", {"items.csv": ["header", "game,1,19", ",2,", "new,9,8"]}
    )
    outcomes = dict(
        upsert_items(stocked, delivery_dir).select("item_id", "outcome").collect()
    )
    assert outcomes == {
        1: "unchanged",
        2: "updated",
        3: "not_delivered",
        4: "not_delivered",
        9: "inserted",
    }
    assert (2, None, None) in collect_sorted_rows(stocked.table("catalog_items"))

    files = stocked.table("catalog_items").inputFiles()
    assert {row.outcome for row in upsert_items(stocked, delivery_dir).collect()} == {
        "unchanged",
        "not_delivered",
    }
    assert stocked.table("catalog_items").inputFiles() == files


def test_republishing_overwrites_reports(spark, stocked, tmp_path):
    reports = publish_net_reports(stocked, f"{tmp_path}/out")
    row_counts = {name: report.count() for name, report in reports.items()}
    assert row_counts == {"shop_item": 9, "shop": 8, "item": 7, "total": 5}
    assert stocked.table("sales_train").count() == 10

    delete_with_cascade(stocked, {"sales_train": col("date_block_num") > 0})
    publish_net_reports(stocked, f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/total")) == [
        (0, 259.97)
    ]


def test_only_item_level_reports_read_item_aggregates(
    spark, stocked, tmp_path, stored_plans
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        publish_net_reports(stocked, f"{tmp_path}/out")
    report_plans = [plan for plan in stored_plans if "round(sales" in plan]
    sources = [
        (re.search(r"tillcast-step-\w+", plan)[0], "item_id" in plan)
        for plan in report_plans
    ]
    item_sources, other_sources = (
        {source_dir for source_dir, has_items in sources if has_items == is_item_level}
        for is_item_level in (True, False)
    )
    assert len(report_plans) == 4
    assert item_sources.isdisjoint(other_sources)


def test_reports_keep_null_keys_and_duplicates_but_drop_fully_incomplete_groups(
    spark, database, tmp_path
):
    sales = [
        *[(1, None, 0, 10, 1, 2.5, 2)] * 2,
        (2, None, 0, 10, 1, float("inf"), 1),
        (3, None, 0, 11, 1, float("nan"), 1),
        (4, None, 1, 10, 1, 1.0, None),
        (5, None, None, None, None, 3.0, -1),
        (6, None, None, None, None, None, 1),
        (7, None, 2, 12, 1, 4.0, 0),
    ]
    data = make_retail_data(
        spark, sales_train=sales, shops=[(10, "ten")], catalog_items=[(1, None, 40)]
    )
    database.rebuild({feed.name: data.table(feed.name) for feed in FEEDS})
    reports = publish_net_reports(database, f"{tmp_path}/out")
    assert {name: collect_sorted_rows(report) for name, report in reports.items()} == {
        "shop_item": [
            (None, None, None, None, None, -3.0),
            (0, 10, 1, None, 40, 10.0),
            (2, 12, 1, None, 40, 0.0),
        ],
        "shop": [(None, None, None, -3.0), (0, 10, "ten", 10.0), (2, 12, None, 0.0)],
        "item": [
            (None, None, None, None, -3.0),
            (0, 1, None, 40, 10.0),
            (2, 1, None, 40, 0.0),
        ],
        "total": [(None, -3.0), (0, 10.0), (2, 0.0)],
    }
    assert collect_keys(database, "sales_train") == [1, 1, 5, 7]
