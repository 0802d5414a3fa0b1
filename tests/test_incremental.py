import pytest
from pyspark.sql.functions import lit

from tests.helpers import collect_sorted_rows, stopped_at, write_files
from tests.tiny_chain import SALES_HEADER
from tillcast.operators.rollups import aggregate_monthly_sales
from tillcast.plans.incremental import (
    CategoryRollupStore,
    MonthlyBaseStore,
    NetSalesLedger,
)
from tillcast.schemas import SNAPSHOT_SCHEMAS
from tillcast.session import create_local_dataframe
from tillcast.sources.versioned import CommitLog


def test_each_file_is_applied_exactly_once_across_restarts(spark, tiny, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"sales_train_1.csv": [SALES_HEADER, "9.1.2013,0,10,1,0.004,1", ",,,,5,1"]},
    )
    ledger = NetSalesLedger(spark, f"{tmp_path}/ledger")
    ledger.start_from(tiny.sales)
    unaffected_partition = ledger.table.partitions["33"]
    assert ledger.apply_delivery(input_dir) == ["sales_train_1.csv"]
    assert ledger.apply_delivery(input_dir) == []

    write_files(
        input_dir,
        {"sales_train_2.csv": [SALES_HEADER, "9.1.2013,0,10,1,0.004,1", ",,,,5,-3"]},
    )
    with stopped_at(CommitLog, "commit"):
        ledger.apply_delivery(input_dir)
    resumed_ledger = NetSalesLedger(spark, f"{tmp_path}/ledger")
    resumed_ledger.start_from(tiny.sales)
    assert resumed_ledger.apply_delivery(input_dir) == ["sales_train_2.csv"]

    assert collect_sorted_rows(resumed_ledger.applied_files) == [
        ("sales_train_1.csv",),
        ("sales_train_2.csv",),
    ]
    delivered_df = resumed_ledger.report().filter("n_delivered > 0")
    assert collect_sorted_rows(delivered_df) == [
        (None, None, None, -10.0, 0, 2),
        (0, 10, 1, 100.01, 2, 2),
    ]
    assert resumed_ledger.report().count() == 10
    assert resumed_ledger.table.partitions["33"] == unaffected_partition


@pytest.mark.parametrize("header", [SALES_HEADER, "", "9.1.2013,0,10,1,5,1"])
def test_first_line_is_always_treated_as_header(spark, tmp_path, header):
    # The malformed line is synthetic.
    input_dir = write_files(
        tmp_path / "in",
        {"sales_train.csv": [header, "9.1.2013,0,10,1,5,1", "", '"open,0,10,1,5,1']},
    )
    ledger = NetSalesLedger(spark, f"{tmp_path}/ledger")
    ledger.apply_delivery(input_dir)
    assert collect_sorted_rows(ledger.report()) == [(0, 10, 1, 5.0, 0, 1)]


def test_resumed_backfill_processes_only_missing_months(spark, tiny, tmp_path):
    with stopped_at(CommitLog, "commit", after_calls=1):
        MonthlyBaseStore(spark, str(tmp_path)).backfill(tiny, months_per_run=2)
    resumed_store = MonthlyBaseStore(spark, str(tmp_path))
    assert resumed_store.complete_months == [0, 1]
    assert resumed_store.backfill(tiny, months_per_run=2) == [30, 31, 33]
    assert resumed_store.backfill(tiny) == []
    assert collect_sorted_rows(resumed_store.table.read()) == collect_sorted_rows(
        aggregate_monthly_sales(tiny, "shop_id", "item_id").drop("n_rows")
    )


def test_rewriting_month_leaves_other_partitions_unchanged(spark, tiny, tmp_path):
    store = MonthlyBaseStore(spark, str(tmp_path))
    store.backfill(tiny)
    unaffected_files = sorted(store.table.read([0, 1, 31]).inputFiles())
    store.rewrite(
        tiny.replacing(sales_train=tiny.sales.withColumn("item_cnt_day", lit(5))), [33]
    )
    assert dict(store.summary().select("date_block_num", "units").collect()) == {
        0: 6,
        1: 703,
        31: 2,
        33: 5,
    }
    assert sorted(store.table.read([0, 1, 31]).inputFiles()) == unaffected_files


def test_restate_reassigns_sales_between_groups_and_is_idempotent(
    spark, tiny, tmp_path
):
    store = CategoryRollupStore(spark, str(tmp_path))
    store.rebuild(tiny)
    items = [
        (1, "stays", 19),
        (2, "joins games", 20),
        (3, "leaves", None),
        (4, "comes in", 40),
    ]
    updated_data = tiny.replacing(
        catalog_items=create_local_dataframe(
            spark, items, SNAPSHOT_SCHEMAS["catalog_items"]
        ),
        item_categories=create_local_dataframe(
            spark, [(19, ""), (20, ""), (40, "")], SNAPSHOT_SCHEMAS["item_categories"]
        ),
    )
    assert collect_sorted_rows(
        store.restate(updated_data).drop("old_sales", "new_sales")
    ) == [
        (0, "games", 3, 6),
        (0, "movies", 3, 0),
        (1, "games", 4, 703),
        (1, "movies", 699, 0),
        (1, "other", 0, 0),
        (30, "movies", 0, 1),
        (31, "other", 2, 0),
        (33, "games", 1, 1),
    ]
    assert collect_sorted_rows(store.table.read()) == [
        pytest.approx(row)
        for row in collect_sorted_rows(
            aggregate_monthly_sales(updated_data, "new_category")
        )
    ]
    rerun_df = CategoryRollupStore(spark, str(tmp_path)).restate(updated_data)
    assert rerun_df.filter("old_sales != new_sales OR old_units != new_units").isEmpty()
