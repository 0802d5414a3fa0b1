import gzip
from datetime import date

import pytest

from tests.helpers import collect_sorted_rows, session_settings, write_files
from tillcast.schemas import ITEMS, PAIRS, SALES, SHOPS
from tillcast.sources.delivery import find_files, read_feed, read_delivered_feed
from tillcast.sources.inference import infer_feed_schemas, read_inferred


def test_finds_files_by_name_or_directory(spark, tmp_path):
    names = [
        "items.csv",
        "catalog_items_01.csv",
        "item_categories.csv",
        "items.txt",
        "test.csv",
        "shops/north.txt",
    ]
    delivery_dir = write_files(tmp_path, dict.fromkeys([*names, "shops/_SUCCESS"], []))
    assert sorted(find_files(spark, delivery_dir, ITEMS)) == [
        "catalog_items_01.csv",
        "items.csv",
    ]
    assert list(find_files(spark, delivery_dir, PAIRS)) == ["test.csv"]
    assert list(find_files(spark, delivery_dir, SHOPS)) == ["north.txt"]
    assert read_feed(spark, delivery_dir, SALES).isEmpty()


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, f"{tmp_path}/mistyped", SALES)


def test_casts_values_and_preserves_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "any header",
        '2.1.2013,0,"10",1,19.99,2.5',
        "",
        "2.1.13,,x,1,n/a,1.0",
        '"open,0,1,1,1,1',
        "  ",
    ]
    records = read_feed(
        spark, write_files(tmp_path, {"sales_train [1]*.csv": lines}), SALES
    )
    assert {row.file_name for row in records.collect()} == {"sales_train [1]*.csv"}
    assert collect_sorted_rows(
        records.select("line_no", "malformed_line", *SALES.fields)
    ) == [
        (2, None, date(2013, 1, 2), 0, 10, 1, 19.99, 3),
        (4, None, None, None, None, 1, None, 1),
        (5, '"open,0,1,1,1,1', None, None, None, None, None, None),
        (6, "  ", None, None, None, None, None, None),
    ]


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    def make_shop_lines(first_id):
        return [
            "shop_name,shop_id",
            *(f"Магазин {n},{n}" for n in range(first_id, first_id + 500)),
        ]

    delivery_dir = write_files(
        tmp_path,
        {"shops_1.csv": make_shop_lines(1), "shops_3.csv": make_shop_lines(1001)},
    )
    (tmp_path / "shops_2.csv.gz").write_bytes(
        gzip.compress("\n".join(make_shop_lines(501)).encode())
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records = collect_sorted_rows(
            read_feed(spark, delivery_dir, SHOPS).select("shop_id", "row_no", "line_no")
        )
    assert records == [(n, n, (n - 1) % 500 + 2) for n in range(1, 1501)]


def test_digests_depend_only_on_data_lines_and_need_no_extra_scan(spark, tmp_path):
    lines = [f"shop {n},{n}" for n in range(300)]
    files = {
        "plain": ["header", *lines],
        "restyled": ["another header", "", *(f"{line}\r" for line in reversed(lines))],
        "one changed": ["header", *lines[1:], "shop 0,1"],
        "one thrice": ["header", *lines, lines[0], lines[0]],
    }
    write_files(tmp_path / "a b+c" / "Shops", files)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        delivered_feed = read_delivered_feed(spark, f"{tmp_path}/a b+c/", SHOPS)
    file_stats = {row.file_name: row for row in delivered_feed.files.collect()}
    assert [file_stats[name].n_lines for name in files] == [300, 300, 300, 302] and len(
        file_stats
    ) == len(files)
    assert (
        file_stats["plain"].digest == file_stats["restyled"].digest
        and len({row.digest for row in file_stats.values()}) == 3
    )
    assert spark.read.parquet(*delivered_feed.files.inputFiles()).count() < 30


def test_single_value_can_widen_inferred_type(spark, tmp_path):
    files = {
        "prices_1.csv": ["id,price,note,unused", "1,2,3,", '"2",3,4,'],
        "prices_2.csv": ["x", "3,2.5,n/a,", "4,1"],
    }
    assert collect_sorted_rows(
        infer_feed_schemas(spark, write_files(tmp_path, files))
    ) == [
        ("prices", 1, "id", "bigint", 3, 0),
        ("prices", 2, "price", "double", 3, 0),
        ("prices", 3, "note", "string", 3, 0),
        ("prices", 4, "unused", "string", 0, 3),
    ]


def test_only_first_line_is_header_regardless_of_partitioning(spark, tmp_path):
    files = {
        "years_1.csv": ["2014,2015.5", *["1,2"] * 600],
        "years_2.csv": ["", "3,"],
        "echo_1.csv": ["id", "1", "id"],
        "bare.csv": ["only"],
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        inferred_columns = collect_sorted_rows(
            infer_feed_schemas(spark, write_files(tmp_path, files))
        )
    assert inferred_columns == [
        ("bare", 1, "only", "string", 0, 0),
        ("echo", 1, "id", "string", 2, 0),
        ("years", 1, "2014", "bigint", 601, 0),
        ("years", 2, "2015.5", "bigint", 600, 1),
    ]


def test_reads_file_with_inferred_schema(spark, tmp_path):
    write_files(
        tmp_path, {"shops.csv": ["name,id,share", '"Mall ""X"", 2",1,0.5', ",2,1"]}
    )
    shops = read_inferred(spark, f"{tmp_path}/shops.csv")
    assert shops.dtypes == [("name", "string"), ("id", "bigint"), ("share", "double")]
    assert collect_sorted_rows(shops) == [(None, 2, 1.0), ('Mall "X", 2', 1, 0.5)]
