"""Check queries against hand-computed results, covering nulls, ties and boundaries. Invalid input is synthetic."""

import math
from datetime import date

import pytest

from tests import tiny_chain
from tests.helpers import collect_sorted_rows, write_snapshot
from tillcast.queries import audits, cleaning, features, rollups, statistics


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the tiny dataset, with optional table overrides, and return its sorted rows."""
    return lambda query, **overrides: collect_sorted_rows(
        query(spark, write_snapshot(tmp_path, **tiny_chain.TABLES | overrides))
    )


def add_row_numbers(*rows):
    return [(row_no, *row) for row_no, row in enumerate(rows, start=1)]


def make_sales_rows(*sales):
    """Build sales rows from (month, shop, item, units) tuples, with a fixed price of 2."""
    return add_row_numbers(
        *(
            ("1.1.2013", month, shop, item, 2.0, units)
            for month, shop, item, units in sales
        )
    )


def test_table_profile(run):
    assert run(audits.source_table_profile, item_categories=[]) == [
        ("catalog_items", "item_category_id", 4, 0, 8, 84),
        ("catalog_items", "item_id", 4, 0, 1, 4),
        ("item_categories", "item_category_id", 0, 0, None, None),
        ("sales_test", "item_id", 4, 1, 1, 3),
        ("sales_test", "pair_id", 4, 0, 1, 4),
        ("sales_test", "shop_id", 4, 1, 10, 55),
        ("sales_train", "date_block_num", 12, 0, 0, 33),
        ("sales_train", "item_cnt_day", 12, 1, -1, 700),
        ("sales_train", "item_id", 12, 0, 1, 4),
        ("sales_train", "row_no", 12, 0, 1, 12),
        ("sales_train", "shop_id", 12, 0, 10, 55),
        ("shops", "shop_id", 8, 0, 10, 55),
    ]


def test_date_audit(run):
    february = [
        "31.1.2013",
        "01.02.2013",
        "28.02.2013",
        "1.3.2013",
        None,
        "",
        "29.02.2013",
        " 1.2.2013",
        "1.2.13",
    ]
    days = [*((text, 1) for text in february), ("5.5.2015", None), ("2013-01-02", 0)]
    assert run(
        audits.sale_date_audit,
        sales_train=add_row_numbers(*((*day, 10, 1, 1.0, 1) for day in days)),
    ) == [
        (None, 1, 0, 0, 0, 0, date(2015, 5, 5), date(2015, 5, 5)),
        (0, 1, 0, 1, 0, 0, None, None),
        (1, 9, 2, 3, 1, 1, date(2013, 1, 31), date(2013, 3, 1)),
    ]


def test_repeated_sales(run):
    sales = add_row_numbers(
        ("2.1.2013", 0, 10, 1, 5.0, 1),
        ("02.01.2013", 0, 11, 1, 5.0, 1),
        ("2.1.2013", 0, 10, 1, 5.0, 1),
        ("3.1.2013", None, 77, 9, None, -1),
        ("3.1.2013", None, 77, 9, math.nan, -1),
        ("4.1.2013", 0, 10, 1, 5.0, 1),
        *[("4.1.2013", 0, None, 1, 5.0, 1), ("4.1.13", 0, 10, 1, 5.0, 1)] * 2,
    )
    assert run(audits.repeated_sales_report, sales_train=sales) == [
        (date(2013, 1, 2), 10, 1, 3, 1, 2, 2),
        (date(2013, 1, 3), 77, 9, 2, 4, 1, 1),
    ]


def test_shop_coverage(run):
    assert run(audits.shop_history_coverage) == [
        (10, 2, 3, 0, 1, 0),
        (24, 1, 1, 1, 1, 0),
        (34, 0, 0, None, None, None),
        (39, 2, 2, 31, 33, 1),
        (55, 1, 1, 1, 1, 0),
    ]


def test_pair_coverage(run):
    pairs = add_row_numbers(
        (11, 1), (10, 1), (55, 3), (24, 1), (34, 2), (40, 4), (None, None)
    )
    assert run(audits.forecast_pair_coverage, sales_test=pairs) == [
        (1, 10, 1, "pair", 2, 7, 1),
        (2, 10, 1, "pair", 2, 7, 1),
        (3, 55, 3, "pair", 1, 0, 1),
        (4, 24, 1, "both", 0, 0, None),
        (5, 34, 2, "item_only", 0, 0, None),
        (6, 39, 4, "shop_only", 0, 0, None),
        (7, None, None, "none", 0, 0, None),
    ]


def test_foreign_key_orphans(run):
    tables = {
        "catalog_items": [
            (1, "game", 19),
            (2, "orphan and parent", 999),
            (3, "no category", None),
        ],
        "sales_train": make_sales_rows(
            (0, 10, 2, 1), (0, 77, 9, -1), (0, None, None, 1)
        ),
        "sales_test": add_row_numbers((11, 3), (10, 8)),
    }
    assert run(
        audits.foreign_key_orphans, shops=[(10, "only the main id")], **tables
    ) == [
        ("catalog_items", "item_category_id", 2, 999),
        ("sales_test", "item_id", 2, 8),
        ("sales_test", "shop_id", 1, 11),
        ("sales_train", "item_id", 2, 9),
        ("sales_train", "shop_id", 2, 77),
    ]


def test_shop_calendar(run):
    calendar = run(
        rollups.shop_month_calendar,
        sales_train=make_sales_rows((0, 11, 1, 3), (12, 10, 1, 0), (34, 10, 1, 9)),
    )
    assert [row[:2] for row in calendar] == [
        (shop, month) for shop in (10, 24, 34, 39, 55) for month in range(34)
    ]
    assert [calendar[month][2:] for month in (0, 1, 11, 12, 33)] == [
        (date(2013, 1, 31), True, 6.0, 3, None, None),
        (date(2013, 2, 28), False, 0.0, 0, 6.0, None),
        (date(2013, 12, 31), False, 0.0, 0, 0.0, None),
        (date(2014, 1, 31), True, 0.0, 0, 0.0, 6.0),
        (date(2015, 10, 31), False, 0.0, 0, 0.0, 0.0),
    ]


def test_city_rollup(run):
    shops = [
        (10, "Тверь"),
        (24, "!Тверь ТЦ"),
        (25, "тверь"),
        (26, "Омск"),
        (55, "Тверь онлайн"),
    ]
    places = [("Тверь", 56.9, 35.9), ("Тверь", 56.9, 35.9), ("Омск", 55.0, None)]
    sales = make_sales_rows(
        *(
            (0, shop, 1, units)
            for shop, units in [(10, 1), (11, 2), (24, 4), (25, 8), (26, 16), (55, 32)]
        )
    )
    assert run(
        rollups.monthly_by_city, shops=shops, gazetteer=places, sales_train=sales
    ) == [
        (0, date(2013, 1, 31), None, None, None, 3, 112.0, 56),
        (0, date(2013, 1, 31), "Тверь", 56.9, 35.9, 2, 14.0, 7),
    ]


def test_top_items(run):
    items = [(item, None if item == 12 else "game", 19) for item in range(1, 13)]
    sales = make_sales_rows(
        *((0, 10, item, 1) for item in range(1, 13)), (0, 24, 12, 8), (1, 10, 5, 0)
    )
    assert run(
        rollups.top_items_by_category_month, catalog_items=items, sales_train=sales
    ) == [
        (0, "games", 1, 12, None, 9, 0.45),
        *((0, "games", item + 1, item, "game", 1, 0.05) for item in range(1, 10)),
        (1, "games", 1, 5, "game", 0, None),
    ]


def test_price_outliers(run):
    # The nine finite prices have Q1 = 10 and Q3 = 14, so the IQR outlier bounds are 4 and 20.
    prices = [
        3.99,
        4.0,
        10.0,
        11.0,
        12.0,
        13.0,
        14.0,
        20.0,
        20.01,
        None,
        math.nan,
        math.inf,
    ]
    item_prices = [
        *((1, price) for price in prices),
        (2, 1000.0),
        (None, 1e6),
        *[(9, 1.0)] * 3,
        (9, 5.0),
    ]
    sales = add_row_numbers(
        *((None, 0, 10, item, price, -1) for item, price in item_prices)
    )
    assert run(statistics.item_price_outliers, sales_train=sales) == [
        (1, 1, 3.99, 10.0, 14.0, "low"),
        (9, 1, 20.01, 10.0, 14.0, "high"),
        (18, 9, 5.0, 1.0, 2.0, "high"),
    ]


def test_categorized_catalog(run):
    categories = [(7, "Игры"), (8, "игры"), (10, "Кино"), (83, None), (84, "Книги")]
    glossary = [("Игры", "ru", "en", "Games")] * 2 + [
        ("Кино", "ru", "en", None),
        ("Книги", "ru", "de", "Bücher"),
    ]
    items = add_row_numbers(
        *(("item", category) for category in (7, 8, 10, 83, 84, 9, None))
    )
    assert run(
        cleaning.categorized_catalog,
        catalog_items=items,
        item_categories=categories,
        glossary=glossary,
    ) == [
        (1, "item", 7, "Games", "accessories"),
        (2, "item", 8, "игры", "other"),
        (3, "item", 10, "Кино", "consoles"),
        (4, "item", 83, None, "other"),
        (5, "item", 84, "Книги", None),
    ]


def test_encoding_backtest(run):
    sales = make_sales_rows(
        (0, 10, 1, 1), (0, 11, 2, 3), (0, 24, 2, 8), (2, 10, 1, 6), (2, 55, 2, 4)
    )
    # The prior is 4. Shop 10 averages 2 and item 2 averages 5.5, both over two rows; the other ids get the prior.
    smoothing_weight = 1 / (1 + math.exp(-1))
    expected = (
        2,
        2,
        2.0,
        (6 - (4 - 2 * smoothing_weight)) ** 2 / 2,
        (2**2 + (1.5 * smoothing_weight) ** 2) / 2,
    )
    assert run(features.backtest_target_encodings, sales_train=sales) == [
        pytest.approx(expected)
    ]


def test_time_split_rounds_half_to_even_and_counts_unseen_ids(run):
    holdout = [
        (5, shop, item, 1)
        for shop, item in [(11, 1), (24, 1), (24, 2), (10, 2), (10, 3)]
    ]
    sales = make_sales_rows((4, 10, 1, 1), *holdout, (9, 10, 1, -1))
    assert run(features.time_holdout_split, sales_train=sales) == [
        (4, 4, "train", 1, 0, 0),
        (5, 4, "valid", 5, 2, 3),
    ]
