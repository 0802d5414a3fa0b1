"""Test dataset of twelve sales records, small enough to calculate expected reports by hand."""

TABLES = {
    "item_categories": [(19, "Игры"), (40, "Кино"), (8, "Билеты"), (84, "Прочее")],
    "catalog_items": [
        (1, "game", 19),
        (2, "film", 40),
        (3, "ticket", 8),
        (4, "ungrouped", 84),
    ],
    "shops": [
        (shop_id, f"Тверь {shop_id}") for shop_id in (10, 11, 23, 24, 34, 39, 40, 55)
    ],
    "sales_train": [
        (1, "02.01.2013", 0, 10, 1, 100.0, 2),
        (2, "03.01.2013", 0, 11, 1, 100.0, 1),
        (3, "05.01.2013", 0, 10, 1, 100.0, -1),
        (4, "31.01.2013", 0, 10, 2, 19.99, 3),
        (5, "01.02.2013", 1, 23, 2, 20.0, 699),
        (6, "02.02.2013", 1, 24, 2, 20.0, 700),
        (7, "10.02.2013", 1, 55, 3, 5.5, 0),
        (8, "28.02.2013", 1, 10, 1, None, 4),
        (9, "01.07.2015", 30, 10, 1, 100.0, None),
        (10, "15.07.2015", 30, 34, 4, 10.0, 1),
        (11, "01.08.2015", 31, 40, 3, 5.5, 2),
        (12, "31.10.2015", 33, 39, 1, 90.0, 1),
    ],
    "sales_test": [(1, 10, 1), (2, 11, 2), (3, 55, 3), (4, None, None)],
    "glossary": [("Игры", "ru", "en", "Games")],
    "gazetteer": [("Тверь", 56.9, 35.9)],
}

SALES_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"


def to_csv_lines(rows):
    return [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]


def to_name_first_csv_lines(table_name):
    return to_csv_lines((name, key, *rest) for key, name, *rest in TABLES[table_name])


FILES = {
    "item_categories.csv": [
        "item_category_name,item_category_id",
        *to_name_first_csv_lines("item_categories"),
    ],
    "items.csv": [
        "item_name,item_id,item_category_id",
        *to_name_first_csv_lines("catalog_items"),
    ],
    "shops.csv": ["shop_name,shop_id", *to_name_first_csv_lines("shops")],
    "sales_train.csv": [
        SALES_HEADER,
        *to_csv_lines(row[1:] for row in TABLES["sales_train"]),
    ],
    "test.csv": ["ID,shop_id,item_id", *to_csv_lines(TABLES["sales_test"])],
}
