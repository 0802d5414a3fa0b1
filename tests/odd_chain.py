"""A small retail dataset covering edge cases. All rows, including malformed lines, are synthetic test data."""

import math
import random

HUGE_ID = 2**62 + 1
HOT_ITEM, HOT_SHOP = 1, 10

NAMES = [
    'Набор "Юг", 2 шт.',
    "  padded  ",
    "two\nlines",
    "carriage\rreturn\r\nand more",
    "back\\slash\\",
    '"',
    '""quoted""',
    "#hash\ttab",
    "e\u0301 🛒",
    "🛒" * 300,
    "",
    " ",
    None,
]

SHOPS = [
    (9, "Тверь ярмарка"),
    (10, '!Тверь ТЦ "Юг"'),
    (11, 'Тверь ТЦ "Юг" киоск'),
    (23, "Омск старый зал"),
    (34, "Н.Город ТРЦ"),
    (39, None),
    (55, "Веб-магазин 1"),
    (60, " Café №5"),
    (61, "?!* --"),
    (62, "Омск\xa0ТЦ"),
    (63, "Омск\nТЦ"),
    (64, ""),
    (HUGE_ID, "Сочи/Юг 🛒"),
]

EDGE_CASE_DATES = [
    None,
    "",
    " 1.1.2013",
    "1.1.2013\n",
    "31.02.2013",
    "29.2.2016",
    "29.2.2015",
    "02.01.13",
    "2013-01-02",
    "1.1.0000",
    "5.10.1582",
    "31.12.9999",
    "0.1.2013",
    "1.13.2013",
    "١.١.٢٠١٣",
]

FILES = {
    ("item_categories", "categories.csv"): [
        "name,id",
        "Игры,19",
        '"Кино, DVD",40',
        "Прочее,84",
        "Снова,19.4",
        ",",
        "x",
    ],
    ("shops", "shops.csv"): [
        "shop_name,shop_id",
        '"Тверь ""Юг""",10',
        'Омск "ТЦ",24',
        '"",39',
        '"Омск"x,5',
        "Сочи,abc",
    ],
    ("catalog_items", "b.csv"): [
        "item_name,item_id,category",
        "later,1,40",
        f"big,{HUGE_ID},40",
        "orphan,7,999",
    ],
    ("catalog_items", "a.csv"): [
        "item_name,item_id,item_category_id",
        "broken,1",
        " first\\,1,19",
        "",
        "   ",
        '"' + 'я"",' * 2000 + '",2,19',
        "🛒" * 300 + ",3,84",
        "#no comment,4.5,",
        '"",6,"40"',
        "new,500,19",
        "overflow,9223372036854775808,19",
        "rounds over,9223372036854775807.5,19",
        "item_name,item_id,item_category_id",
    ],
    ("sales_test", "test.csv"): [
        "ID,shop_id,item_id",
        "1,10,1",
        "1,10,1",
        "2,99,1",
        "3,,7",
        "-0.5,,",
        ",10,1",
    ],
    ("sales_train", "_odd name: 100% [a+b]/*.csv"): [
        "date,date_block_num,shop_id,item_id,item_price,item_cnt_day",
        "2.1.2013,0,11,1,10.5,2.5",
        "2.1.2013,0,11,1,10.5,2.5",
        '"03.01.2013","0","10","1","499,00","-2.5"',
        "03.01.13,,10,1,n/a,1",
        "04.02.2013,1,23,2,1e3,2.4999999999999999999999999999999999999999999",
        "04.02.2013,1,23,2,-0.0,2147483648",
        "04.02.2013,40,40,500,007.50,0000000000000000000000000000000000000000003",
        "04.02.2013,1, 10,+1,.5,5.",
        "04.02.2013,1,10,1,5,1\r",
        f"04.02.2013,1,10,1,{'9' * 400},1",
        ",,,,1,1",
        ",,,,,",
        '"05.02.2013,1,10,1,5,1',
        "05.02.2013,1,10,1,5,1,0",
        "\t",
    ],
    ("sales_train", "header only.csv"): [
        "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"
    ],
    ("sales_train", "продажи.csv"): [
        "",
        "06.03.2013,2,10,7,1.25,700",
        "06.03.2013,2,24,6,1.25,699",
    ],
    ("sales_train", ""): [
        "date,date_block_num,shop_id,item_id,item_price,item_cnt_day",
        "nonsense",
    ],
    ("notes", "notes.csv"): ['"a,b",empty,wide', "1,,99999999999999999999", '"2","",1'],
}


def make_edge_case_tables():
    rng = random.Random(7)
    categories = [
        (0, "Аксессуары"),
        (8, None),
        (19, "Игры"),
        (40, "игры"),
        (55, "Игры "),
        (79, "Кино"),
        (84, "Игры"),
    ]
    category_ids = [19, 40, 8, 84, 0, 55, 79, 999, None, 19, 40]
    items = [
        (n, NAMES[n % len(NAMES)], category_ids[(n - 1) % len(category_ids)])
        for n in range(1, 31)
    ]
    items += [(HUGE_ID, "big", 40), (-5, "negative", 19)]
    shop_ids = [shop_id for shop_id, _ in SHOPS[:-2]] + [HUGE_ID, 24, 40, 777, None]
    item_ids = [item[0] for item in items] + [500, 888, None]

    sales = []
    for n in range(2400):
        month = rng.choice([-2, 45, None]) if rng.random() < 0.05 else rng.randrange(34)
        date_str = f"{rng.randint(1, 3)}.{(month or 0) % 12 + 1:02d}.{2013 + (month or 0) // 12}"
        edge_case_price = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 1e5]
        )
        sales.append(
            (
                (n * 7919 % 2400 - 100) * 2**33,
                rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else date_str,
                month,
                HOT_SHOP if rng.random() < 1 / 3 else rng.choice(shop_ids),
                HOT_ITEM if rng.random() < 1 / 3 else rng.choice(item_ids),
                (
                    edge_case_price
                    if rng.random() < 0.1
                    else rng.randrange(100, 9000) / 100
                ),
                (
                    rng.choice([None, -1, 0, 699, 700, 5000])
                    if rng.random() < 0.1
                    else rng.randint(1, 6)
                ),
            )
        )
    sales += [(n, "7.7.2014", 18, 63, 2, 0.1, 3) for n in range(1, 1200)]

    lines = [
        (name, n, feed, text)
        for (feed, name), texts in FILES.items()
        for n, text in enumerate(texts, start=1)
    ]
    lines += [
        ("no header.csv", n, "sales_train", "1.4.2013,3,10,1,2,1")
        for n in (0, 5, 2**40)
    ]
    rng.shuffle(lines)

    layer_shapes = [
        (1, 4, 32),
        (2, 32, 16),
        (3, 16, 1),
        (4, 1, 1),
        (0, 1, 1),
        (HUGE_ID, 1, 1),
    ]
    weights = [
        (
            layer,
            in_unit,
            out_unit,
            (
                rng.choice([math.nan, math.inf])
                if rng.random() < 0.02
                else rng.uniform(-1, 1)
            ),
        )
        for layer, n_in, n_out in layer_shapes
        for in_unit in range(-1, n_in + 2)
        for out_unit in range(n_out + 2)
        if rng.random() < 0.9
    ]
    places = [("Омск", math.nan, 73.4), ("Н Новгород", 56.3, 44.0), ("café", 1, 2)]
    return {
        "sales_train": sales,
        "sales_test": [
            (n * 2**35, rng.choice(shop_ids), rng.choice(item_ids)) for n in range(400)
        ],
        "catalog_items": items,
        "item_categories": categories,
        "shops": SHOPS,
        "csv_lines": lines,
        "glossary": [("Игры", "ru", "en", "Games")] * 2
        + [("Игры", "ru", "de", "Spiele"), ("Кино", "ru", "en", None)],
        "gazetteer": [("Тверь", 56.9, 35.9)] * 2 + places,
        "mlp_weights": weights,
    }
