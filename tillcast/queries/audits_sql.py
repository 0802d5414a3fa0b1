"""The data quality and coverage queries in DuckDB SQL."""

from tillcast.queries.common_sql import (
    CLEAN_CTES,
    FINITE_PRICE,
    MERGED_SHOP,
    REPORTING_SHOPS,
    SALE_DATE,
)

_INTEGER_COLUMNS = {
    "sales_train": ("row_no", "date_block_num", "shop_id", "item_id", "item_cnt_day"),
    "sales_test": ("pair_id", "shop_id", "item_id"),
    "catalog_items": ("item_id", "item_category_id"),
    "item_categories": ("item_category_id",),
    "shops": ("shop_id",),
}

TABLE_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_nulls, min({column})::BIGINT AS min_value, max({column})::BIGINT AS max_value
    FROM {table}
    """ for table, columns in _INTEGER_COLUMNS.items() for column in columns)

_FOREIGN_KEYS = (
    ("catalog_items", "item_category_id", "item_categories"),
    ("sales_train", "shop_id", "shops"),
    ("sales_train", "item_id", "catalog_items"),
    ("sales_test", "shop_id", "shops"),
    ("sales_test", "item_id", "catalog_items"),
)

ORPHANS = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS fk_column, {_INTEGER_COLUMNS[child][0]} AS child_key,
           {column} AS missing_id
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL
    """ for child, column, parent in _FOREIGN_KEYS)

CLEANING_RECONCILIATION = f"""
SELECT date_block_num,
       CASE WHEN item_cnt_day IS NULL THEN 'no_count'
            WHEN item_cnt_day < 0 THEN 'return'
            WHEN item_cnt_day >= 700 THEN 'outlier'
            WHEN catalog_items.item_id IS NULL THEN 'unknown_item'
            WHEN item_categories.item_category_id IS NULL THEN 'unknown_category'
            WHEN item_categories.item_category_id NOT BETWEEN 0 AND 83 THEN 'no_group'
            WHEN date_block_num IS NULL THEN 'no_month'
            WHEN shops.shop_id IS NULL THEN 'unknown_shop'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows, coalesce(sum(item_cnt_day), 0)::BIGINT AS units,
       round(coalesce(sum({FINITE_PRICE} * item_cnt_day), 0), 2) + 0.0 AS sales
FROM (SELECT * REPLACE ({MERGED_SHOP} AS shop_id) FROM sales_train)
LEFT JOIN catalog_items USING (item_id)
LEFT JOIN item_categories USING (item_category_id)
LEFT JOIN shops USING (shop_id)
GROUP BY ALL
"""

DATE_AUDIT = f"""
SELECT date_block_num, count(*) AS n_rows, count(*) FILTER (date_text IS NULL OR date_text = '') AS n_missing,
       count(*) FILTER (date_text <> '' AND sale_date IS NULL) AS n_invalid,
       count(*) FILTER (own_block < date_block_num) AS n_booked_late,
       count(*) FILTER (own_block > date_block_num) AS n_booked_early,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM (SELECT *, {SALE_DATE} AS sale_date, (year(sale_date) - 2013) * 12 + month(sale_date) - 1 AS own_block
      FROM sales_train)
GROUP BY ALL
"""

DUPLICATE_POSTINGS = f"""
SELECT sale_date, merged AS shop_id, item_id, count(*) AS n_rows, min(row_no) AS first_row_no,
       count(DISTINCT source) AS n_source_shops,
       count(DISTINCT (source, date_block_num, price, item_cnt_day)) AS n_versions
FROM (SELECT * RENAME (shop_id AS source), {SALE_DATE} AS sale_date, {MERGED_SHOP} AS merged, {FINITE_PRICE} AS price
      FROM sales_train)
WHERE source IS NOT NULL AND item_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

SHOP_COVERAGE = f"""
WITH {CLEAN_CTES},
months AS (
    SELECT shop_id, date_block_num, count(DISTINCT item_id) AS n_items,
           coalesce(lead(date_block_num) OVER (PARTITION BY shop_id ORDER BY date_block_num) - date_block_num - 1, 0)
               AS gap
    FROM reported GROUP BY shop_id, date_block_num
)
SELECT shop_id, count(date_block_num) AS n_months, coalesce(sum(n_items), 0)::BIGINT AS n_item_months,
       min(date_block_num) AS first_block, max(date_block_num) AS last_block, max(gap) AS longest_gap
FROM {REPORTING_SHOPS} LEFT JOIN months USING (shop_id) GROUP BY shop_id
"""

PAIR_COVERAGE = f"""
WITH {CLEAN_CTES},
pairs AS (
    SELECT *, shop_id IN (SELECT shop_id FROM reported) AS shop_sold,
           item_id IN (SELECT item_id FROM reported) AS item_sold
    FROM (SELECT * REPLACE ({MERGED_SHOP} AS shop_id) FROM sales_test)
)
SELECT pair_id, shop_id, item_id,
       CASE WHEN count(row_no) > 0 THEN 'pair' WHEN shop_sold AND item_sold THEN 'both'
            WHEN item_sold THEN 'item_only' WHEN shop_sold THEN 'shop_only' ELSE 'none' END AS coverage,
       count(DISTINCT date_block_num) AS n_months, coalesce(sum(item_cnt_day), 0)::BIGINT AS units,
       max(date_block_num) AS last_block
FROM pairs LEFT JOIN reported USING (shop_id, item_id)
GROUP BY pair_id, shop_id, item_id, shop_sold, item_sold
"""
