"""Expected results of the maintenance queries in DuckDB SQL."""

from tillcast.queries.common_sql import (
    SALES_AND_UNITS_SUMS,
    CATEGORY_GROUP,
    CLEAN_CTES,
    DELIVERY_CTES,
    FINITE_PRICE,
    MERGED_SHOP,
)

PURGED_PER_MONTH = f"""
SELECT date_block_num, count(*) AS rows_before, count(*) FILTER (price IS NULL) AS no_price,
       count(*) FILTER (item_cnt_day IS NULL) AS no_count,
       count(*) FILTER (price IS NULL OR item_cnt_day IS NULL) AS rows_deleted, rows_before - rows_deleted AS rows_after
FROM (SELECT *, {FINITE_PRICE} AS price FROM sales_train) GROUP BY date_block_num
"""

CASCADE_DELETED_ROWS = """
WITH gone_categories AS (
    SELECT item_category_id FROM item_categories WHERE item_category_id IN (8, 9, 79, 80, 81, 82, 83)
),
gone_shops AS (SELECT shop_id FROM shops WHERE shop_id IN (9, 12, 55)),
gone_items AS (SELECT item_id FROM catalog_items WHERE item_category_id IN (FROM gone_categories))
SELECT 'item_categories' AS table_name, item_category_id AS row_key FROM gone_categories
UNION ALL SELECT 'shops', shop_id FROM gone_shops
UNION ALL SELECT 'catalog_items', item_id FROM gone_items
UNION ALL SELECT 'sales_train', row_no FROM sales_train
    WHERE shop_id IN (FROM gone_shops) OR item_id IN (FROM gone_items)
UNION ALL SELECT 'sales_test', pair_id FROM sales_test
    WHERE shop_id IN (FROM gone_shops) OR item_id IN (FROM gone_items)
"""

MERGED_CATALOG = f"""
WITH {DELIVERY_CTES}
SELECT sent.*,
       CASE WHEN kept.item_id IS NULL THEN 'inserted'
            WHEN sent.item_name IS DISTINCT FROM kept.item_name THEN 'updated'
            WHEN sent.item_category_id IS DISTINCT FROM kept.item_category_id THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM delivered_catalog_items sent LEFT JOIN catalog_items kept ON sent.item_id = kept.item_id
UNION ALL
SELECT item_id, item_name, item_category_id, 'not_delivered'
FROM catalog_items ANTI JOIN delivered_catalog_items USING (item_id)
"""

REPORT_WITH_DELIVERY = f"""
WITH {DELIVERY_CTES}
SELECT date_block_num, shop_id, item_id, round(sum(item_price * item_cnt_day), 2) + 0.0 AS sales,
       count(*) FILTER (file_name IS NULL) AS n_earlier, count(file_name) AS n_delivered
FROM (FROM sales_train UNION ALL BY NAME FROM delivered_sales_train)
WHERE item_cnt_day IS NOT NULL AND isfinite(item_price)
GROUP BY ALL
"""

RESTATED_CATEGORIES = f"""
WITH catalogs AS (
    SELECT false AS is_new, item_id, item_category_id FROM catalog_items
    UNION ALL SELECT true, item_id, item_category_id FROM ({MERGED_CATALOG})
)
SELECT date_block_num, {CATEGORY_GROUP} AS new_category,
       coalesce(sum({FINITE_PRICE} * item_cnt_day) FILTER (NOT is_new), 0) AS old_sales,
       coalesce(sum({FINITE_PRICE} * item_cnt_day) FILTER (is_new), 0) AS new_sales,
       coalesce(sum(item_cnt_day) FILTER (NOT is_new), 0)::BIGINT AS old_units,
       coalesce(sum(item_cnt_day) FILTER (is_new), 0)::BIGINT AS new_units
FROM sales_train JOIN catalogs USING (item_id) JOIN item_categories USING (item_category_id)
WHERE date_block_num IS NOT NULL AND item_cnt_day BETWEEN 0 AND 699 AND item_category_id BETWEEN 0 AND 83
  AND {MERGED_SHOP} IN (SELECT shop_id FROM shops)
GROUP BY ALL
"""

BASE_TOTALS_PER_MONTH = f"""
WITH {CLEAN_CTES}
SELECT date_block_num, count(DISTINCT (shop_id, item_id)) AS n_base_rows, {SALES_AND_UNITS_SUMS} FROM reported GROUP BY ALL
"""

LINES_APPENDED_PER_FEED = f"""
WITH {DELIVERY_CTES},
stored AS (
    SELECT 'item_categories' AS feed, item_category_id AS key_value FROM item_categories
    UNION ALL SELECT 'shops', shop_id FROM shops
    UNION ALL SELECT 'catalog_items', item_id FROM catalog_items
    UNION ALL SELECT 'sales_test', pair_id FROM sales_test
    UNION ALL SELECT 'sales_train', NULL FROM sales_train
),
new_keys AS (FROM keyed_lines ANTI JOIN stored USING (feed, key_value)),
new_items AS (
    SELECT item_id, item_category_id IS NULL OR item_category_id IN (
               FROM delivered_item_categories UNION SELECT item_category_id FROM item_categories) AS has_parents
    FROM delivered_catalog_items ANTI JOIN catalog_items USING (item_id)
),
known_shops AS (SELECT shop_id FROM shops UNION SELECT shop_id FROM delivered_shops),
known_items AS (SELECT item_id FROM catalog_items UNION SELECT item_id FROM new_items WHERE has_parents),
candidates AS (
    SELECT feed, (shop_id IS NULL OR shop_id IN (FROM known_shops))
                 AND (item_id IS NULL OR item_id IN (FROM known_items)) AS has_parents
    FROM (SELECT 'sales_train' AS feed, shop_id, item_id FROM delivered_sales_train
          UNION ALL SELECT 'sales_test', shop_id, item_id
                    FROM delivered_sales_test ANTI JOIN sales_test USING (pair_id))
    UNION ALL SELECT 'catalog_items', has_parents FROM new_items
    UNION ALL SELECT feed, true FROM new_keys WHERE keeps_key AND feed IN ('shops', 'item_categories')
),
fates AS (
    SELECT feed, 'before' AS fate FROM stored
    UNION ALL SELECT feed, 'malformed' FROM data_lines WHERE NOT well_formed
    UNION ALL SELECT feed, 'stored' FROM keyed_lines SEMI JOIN stored USING (feed, key_value)
    UNION ALL SELECT feed, 'key' FROM new_keys WHERE NOT keeps_key
    UNION ALL SELECT feed, CASE WHEN has_parents THEN 'added' ELSE 'orphan' END FROM candidates
)
SELECT feed, count(*) FILTER (fate = 'before') AS rows_before, count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'stored') AS already_stored, count(*) FILTER (fate = 'key') AS key_rejects,
       count(*) FILTER (fate = 'orphan') AS orphans, count(*) FILTER (fate = 'added') AS rows_added,
       rows_before + rows_added AS rows_after
FROM (VALUES ('item_categories'), ('shops'), ('catalog_items'), ('sales_train'), ('sales_test')) feeds(feed)
LEFT JOIN fates USING (feed)
GROUP BY feed
"""
