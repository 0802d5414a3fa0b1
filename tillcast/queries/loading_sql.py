"""The loading queries in DuckDB SQL."""

from tillcast.queries.common_sql import (
    SALES_AND_UNITS_SUMS,
    DELIVERY_CTES,
    SALE_DATE,
    build_clean_ctes,
    build_locations_cte,
)

LOAD_REPORT_PER_FEED = f"""
WITH {DELIVERY_CTES},
stored_items AS (
    FROM delivered_catalog_items
    WHERE item_category_id IS NULL OR item_category_id IN (FROM delivered_item_categories)
),
children AS (
    SELECT feed, (shop_id IS NULL OR shop_id IN (SELECT shop_id FROM delivered_shops))
                 AND (item_id IS NULL OR item_id IN (SELECT item_id FROM stored_items)) AS has_parents
    FROM (SELECT 'sales_train' AS feed, shop_id, item_id FROM delivered_sales_train
          UNION ALL SELECT 'sales_test', shop_id, item_id FROM delivered_sales_test)
    UNION ALL SELECT 'catalog_items', item_id IN (SELECT item_id FROM stored_items) FROM delivered_catalog_items
    UNION ALL SELECT 'shops', true FROM delivered_shops
    UNION ALL SELECT 'item_categories', true FROM delivered_item_categories
),
fates AS (
    SELECT feed, 'malformed' AS fate FROM data_lines WHERE NOT well_formed
    UNION ALL SELECT feed, 'key' FROM keyed_lines WHERE NOT keeps_key
    UNION ALL SELECT feed, CASE WHEN has_parents THEN 'stored' ELSE 'orphan' END FROM children
)
SELECT feed, (SELECT count(*) FROM data_lines WHERE data_lines.feed = feeds.feed) AS lines_read,
       count(*) FILTER (fate = 'malformed') AS malformed, count(*) FILTER (fate = 'key') AS key_rejects,
       count(*) FILTER (fate = 'orphan') AS orphans, count(*) FILTER (fate = 'stored') AS rows_stored
FROM (VALUES ('item_categories'), ('shops'), ('catalog_items'), ('sales_train'), ('sales_test')) feeds(feed)
LEFT JOIN fates USING (feed)
GROUP BY feed
"""

DELIVERED_SALES = f"""
WITH {DELIVERY_CTES}
SELECT {SALE_DATE} AS sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day FROM delivered_sales_train
"""

DELIVERED_ITEMS = f"WITH {DELIVERY_CTES} FROM delivered_catalog_items"

INFERRED_COLUMNS = rf"""
WITH {DELIVERY_CTES},
headers AS (SELECT feed, arg_min(fields, file_name) AS names FROM split_lines WHERE line_no = 1 GROUP BY feed),
cells AS (
    SELECT feed, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS text
    FROM data_lines JOIN headers USING (feed) WHERE len(fields) = len(names)
)
SELECT feed, field_no::INT AS field_no, coalesce(name, '') AS column_name,
       CASE WHEN bool_and(regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)
                 FILTER (text IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(cells.feed) - count(text) AS n_empty
FROM (SELECT feed, generate_subscripts(names, 1) AS field_no, unnest(names) AS name FROM headers)
LEFT JOIN cells USING (feed, field_no)
GROUP BY feed, field_no, name
"""

KEY_REJECTS = f"""
WITH {DELIVERY_CTES}
SELECT feed, file_name, line_no, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason,
       CASE WHEN key_value IS NOT NULL THEN first_file_name END AS kept_file_name,
       CASE WHEN key_value IS NOT NULL THEN first_line_no END AS kept_line_no
FROM keyed_lines WHERE NOT keeps_key
"""

DELIVERY_ROLLUPS = f"""
WITH {DELIVERY_CTES}, {build_clean_ctes("delivered_")}, {build_locations_cte("delivered_")},
located AS (FROM reported JOIN locations USING (shop_id))
SELECT grain, date_block_num, month_end, shop_id, item_id, new_category, sales, units, lat, lon
FROM (
    SELECT 'total' AS grain, date_block_num, month_end, {SALES_AND_UNITS_SUMS} FROM located GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'item' AS grain, date_block_num, month_end, item_id, {SALES_AND_UNITS_SUMS} FROM located GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'category' AS grain, date_block_num, month_end, new_category, {SALES_AND_UNITS_SUMS} FROM located GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'shop_category' AS grain, date_block_num, month_end, shop_id, new_category, lat, lon, {SALES_AND_UNITS_SUMS}
    FROM located GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'shop' AS grain, date_block_num, month_end, shop_id, lat, lon, {SALES_AND_UNITS_SUMS} FROM located GROUP BY ALL
)
"""
