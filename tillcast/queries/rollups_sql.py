"""The monthly dashboard tables in DuckDB SQL."""

from tillcast.queries.common_sql import (
    SALES_AND_UNITS_SUMS,
    CLEAN_CTES,
    LOCATIONS_CTE,
    MONTH_END,
    REPORTING_SHOPS,
)

MONTHLY_BASE = f"""
WITH {CLEAN_CTES}, {LOCATIONS_CTE}
SELECT date_block_num, month_end, shop_id, item_id, new_category, {SALES_AND_UNITS_SUMS}, lat, lon
FROM reported JOIN locations USING (shop_id) GROUP BY ALL
"""

MONTHLY_TOTAL = f"""
WITH {CLEAN_CTES}
SELECT date_block_num, month_end, {SALES_AND_UNITS_SUMS} FROM reported GROUP BY ALL ORDER BY date_block_num
"""

MONTHLY_BY_ITEM = f"""
WITH {CLEAN_CTES}
SELECT date_block_num, month_end, item_id, {SALES_AND_UNITS_SUMS} FROM reported GROUP BY ALL ORDER BY item_id, date_block_num
"""

MONTHLY_BY_CATEGORY = f"""
WITH {CLEAN_CTES}
SELECT date_block_num, month_end, new_category,
       list_position(
           ['games', 'consoles', 'gifts', 'movies', 'accessories', 'music', 'cards', 'programs', 'books', 'other'],
           new_category) AS display_order,
       {SALES_AND_UNITS_SUMS}
FROM reported GROUP BY ALL ORDER BY new_category, date_block_num
"""

MONTHLY_BY_SHOP_CATEGORY = f"""
WITH {CLEAN_CTES}, {LOCATIONS_CTE}
SELECT date_block_num, month_end, shop_id, new_category, {SALES_AND_UNITS_SUMS}, lat, lon
FROM reported JOIN locations USING (shop_id) GROUP BY ALL ORDER BY shop_id, new_category, date_block_num
"""

MONTHLY_BY_SHOP = f"""
WITH {CLEAN_CTES}, {LOCATIONS_CTE}
SELECT date_block_num, month_end, shop_id, {SALES_AND_UNITS_SUMS}, lat, lon
FROM reported JOIN locations USING (shop_id) GROUP BY ALL ORDER BY shop_id, date_block_num
"""

MONTHLY_BY_CITY = f"""
WITH {CLEAN_CTES}, {LOCATIONS_CTE}
SELECT date_block_num, month_end, city, lat, lon, count(DISTINCT shop_id) AS n_shops, {SALES_AND_UNITS_SUMS}
FROM reported LEFT JOIN (FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL) USING (shop_id) GROUP BY ALL
"""

SHOP_CALENDAR = f"""
WITH {CLEAN_CTES},
filled AS (
    SELECT shop_id, date_block_num, {MONTH_END} AS month_end, count(row_no) > 0 AS has_sales,
           coalesce(sum(sales), 0) AS sales, coalesce(sum(item_cnt_day), 0)::BIGINT AS units
    FROM (SELECT shop_id, unnest(range(34))::INT AS date_block_num FROM {REPORTING_SHOPS})
    LEFT JOIN reported USING (shop_id, date_block_num)
    GROUP BY shop_id, date_block_num
)
SELECT *, lag(sales, 1) OVER by_month AS prev_month_sales, lag(sales, 12) OVER by_month AS prev_year_sales
FROM filled WINDOW by_month AS (PARTITION BY shop_id ORDER BY date_block_num)
"""

TOP_ITEMS = f"""
WITH {CLEAN_CTES}
SELECT date_block_num, new_category, (row_number() OVER (point ORDER BY units DESC, item_id))::INT AS item_rank,
       item_id, item_name, units, units / nullif(sum(units) OVER point, 0) AS unit_share
FROM (SELECT date_block_num, new_category, item_id, {SALES_AND_UNITS_SUMS} FROM reported GROUP BY ALL)
JOIN catalog_items USING (item_id)
WINDOW point AS (PARTITION BY date_block_num, new_category)
QUALIFY item_rank <= 10
"""
