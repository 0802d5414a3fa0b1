"""The cleaning queries in DuckDB SQL."""

from tillcast.queries.common_sql import CATEGORY_GROUP, CLEAN_CTES, LOCATIONS_CTE

CLEAN_SALES = f"WITH {CLEAN_CTES} FROM clean"

NAMED_CLEAN_SALES = f"""
WITH {CLEAN_CTES}
SELECT row_no, sale_date, date_block_num, shop_id, nullif(shop_name, '') AS shop_name,
       item_id, nullif(item_name, '') AS item_name, item_price, item_cnt_day, sales
FROM clean JOIN catalog_items USING (item_id) LEFT JOIN shops USING (shop_id)
"""

CATEGORIZED_ITEMS = f"""
SELECT item_id, item_name, item_category_id, coalesce(translated_text, item_category_name) AS category_name,
       {CATEGORY_GROUP} AS new_category
FROM catalog_items JOIN item_categories USING (item_category_id)
LEFT JOIN (SELECT DISTINCT * FROM glossary WHERE src = 'ru' AND dest = 'en') ON source_text = item_category_name
"""

LOCATED_SHOPS = f"WITH {LOCATIONS_CTE} FROM locations"
