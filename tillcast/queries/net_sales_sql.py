"""The net revenue reports in DuckDB SQL."""

from tillcast.queries.common_sql import NET_SALES_CTE

_SALES = "round(sum(revenue), 2) + 0.0 AS sales"

NET_BY_SHOP_ITEM = f"""
WITH {NET_SALES_CTE}
SELECT date_block_num, shop_id, item_id, item_name, item_category_id, {_SALES}
FROM net LEFT JOIN catalog_items USING (item_id)
GROUP BY ALL ORDER BY shop_id NULLS FIRST, date_block_num NULLS FIRST, item_id NULLS FIRST
"""

NET_BY_SHOP = f"""
WITH {NET_SALES_CTE}
SELECT date_block_num, shop_id, shop_name, {_SALES}
FROM net LEFT JOIN shops USING (shop_id)
GROUP BY ALL ORDER BY shop_id NULLS FIRST, date_block_num NULLS FIRST
"""

NET_BY_ITEM = f"""
WITH {NET_SALES_CTE}
SELECT date_block_num, item_id, item_name, item_category_id, {_SALES}
FROM net LEFT JOIN catalog_items USING (item_id)
GROUP BY ALL ORDER BY item_id NULLS FIRST, date_block_num NULLS FIRST
"""

NET_BY_MONTH = f"WITH {NET_SALES_CTE} SELECT date_block_num, {_SALES} FROM net GROUP BY ALL ORDER BY date_block_num NULLS FIRST"

ALL_NET_REPORTS = f"""
SELECT report, date_block_num, shop_id, item_id, shop_name, item_name, item_category_id, sales
FROM (
    SELECT 'shop_item' AS report, * FROM ({NET_BY_SHOP_ITEM})
    UNION ALL BY NAME SELECT 'shop' AS report, * FROM ({NET_BY_SHOP})
    UNION ALL BY NAME SELECT 'item' AS report, * FROM ({NET_BY_ITEM})
    UNION ALL BY NAME SELECT 'total' AS report, * FROM ({NET_BY_MONTH})
)
"""
