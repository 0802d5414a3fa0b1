"""Scoring queries for the saved neural network in DuckDB SQL."""

from tillcast.queries.common_sql import (
    ENCODED_INPUTS_CTES,
    MERGED_SHOP,
    RANDOM_SPLIT_CTES,
    min_max_scale_sql,
    build_scoring_ctes,
)

SCORED_ROWS = f"""
WITH {RANDOM_SPLIT_CTES}, {ENCODED_INPUTS_CTES}, {build_scoring_ctes("inputs")}
SELECT row_no, split, item_cnt_day, scaled_prediction, predicted_units FROM scored
"""

ERRORS_BY_SHOP = f"""
WITH {RANDOM_SPLIT_CTES}, {ENCODED_INPUTS_CTES}, {build_scoring_ctes("inputs")}
SELECT CASE grouping(shop_id) WHEN 1 THEN 'all' ELSE 'shop' END AS grain, split, shop_id, count(*) AS n_rows,
       avg((label - scaled_prediction) ** 2) AS mse,
       avg((label - (SELECT avg(label) FROM inputs WHERE split = 'train')) ** 2) AS baseline_mse
FROM scored GROUP BY GROUPING SETS ((split, shop_id), (split))
"""

SCORED_PAIRS = f"""
WITH {RANDOM_SPLIT_CTES}, {ENCODED_INPUTS_CTES},
pairs AS (
    SELECT pair_id, shop_id, item_id,
           {min_max_scale_sql("coalesce(shop, (SELECT prior FROM ranges))", "shop")} AS shop_feature,
           {min_max_scale_sql("coalesce(item, (SELECT prior FROM ranges))", "item")} AS item_feature,
           round(sin(2 * pi() * 11 / 12), 12) AS month_x, round(cos(2 * pi() * 11 / 12), 12) AS month_y
    FROM (SELECT * REPLACE ({MERGED_SHOP} AS shop_id) FROM sales_test)
    LEFT JOIN shop_encodings USING (shop_id) LEFT JOIN item_encodings USING (item_id)
), {build_scoring_ctes("pairs")}
SELECT pair_id, shop_id, item_id, shop_feature, item_feature, scaled_prediction, predicted_units FROM scored
"""
