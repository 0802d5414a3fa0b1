"""Expected results of the streaming jobs in DuckDB SQL. For the clean sales stream, see ``cleaning_sql.CLEAN_SALES``."""

from tillcast.queries.common_sql import (
    DELIVERY_CTES,
    ENCODED_INPUTS_CTES,
    MODEL_ROWS_CTES,
    NET_SALES_CTE,
    SALE_DATE,
    TIME_SPLIT_CTES,
    build_scoring_ctes,
    target_encoding_sql,
)

LOAD_REPORT_PER_FILE = f"""
WITH {DELIVERY_CTES}
SELECT file_name, count(row_no) AS rows_stored, count(*) - count(row_no) AS malformed,
       count(row_no) - count({SALE_DATE}) AS no_date, coalesce(sum(item_cnt_day), 0)::BIGINT AS units
FROM (FROM delivered_sales_train
      UNION ALL BY NAME SELECT file_name FROM data_lines WHERE feed = 'sales_train' AND NOT well_formed)
GROUP BY file_name
"""

NET_BY_SHOP_WITH_COUNTS = f"""
WITH {NET_SALES_CTE}
SELECT date_block_num, shop_id, shop_name, count(*) AS n_rows, round(sum(revenue), 2) + 0.0 AS sales
FROM net LEFT JOIN shops USING (shop_id) GROUP BY ALL
"""

ITEM_ENCODINGS = f"""
WITH {MODEL_ROWS_CTES}
SELECT item_id, count(*) AS n_rows, avg(item_cnt_day) AS mean_units, any_value(prior) AS prior_units,
       {target_encoding_sql("n_rows", "mean_units", "prior_units")} AS encoding
FROM (SELECT *, avg(item_cnt_day) OVER () AS prior FROM model_rows) GROUP BY item_id
"""

MODEL_ERROR_PER_MONTH = f"""
WITH {TIME_SPLIT_CTES}, {ENCODED_INPUTS_CTES}, {build_scoring_ctes("inputs")}
SELECT date_block_num, count(*) AS n_rows,
       count(*) FILTER (item_id NOT IN (SELECT item_id FROM split_rows WHERE split = 'train')) AS n_unseen_item,
       avg((label - scaled_prediction) ** 2) AS mse
FROM scored GROUP BY date_block_num
"""
