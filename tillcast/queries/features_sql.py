"""The feature queries in DuckDB SQL."""

from tillcast.queries.common_sql import (
    CLEAN_CTES,
    ENCODED_INPUTS_CTES,
    MERGED_SHOP,
    MODEL_ROWS_CTES,
    RANDOM_SPLIT_CTES,
    TIME_SPLIT_CTES,
    target_encoding_sql,
)

RANDOM_SPLIT_ASSIGNMENTS = (
    f"WITH {RANDOM_SPLIT_CTES} SELECT row_no, split FROM split_rows"
)

TIME_SPLIT_PER_MONTH = f"""
WITH {TIME_SPLIT_CTES}
SELECT date_block_num, threshold, split, count(*) AS n_rows,
       count(*) FILTER (shop_id NOT IN (SELECT shop_id FROM split_rows WHERE split = 'train')) AS n_unseen_shop,
       count(*) FILTER (item_id NOT IN (SELECT item_id FROM split_rows WHERE split = 'train')) AS n_unseen_item
FROM split_rows GROUP BY ALL
"""

FIRST_SEEN_CODES = f"""
WITH {CLEAN_CTES},
ids AS (
    SELECT column_name, id_value, min(row_no) AS first_row_no, count(*) AS n_rows
    FROM clean UNPIVOT INCLUDE NULLS (id_value FOR column_name IN (shop_id, item_id)) GROUP BY ALL
)
SELECT column_name, id_value,
       CASE WHEN id_value IS NULL THEN -1
            ELSE count(id_value) OVER (PARTITION BY column_name ORDER BY first_row_no) - 1 END AS code,
       first_row_no, n_rows
FROM ids
"""

TARGET_ENCODINGS = f"WITH {RANDOM_SPLIT_CTES}, {ENCODED_INPUTS_CTES} FROM encodings"

ENCODING_ERRORS_PER_MONTH = f"""
WITH {MODEL_ROWS_CTES},
histories AS (
    SELECT date_block_num, item_cnt_day, avg(item_cnt_day) OVER earlier AS prior,
           count(*) OVER shop_earlier AS shop_n, avg(item_cnt_day) OVER shop_earlier AS shop_mean,
           count(*) OVER item_earlier AS item_n, avg(item_cnt_day) OVER item_earlier AS item_mean
    FROM model_rows
    WINDOW earlier AS (ORDER BY date_block_num RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           shop_earlier AS (
               PARTITION BY shop_id ORDER BY date_block_num RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           item_earlier AS (
               PARTITION BY item_id ORDER BY date_block_num RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT date_block_num, count(*) AS n_rows, avg((item_cnt_day - prior) ** 2) AS prior_mse,
       avg((item_cnt_day - {target_encoding_sql("shop_n", "shop_mean", "prior")}) ** 2) AS shop_mse,
       avg((item_cnt_day - {target_encoding_sql("item_n", "item_mean", "prior")}) ** 2) AS item_mse
FROM histories WHERE prior IS NOT NULL GROUP BY date_block_num
"""

ENCODED_MODEL_INPUTS = f"""
WITH {RANDOM_SPLIT_CTES}, {ENCODED_INPUTS_CTES}
SELECT row_no, split, shop_feature, item_feature, month_x, month_y, label FROM inputs
"""

EMBEDDING_MODEL_INPUTS = f"""
WITH {TIME_SPLIT_CTES},
codes AS (SELECT shop_id, row_number() OVER (ORDER BY min(row_no)) - 1 AS shop_code FROM split_rows GROUP BY shop_id),
ranges AS (
    SELECT min(item_cnt_day) AS low, coalesce(nullif(max(item_cnt_day) - low, 0), 1) AS span
    FROM split_rows WHERE split = 'train'
)
SELECT row_no, split, shop_code, item_id, month_x, month_y,
       (item_cnt_day - (SELECT low FROM ranges)) / (SELECT span FROM ranges) AS label
FROM split_rows JOIN codes USING (shop_id)
"""

PAIR_MONTHS_WITH_LAGS = f"""
WITH {CLEAN_CTES},
history AS (
    SELECT date_block_num, shop_id, item_id, sum(item_cnt_day)::BIGINT AS sold
    FROM reported WHERE date_block_num BETWEEN 0 AND 33 GROUP BY ALL
),
pairs AS (
    SELECT shop_id, item_id, min(date_block_num) AS first_month
    FROM (FROM history UNION ALL BY NAME SELECT {MERGED_SHOP} AS shop_id, item_id, 33 AS date_block_num FROM sales_test)
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
),
lagged AS (
    SELECT *, lag(sold, 1) OVER past AS lag_1, lag(sold, 2) OVER past AS lag_2, lag(sold, 3) OVER past AS lag_3,
           lag(sold, 12) OVER past AS lag_12, max(if(sold > 0, date_block_num, NULL)) OVER past AS last_sale
    FROM (SELECT *, unnest(range(first_month, 35))::INT AS date_block_num FROM pairs)
    LEFT JOIN history USING (date_block_num, shop_id, item_id)
    WINDOW past AS (
        PARTITION BY shop_id, item_id ORDER BY date_block_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
shop_lags AS (SELECT date_block_num + 1 AS date_block_num, shop_id, sum(sold) AS by_shop FROM history GROUP BY ALL),
item_lags AS (SELECT date_block_num + 1 AS date_block_num, item_id, sum(sold) AS by_item FROM history GROUP BY ALL)
SELECT date_block_num, shop_id, item_id,
       CASE WHEN date_block_num <= 30 THEN 'train' WHEN date_block_num <= 33 THEN 'valid' ELSE 'score' END AS split,
       if(date_block_num < 34, coalesce(sold, 0), NULL) AS units,
       coalesce(lag_1, 0) AS lag_1, coalesce(lag_2, 0) AS lag_2, coalesce(lag_3, 0) AS lag_3,
       coalesce(lag_12, 0) AS lag_12, coalesce(by_shop, 0)::BIGINT AS shop_lag_1,
       coalesce(by_item, 0)::BIGINT AS item_lag_1, date_block_num - last_sale AS months_since_sale
FROM lagged LEFT JOIN shop_lags USING (date_block_num, shop_id) LEFT JOIN item_lags USING (date_block_num, item_id)
WHERE date_block_num > first_month
"""
