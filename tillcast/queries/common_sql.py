"""Common table expressions that the DuckDB statements share, written for the default rules."""

MERGED_SHOP = (
    "CASE shop_id WHEN 11 THEN 10 WHEN 23 THEN 24 WHEN 40 THEN 39 ELSE shop_id END"
)
FINITE_PRICE = "CASE WHEN isfinite(item_price) THEN item_price END"
MONTH_END = "last_day(DATE '2013-01-01' + to_months(date_block_num))"
REPORTING_SHOPS = "(SELECT shop_id FROM shops WHERE shop_id NOT IN (11, 23, 40))"

SALE_DATE = r"""
CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND date_text NOT LIKE '%.0000'
     THEN try_strptime(date_text, '%d.%m.%Y')::DATE END"""

CATEGORY_GROUP = """
CASE WHEN item_category_id BETWEEN 0 AND 7 THEN 'accessories'
     WHEN item_category_id BETWEEN 10 AND 17 THEN 'consoles'
     WHEN item_category_id BETWEEN 18 AND 31 THEN 'games'
     WHEN item_category_id BETWEEN 32 AND 36 THEN 'cards'
     WHEN item_category_id BETWEEN 37 AND 41 THEN 'movies'
     WHEN item_category_id BETWEEN 42 AND 54 THEN 'books'
     WHEN item_category_id BETWEEN 55 AND 60 THEN 'music'
     WHEN item_category_id BETWEEN 61 AND 72 THEN 'gifts'
     WHEN item_category_id BETWEEN 73 AND 78 THEN 'programs'
     WHEN item_category_id IN (8, 9, 79, 80, 81, 82, 83) THEN 'other' END"""

NET_SALES_CTE = """
net AS (
    SELECT *, item_price * item_cnt_day AS revenue
    FROM sales_train WHERE item_cnt_day IS NOT NULL AND isfinite(item_price)
)"""


def build_clean_ctes(prefix: str = "") -> str:
    """Build the ``clean`` CTE and its ``reported`` subset from the tables prefixed with ``prefix``."""
    return f"""
clean AS (
    SELECT row_no, {SALE_DATE} AS sale_date, date_block_num, {MERGED_SHOP} AS shop_id, item_id,
           {FINITE_PRICE} AS item_price, item_cnt_day, {CATEGORY_GROUP} AS new_category,
           {FINITE_PRICE} * item_cnt_day AS sales
    FROM {prefix}sales_train
    JOIN {prefix}catalog_items USING (item_id)
    JOIN {prefix}item_categories USING (item_category_id)
    WHERE item_cnt_day BETWEEN 0 AND 699
),
reported AS (
    SELECT * REPLACE (coalesce(sales, 0) AS sales), {MONTH_END} AS month_end
    FROM clean
    WHERE date_block_num IS NOT NULL AND new_category IS NOT NULL AND shop_id IN (SELECT shop_id FROM {prefix}shops)
)"""


def build_locations_cte(prefix: str = "") -> str:
    """Build the ``locations`` CTE from the shops table prefixed with ``prefix``."""
    return rf"""
cities AS (
    SELECT shop_id, shop_name,
           CASE WHEN shop_id IN (34, 35) THEN 'Н Новгород'
                WHEN shop_id IN (39, 40, 41) THEN 'Ростов На Дону'
                ELSE nullif(regexp_extract(
                    regexp_replace(shop_name, '[^ \nA-Za-z0-9À-ÖØ-öø-ÿЀ-ӿ/]+', '', 'g'), '[^ \n]+'), '') END AS city
    FROM {prefix}shops
),
-- NaN is found by its text: Parquet statistics leave it out, which can make DuckDB fold isnan() to false.
locations AS (
    SELECT shop_id, shop_name, cities.city,
           if(lat::VARCHAR LIKE '%nan', NULL, lat) AS lat, if(lon::VARCHAR LIKE '%nan', NULL, lon) AS lon
    FROM cities
    LEFT JOIN (SELECT DISTINCT * FROM gazetteer) places ON places.city = cities.city AND shop_id NOT IN (9, 12, 55)
)"""


CLEAN_CTES = build_clean_ctes()
LOCATIONS_CTE = build_locations_cte()
SALES_AND_UNITS_SUMS = "sum(sales) AS sales, sum(item_cnt_day)::BIGINT AS units"

MODEL_ROWS_CTES = f"""{CLEAN_CTES},
model_rows AS (
    SELECT *, round(sin(2 * pi() * month(sale_date) / 12), 12) + 0.0 AS month_x,
              round(cos(2 * pi() * month(sale_date) / 12), 12) + 0.0 AS month_y
    FROM clean WHERE shop_id IS NOT NULL AND date_block_num IS NOT NULL AND sale_date IS NOT NULL
)"""

RANDOM_SPLIT_CTES = f"""{MODEL_ROWS_CTES},
split_rows AS (
    SELECT *, CASE WHEN left(md5('123:' || row_no), 8) <= '19999999' THEN 'valid' ELSE 'train' END AS split
    FROM model_rows
)"""

TIME_SPLIT_CTES = f"""{MODEL_ROWS_CTES},
split_rows AS (
    SELECT *, round_even(0.9 * max(date_block_num) OVER (), 0)::INT AS threshold,
           CASE WHEN date_block_num <= threshold THEN 'train' ELSE 'valid' END AS split
    FROM model_rows
)"""


def target_encoding_sql(n: str, mean: str, prior: str) -> str:
    """Return the SQL expression for the smoothed target encoding of an id with ``n`` rows."""
    weight = f"(1 / (1 + exp(1 - {n})))"
    return f"CASE WHEN {n} > 1 THEN {weight} * {mean} + (1 - {weight}) * {prior} ELSE {prior} END"


def min_max_scale_sql(value: str, quantity: str) -> str:
    """Return SQL that scales a value to [-1, 1] using the training range of ``shop``, ``item`` or ``units``."""
    return f"-1 + 2 * ({value} - (SELECT {quantity}_low FROM ranges)) / (SELECT {quantity}_span FROM ranges)"


# Must follow RANDOM_SPLIT_CTES or TIME_SPLIT_CTES in the WITH clause.
ENCODED_INPUTS_CTES = f"""
encodings AS (
    SELECT column_name, id_value, count(*) FILTER (split = 'train') AS n_train,
           avg(item_cnt_day) FILTER (split = 'train') AS mean_units, any_value(prior) AS prior_units,
           {target_encoding_sql("n_train", "mean_units", "prior_units")} AS encoding
    FROM (SELECT *, avg(item_cnt_day) FILTER (split = 'train') OVER () AS prior FROM split_rows)
         UNPIVOT (id_value FOR column_name IN (shop_id, item_id))
    GROUP BY column_name, id_value
),
shop_encodings AS (SELECT id_value AS shop_id, encoding AS shop FROM encodings WHERE column_name = 'shop_id'),
item_encodings AS (SELECT id_value AS item_id, encoding AS item FROM encodings WHERE column_name = 'item_id'),
encoded AS (FROM split_rows JOIN shop_encodings USING (shop_id) JOIN item_encodings USING (item_id)),
ranges AS (
    SELECT min(shop) AS shop_low, coalesce(nullif(max(shop) - min(shop), 0), 1) AS shop_span,
           min(item) AS item_low, coalesce(nullif(max(item) - min(item), 0), 1) AS item_span,
           min(item_cnt_day) AS units_low, coalesce(nullif(max(item_cnt_day) - min(item_cnt_day), 0), 1) AS units_span,
           avg(item_cnt_day) AS prior
    FROM encoded WHERE split = 'train'
),
inputs AS (
    SELECT *, {min_max_scale_sql("shop", "shop")} AS shop_feature, {min_max_scale_sql("item", "item")} AS item_feature,
           {min_max_scale_sql("item_cnt_day", "units")} AS label
    FROM encoded
)"""


def build_scoring_ctes(source: str) -> str:
    """Build the CTEs for ``scored``, which adds the saved network's predictions to ``source``.

    Must follow ``ENCODED_INPUTS_CTES`` in the WITH clause.
    """
    return f"""
shape AS (
    SELECT layer_no, out_unit, unnest(range(n_in + 1)) AS in_unit
    FROM (SELECT *, unnest(range(1, n_out + 1)) AS out_unit
          FROM (VALUES (1, 4, 32), (2, 32, 16), (3, 16, 1)) sizes(layer_no, n_in, n_out))
),
unit_weights AS (
    SELECT layer_no, out_unit, list(CASE WHEN isfinite(weight) THEN weight ELSE 0 END ORDER BY in_unit) AS weights
    FROM shape LEFT JOIN mlp_weights USING (layer_no, in_unit, out_unit) GROUP BY ALL
),
layers AS (SELECT layer_no, list(weights ORDER BY out_unit) AS units FROM unit_weights GROUP BY ALL),
first_layer AS (
    SELECT * EXCLUDE (units), [1.0::DOUBLE] || list_transform(units,
           lambda unit: tanh(list_dot_product(unit, signal))) AS first_values
    FROM (SELECT *, (SELECT units FROM layers WHERE layer_no = 1) AS units,
                 CASE WHEN shop_feature + item_feature IS NOT NULL
                      THEN [1, shop_feature, item_feature, month_x, month_y] END AS signal
          FROM {source})
),
second_layer AS (
    SELECT * EXCLUDE (units), CASE WHEN signal IS NOT NULL THEN [1.0::DOUBLE] || list_transform(units,
           lambda unit: tanh(list_dot_product(unit, first_values))) END AS second_values
    FROM (SELECT *, (SELECT units FROM layers WHERE layer_no = 2) AS units FROM first_layer)
),
outputs AS (
    SELECT *, list_dot_product((SELECT units[1] FROM layers WHERE layer_no = 3), second_values) AS scaled_prediction,
           (SELECT units_low FROM ranges) AS low, (SELECT units_span FROM ranges) AS span
    FROM second_layer
),
scored AS (
    SELECT *, round_even(low + (scaled_prediction + 1) * span / 2, 0)::BIGINT AS predicted_units FROM outputs
)"""


def _parse_number_sql(position: int, sql_type: str) -> str:
    text = f"fields[{position}]"
    if sql_type == "DOUBLE":
        value = f"CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    else:
        carry = f"CASE WHEN split_part({text}, '.', 2) < '5' THEN 0 WHEN {text} LIKE '-%' THEN -1 ELSE 1 END"
        value = f"TRY_CAST(TRY_CAST(split_part({text}, '.', 1) AS HUGEINT) + {carry} AS {sql_type})"
    return (
        rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN {value} END"
    )


_FIELD_AND_COMMA = '("(?:[^"]|"")*"|[^,"][^,]*|),'

# Expose each feed of the archived delivery as ``delivered_<table>``, excluding malformed lines and rows with null or
# duplicate keys (the first occurrence is kept).
DELIVERY_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD_AND_COMMA})+') THEN list_transform(
               regexp_extract_all(line_text || ',', '{_FIELD_AND_COMMA}', 1),
               lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
           END AS fields
    FROM csv_lines
),
data_lines AS (
    SELECT *, coalesce(len(fields) = CASE feed WHEN 'item_categories' THEN 2 WHEN 'shops' THEN 2
                                               WHEN 'catalog_items' THEN 3 WHEN 'sales_test' THEN 3
                                               WHEN 'sales_train' THEN 6 END, false) AS well_formed
    FROM split_lines WHERE line_no <> 1 AND line_text <> ''
),
keyed_lines AS (
    SELECT *, key_value IS NOT NULL AND row_number() OVER by_key = 1 AS keeps_key,
           first(file_name) OVER by_key AS first_file_name, first(line_no) OVER by_key AS first_line_no
    FROM (SELECT *, CASE feed WHEN 'sales_test' THEN {_parse_number_sql(1, "BIGINT")} ELSE {_parse_number_sql(2, "BIGINT")} END AS key_value
          FROM data_lines WHERE well_formed AND feed <> 'sales_train')
    WINDOW by_key AS (PARTITION BY feed, key_value ORDER BY file_name, line_no)
),
delivered_item_categories AS (
    SELECT key_value AS item_category_id FROM keyed_lines WHERE keeps_key AND feed = 'item_categories'
),
delivered_shops AS (
    SELECT key_value AS shop_id, left(fields[1], 255) AS shop_name FROM keyed_lines WHERE keeps_key AND feed = 'shops'
),
delivered_catalog_items AS (
    SELECT key_value AS item_id, left(fields[1], 255) AS item_name, {_parse_number_sql(3, "BIGINT")} AS item_category_id
    FROM keyed_lines WHERE keeps_key AND feed = 'catalog_items'
),
delivered_sales_test AS (
    SELECT key_value AS pair_id, {_parse_number_sql(2, "BIGINT")} AS shop_id, {_parse_number_sql(3, "BIGINT")} AS item_id
    FROM keyed_lines WHERE keeps_key AND feed = 'sales_test'
),
delivered_sales_train AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name, line_no) AS row_no, fields[1] AS date_text,
           {_parse_number_sql(2, "INT")} AS date_block_num, {_parse_number_sql(3, "BIGINT")} AS shop_id, {_parse_number_sql(4, "BIGINT")} AS item_id,
           {_parse_number_sql(5, "DOUBLE")} AS item_price, {_parse_number_sql(6, "INT")} AS item_cnt_day
    FROM data_lines WHERE well_formed AND feed = 'sales_train'
)"""
