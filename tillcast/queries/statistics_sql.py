"""The exact statistics in DuckDB SQL. The regressions are solved by Gram-Schmidt, one column per recursive step.

The recursion keeps about ``lag ** 2 / 2`` rows per observation, so run it only on small samples.
"""

from tillcast.queries.common_sql import CLEAN_CTES, REPORTING_SHOPS

# Computes ADF results (``tests``) from ``points(series, position, y)``. Regression columns are indexed: 0 is the
# intercept, 1 to p the lagged differences, p + 1 the lagged level and p + 2 the response (the current difference).
_ADF_TESTS = """
numbered AS (
    SELECT series, row_number() OVER in_order AS i, lag(y) OVER in_order AS level, y - lag(y) OVER in_order AS step
    FROM points WINDOW in_order AS (PARTITION BY series ORDER BY position)
),
sizes AS (
    SELECT series, count(*) AS n, least(ceil(12 * sqrt(sqrt(n / 100))), n // 2 - 2)::INT AS p, n - 1 - p AS m,
           max(abs(y)) AS magnitude
    FROM points GROUP BY series
),
residuals AS (
    SELECT cell.series, 0 AS done, cell.i, j,
           CASE j WHEN 0 THEN 1 WHEN p + 1 THEN cell.level WHEN p + 2 THEN cell.step ELSE earlier.step END::DOUBLE AS v
    FROM (SELECT *, unnest(range(p + 3)) AS j FROM numbered JOIN sizes USING (series) WHERE n >= 4 AND i > p + 1) cell
    LEFT JOIN numbered earlier ON earlier.series = cell.series AND earlier.i = cell.i - j
    UNION ALL
    SELECT rest.series, rest.done + 1, rest.i, rest.j,
           rest.v - axis.v * coalesce(sum(rest.v * axis.v) OVER col / nullif(sum(axis.v * axis.v) OVER col, 0), 0)
    FROM (FROM residuals WHERE j > done) rest JOIN (FROM residuals WHERE j = done) axis USING (series, i)
    WINDOW col AS (PARTITION BY rest.series, rest.j)
),
lengths AS (
    SELECT series, min(length) AS shortest, arg_max(length, j) AS unexplained
    FROM (SELECT series, j, sqrt(sum(v * v)) AS length FROM residuals WHERE j = done GROUP BY ALL) GROUP BY series
),
effects AS (
    SELECT series, sum(axis.v * rest.v) / sqrt(sum(axis.v * axis.v)) AS explained
    FROM residuals axis JOIN residuals rest USING (series, done, i) JOIN sizes USING (series)
    WHERE done = p + 1 AND axis.j = p + 1 AND rest.j = p + 2 GROUP BY series
),
solved AS (
    SELECT series, p, m, explained / unexplained * sqrt(m - p - 2) AS t,
           CASE WHEN t < -18.83 OR t > 2.74 THEN NULL
                WHEN t <= -1.61 THEN 2.1659 + 1.4412 * t + 0.038269 * t ** 2
                ELSE 1.7339 + 0.93202 * t - 0.12745 * t ** 2 - 0.010368 * t ** 3 END AS z
    FROM sizes JOIN lengths USING (series) JOIN effects USING (series)
    WHERE shortest > 1e-11 * sqrt(m) * magnitude
),
tests AS (
    SELECT series, n AS n_points,
           CASE WHEN n < 4 THEN 'too_short' WHEN t IS NULL THEN 'degenerate' ELSE 'ok' END AS status,
           solved.p AS used_lag, solved.m AS nobs, round(t, 6) + 0.0 AS adf_stat,
           round(CASE WHEN t < -18.83 THEN 0 WHEN t > 2.74 THEN 1
                      ELSE 0.5 + sign(z) / 2 * list_sum(list_transform(range(300),
                           lambda k: exp((k + 0.5) * ln(z * z / 2) - z * z / 2 - lgamma(k + 1.5)))) END, 6) + 0.0
               AS p_value,
           -3.43035 - 6.5393 / nobs - 16.786 / nobs ** 2 - 79.433 / nobs ** 3 AS crit_1,
           -2.86154 - 2.8903 / nobs - 4.234 / nobs ** 2 - 40.040 / nobs ** 3 AS crit_5,
           -2.56677 - 1.5384 / nobs - 2.809 / nobs ** 2 AS crit_10
    FROM sizes LEFT JOIN solved USING (series)
)"""

_ADF_RESULTS_PER_SHOP = f"""
SELECT shop_id, coalesce(n_points, 0) AS n_points, coalesce(status, 'too_short') AS status,
       tests.* EXCLUDE (series, n_points, status)
FROM {REPORTING_SHOPS} LEFT JOIN tests ON series = shop_id
"""

ADF_OF_TOTALS = f"""
WITH RECURSIVE {CLEAN_CTES},
points AS (
    SELECT 'sales' AS series, date_block_num AS position, sum(sales) AS y FROM reported GROUP BY date_block_num
    UNION ALL SELECT 'units', date_block_num, sum(item_cnt_day) FROM reported GROUP BY date_block_num
), {_ADF_TESTS}
SELECT measure, coalesce(n_points, 0) AS n_points, coalesce(status, 'too_short') AS status,
       tests.* EXCLUDE (series, n_points, status)
FROM (VALUES ('sales'), ('units')) measures(measure) LEFT JOIN tests ON series = measure
"""

ADF_OF_SHOP_ITEM_MONTHS = f"""
WITH RECURSIVE {CLEAN_CTES},
points AS (
    SELECT shop_id AS series, [date_block_num, item_id] AS position, sum(sales) AS y FROM reported GROUP BY ALL
), {_ADF_TESTS}
{_ADF_RESULTS_PER_SHOP}
"""

ADF_OF_SHOP_MONTHS = f"""
WITH RECURSIVE {CLEAN_CTES},
points AS (SELECT shop_id AS series, date_block_num AS position, sum(sales) AS y FROM reported GROUP BY ALL),
{_ADF_TESTS}
{_ADF_RESULTS_PER_SHOP}
"""

ADF_OF_ITEM_MONTHS = f"""
WITH RECURSIVE {CLEAN_CTES},
points AS (SELECT item_id AS series, date_block_num AS position, sum(item_cnt_day) AS y FROM reported GROUP BY ALL),
{_ADF_TESTS}
SELECT series AS item_id, * EXCLUDE (series) FROM tests
"""

DIFFERENCING_ORDERS = f"""
WITH RECURSIVE {CLEAN_CTES},
levels AS (SELECT shop_id, new_category, date_block_num AS position, sum(sales) AS y FROM reported GROUP BY ALL),
versions AS (
    SELECT *, [y, y - lag(y) OVER by_month, y - 2 * lag(y) OVER by_month + lag(y, 2) OVER by_month] AS ys
    FROM levels WINDOW by_month AS (PARTITION BY shop_id, new_category ORDER BY position)
),
points AS (
    SELECT struct_pack(shop_id, new_category, n_differences) AS series, position, y
    FROM (SELECT * EXCLUDE (y), unnest([0, 1, 2]) AS n_differences, unnest(ys) AS y FROM versions)
    WHERE y IS NOT NULL
), {_ADF_TESTS}
SELECT series.shop_id, series.new_category, n_points + series.n_differences AS n_points,
       CASE WHEN status <> 'ok' THEN status WHEN p_value < 0.05 THEN 'stationary' ELSE 'not_stationary' END AS outcome,
       series.n_differences, adf_stat, p_value
FROM tests WHERE outcome <> 'not_stationary' OR series.n_differences = 2
QUALIFY row_number() OVER (PARTITION BY series.shop_id, series.new_category ORDER BY series.n_differences) = 1
"""

YEARLY_WAVES = f"""
WITH {CLEAN_CTES},
points AS (
    SELECT shop_id, new_category, month_end, month(month_end) AS m, sum(sales) AS v FROM reported GROUP BY ALL
),
parts AS (
    SELECT *, x - regr_slope(x, y) OVER series * y AS own_x, y - regr_slope(y, x) OVER series * x AS own_y
    FROM (SELECT *, sin(2 * pi() * m / 12) AS x, cos(2 * pi() * m / 12) AS y FROM points)
    WINDOW series AS (PARTITION BY shop_id, new_category)
),
fits AS (
    SELECT shop_id, new_category, count(*) AS n_months,
           CASE WHEN count(DISTINCT m) >= 3 THEN regr_sxy(v, own_x) / covar_pop(own_x, own_x) / count(*) END AS a,
           CASE WHEN count(DISTINCT m) >= 3 THEN regr_sxy(v, own_y) / covar_pop(own_y, own_y) / count(*) END AS b,
           avg(v) - a * avg(x) - b * avg(y) AS c
    FROM parts GROUP BY shop_id, new_category
)
SELECT shop_id, new_category, n_months, round(c, 4) + 0.0 AS intercept, round(a, 4) + 0.0 AS coef_x,
       round(b, 4) + 0.0 AS coef_y, round(sqrt(a * a + b * b), 4) AS amplitude
FROM fits
"""

UNIT_BOX_STATS = """
WITH staged AS (
    SELECT 'before_cut' AS stage, item_cnt_day AS v FROM sales_train WHERE item_cnt_day >= 0
    UNION ALL SELECT 'after_cut', item_cnt_day FROM sales_train WHERE item_cnt_day BETWEEN 0 AND 699
),
quartiles AS (
    SELECT stage, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM staged GROUP BY stage
),
fenced AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM staged JOIN quartiles USING (stage)
)
SELECT stage, count(v) AS n_rows, q1, q2, q3, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (VALUES ('before_cut'), ('after_cut')) stages(stage) LEFT JOIN fenced USING (stage) GROUP BY ALL
"""

PRICE_OUTLIERS = """
WITH priced AS (FROM sales_train WHERE item_id IS NOT NULL AND isfinite(item_price)),
quartiles AS (
    SELECT item_id, quantile_cont(item_price, 0.25) AS q1, quantile_cont(item_price, 0.75) AS q3
    FROM priced GROUP BY item_id
)
SELECT row_no, item_id, item_price, q1, q3,
       CASE WHEN item_price < q1 - 1.5 * (q3 - q1) - 0.001 THEN 'low'
            WHEN item_price > q3 + 1.5 * (q3 - q1) + 0.001 THEN 'high' END AS side
FROM priced JOIN quartiles USING (item_id) WHERE side IS NOT NULL
"""
