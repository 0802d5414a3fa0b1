"""Check that each query expressible in SQL matches its DuckDB reference query in columns, types and rows."""

import pytest

from tests.helpers import assert_matches_sql
from tillcast.queries import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    maintenance,
    maintenance_sql,
    net_sales,
    net_sales_sql,
    rollups,
    rollups_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)

SORTED_QUERIES = {
    net_sales.net_sales_by_shop_item: net_sales_sql.NET_BY_SHOP_ITEM,
    net_sales.net_sales_by_shop: net_sales_sql.NET_BY_SHOP,
    net_sales.net_sales_by_item: net_sales_sql.NET_BY_ITEM,
    net_sales.net_sales_by_month: net_sales_sql.NET_BY_MONTH,
    rollups.monthly_total: rollups_sql.MONTHLY_TOTAL,
    rollups.monthly_by_item: rollups_sql.MONTHLY_BY_ITEM,
    rollups.monthly_by_category: rollups_sql.MONTHLY_BY_CATEGORY,
    rollups.monthly_by_shop_category: rollups_sql.MONTHLY_BY_SHOP_CATEGORY,
    rollups.monthly_by_shop: rollups_sql.MONTHLY_BY_SHOP,
}

QUERIES = {
    **SORTED_QUERIES,
    maintenance.purge_null_sales: maintenance_sql.PURGED_PER_MONTH,
    maintenance.cascade_delete: maintenance_sql.CASCADE_DELETED_ROWS,
    maintenance.upsert_item_catalog: maintenance_sql.MERGED_CATALOG,
    maintenance.append_delivery_to_database: maintenance_sql.LINES_APPENDED_PER_FEED,
    maintenance.merge_delivery_into_report: maintenance_sql.REPORT_WITH_DELIVERY,
    maintenance.restate_category_rollup: maintenance_sql.RESTATED_CATEGORIES,
    maintenance.backfill_monthly_base: maintenance_sql.BASE_TOTALS_PER_MONTH,
    net_sales.publish_net_sales_reports: net_sales_sql.ALL_NET_REPORTS,
    cleaning.clean_daily_sales: cleaning_sql.CLEAN_SALES,
    cleaning.export_sales_csv: cleaning_sql.NAMED_CLEAN_SALES,
    cleaning.categorized_catalog: cleaning_sql.CATEGORIZED_ITEMS,
    cleaning.shop_locations: cleaning_sql.LOCATED_SHOPS,
    rollups.monthly_shop_item_base: rollups_sql.MONTHLY_BASE,
    rollups.monthly_by_city: rollups_sql.MONTHLY_BY_CITY,
    rollups.shop_month_calendar: rollups_sql.SHOP_CALENDAR,
    rollups.top_items_by_category_month: rollups_sql.TOP_ITEMS,
    statistics.adf_total_series: statistics_sql.ADF_OF_TOTALS,
    statistics.adf_by_shop_item_months: statistics_sql.ADF_OF_SHOP_ITEM_MONTHS,
    statistics.adf_by_shop_monthly: statistics_sql.ADF_OF_SHOP_MONTHS,
    statistics.adf_by_item_monthly: statistics_sql.ADF_OF_ITEM_MONTHS,
    statistics.differencing_order_by_shop_category: statistics_sql.DIFFERENCING_ORDERS,
    statistics.seasonal_fit_by_shop_category: statistics_sql.YEARLY_WAVES,
    statistics.unit_box_stats: statistics_sql.UNIT_BOX_STATS,
    statistics.item_price_outliers: statistics_sql.PRICE_OUTLIERS,
    audits.source_table_profile: audits_sql.TABLE_PROFILES,
    audits.foreign_key_orphans: audits_sql.ORPHANS,
    audits.net_to_clean_bridge: audits_sql.CLEANING_RECONCILIATION,
    audits.sale_date_audit: audits_sql.DATE_AUDIT,
    audits.repeated_sales_report: audits_sql.DUPLICATE_POSTINGS,
    audits.shop_history_coverage: audits_sql.SHOP_COVERAGE,
    audits.forecast_pair_coverage: audits_sql.PAIR_COVERAGE,
    features.random_holdout_split: features_sql.RANDOM_SPLIT_ASSIGNMENTS,
    features.time_holdout_split: features_sql.TIME_SPLIT_PER_MONTH,
    features.first_seen_id_codes: features_sql.FIRST_SEEN_CODES,
    features.target_encodings: features_sql.TARGET_ENCODINGS,
    features.backtest_target_encodings: features_sql.ENCODING_ERRORS_PER_MONTH,
    features.encoded_model_inputs: features_sql.ENCODED_MODEL_INPUTS,
    features.embedding_model_inputs: features_sql.EMBEDDING_MODEL_INPUTS,
    features.build_monthly_training_table: features_sql.PAIR_MONTHS_WITH_LAGS,
    streams.stream_sales_csv_ingest: streams_sql.LOAD_REPORT_PER_FILE,
    streams.stream_clean_sales: cleaning_sql.CLEAN_SALES,
    streams.stream_net_sales_by_shop: streams_sql.NET_BY_SHOP_WITH_COUNTS,
    streams.stream_item_encodings: streams_sql.ITEM_ENCODINGS,
    streams.stream_model_error: streams_sql.MODEL_ERROR_PER_MONTH,
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_snapshot, query):
    assert_matches_sql(
        query(spark, small_snapshot),
        QUERIES[query],
        small_snapshot,
        query in SORTED_QUERIES,
    )


@parametrize_queries
@pytest.mark.usefixtures("no_broadcasts")
def test_matches_sql_on_edge_cases_without_broadcasts(spark, odd_snapshot, query):
    assert_matches_sql(
        query(spark, odd_snapshot),
        QUERIES[query],
        odd_snapshot,
        query in SORTED_QUERIES,
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_snapshot, query):
    assert_matches_sql(query(spark, empty_snapshot), QUERIES[query], empty_snapshot)
