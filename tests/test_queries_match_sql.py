"""Tests that each query with a fully specified result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel import queries
from cupel.queries import (
    analytics,
    analytics_sql,
    catalog,
    catalog_sql,
    events,
    events_sql,
    feeds,
    feeds_sql,
    incremental,
    incremental_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

CASES = {
    refresh.full_refresh: refresh_sql.GOLD_FROM_RAW_ORDERS,
    refresh.silver_refresh: refresh_sql.SILVER_FROM_RAW_ORDERS,
    refresh.compressed_folder_refresh: refresh_sql.GOLD_FROM_VISIBLE_RAW_FILES,
    streams.stream_mixed_layout_ingest: refresh_sql.GOLD_FROM_CSV_UPLOADS,
    maintenance.dormant_customer_erasure: maintenance_sql.ARCHIVE_WITHOUT_DORMANT_NAMES,
    refresh.json_refresh: refresh_sql.GOLD_FROM_JSON_UPLOADS,
    refresh.alias_feed_refresh: refresh_sql.STORED_SILVER_FROM_RESELLER,
    refresh.mixed_format_refresh: refresh_sql.SILVER_BY_FORMAT_AND_STATUS,
    refresh.validated_ingest: refresh_sql.GOLD_FROM_ACCEPTED_FILES,
    refresh.layer_reconciliation: refresh_sql.LAYER_TOTALS,
    feeds.scan_csv_files: feeds_sql.CSV_LINES,
    feeds.scan_json_files: feeds_sql.JSON_LINES,
    feeds.infer_csv_types: feeds_sql.CSV_COLUMN_TYPES,
    feeds.csv_header_drift: feeds_sql.HEADER_MISMATCHES,
    feeds.infer_json_schema: feeds_sql.JSON_FIELD_TYPES,
    feeds.feed_preflight: feeds_sql.FILE_LAYOUTS,
    feeds.clean_mixed_headers: feeds_sql.CLEANED_CSV_LINES,
    events.validate_file_events: events_sql.EVENT_VALIDATION_RESULTS,
    events.validate_all_records: events_sql.RECORD_VALIDATION_RESULTS,
    events.route_trigger_events: events_sql.TRIGGER_EVENTS,
    events.self_trigger_audit: events_sql.TRIGGERS_BY_CAUSE,
    events.event_listing_reconcile: events_sql.LISTING_DISCREPANCIES,
    events.select_input_files: events_sql.INPUT_FILES,
    events.folder_usage_rollup: events_sql.FOLDER_USAGE,
    events.compaction_plan: events_sql.COMPACTION_GROUPS,
    maintenance.gold_rebuild_clustered: maintenance_sql.GOLD_FROM_ARCHIVE,
    maintenance.completed_customer_summary: maintenance_sql.COMPLETED_SUMMARY,
    maintenance.silver_table_convert: maintenance_sql.STORED_ARCHIVE,
    maintenance.silver_reenrich: maintenance_sql.REPAIRED_ARCHIVE,
    incremental.gold_incremental_merge: incremental_sql.MERGED_GOLD,
    incremental.order_upsert_latest: incremental_sql.CURRENT_ORDERS,
    incremental.replaced_upload_sync: incremental_sql.LINES_OF_CURRENT_FILES,
    incremental.catalog_history: incremental_sql.CATALOG_VERSIONS,
    catalog.catalog_join_fill: catalog_sql.FILLED_CATALOG_DATA,
    catalog.catalog_duplicate_keys: catalog_sql.DUPLICATE_PRODUCTS,
    catalog.unmatched_products: catalog_sql.UNMATCHED_PRODUCTS,
    catalog.product_margin: catalog_sql.MARGINS,
    catalog.catalog_edition_diff: catalog_sql.EDITION_CHANGES,
    catalog.enrich_as_of_upload: catalog_sql.CATALOG_DATA_AS_OF_UPLOAD,
    quality.order_quarantine: quality_sql.QUARANTINED_ROWS,
    quality.quarantine_salvage: quality_sql.PRICE_REPAIRS,
    quality.raw_column_profile: quality_sql.COLUMN_PROFILE,
    quality.upload_quality_report: quality_sql.UPLOAD_QUALITY,
    quality.repeated_order_ids: quality_sql.DUPLICATE_IDS,
    quality.resent_uploads: quality_sql.DUPLICATE_FILES,
    quality.upload_overlap: quality_sql.OVERLAPPING_FILES,
    quality.gold_overstatement: quality_sql.OVERSTATED_CUSTOMERS,
    quality.status_transitions: quality_sql.STATUS_TRANSITIONS,
    quality.order_backlog: quality_sql.DAILY_BACKLOG,
    analytics.category_supplier_cube: analytics_sql.CATEGORY_SUPPLIER_TOTALS,
    analytics.customer_status_pivot: analytics_sql.SPENDING_BY_STATUS,
    analytics.customer_spend_ranking: analytics_sql.CUSTOMER_RANKS,
    analytics.top_products_per_category: analytics_sql.TOP_PRODUCTS,
    analytics.daily_revenue_trend: analytics_sql.REVENUE_TREND,
    analytics.customer_cohort_retention: analytics_sql.COHORTS,
    analytics.price_outliers: analytics_sql.PRICE_OUTLIERS,
    analytics.products_bought_together: analytics_sql.PRODUCT_PAIRS,
    streams.stream_event_refresh: streams_sql.GOLD_IF_TRIGGERED,
    streams.stream_file_ingest: refresh_sql.GOLD_FROM_RAW_ORDERS,
    streams.stream_verdict_counts: streams_sql.HOURLY_VALIDATION_COUNTS,
    streams.stream_trigger_bursts: streams_sql.ARRIVAL_SESSIONS,
    streams.stream_object_state: streams_sql.OBJECT_INVENTORY,
    streams.stream_announced_ingest: streams_sql.RELEASED_AND_PENDING_ROWS,
    streams.stream_order_dedup: streams_sql.DISTINCT_LINES,
    steps.sink_parquet: refresh_sql.GOLD_FROM_RAW_ORDERS,
    steps.sink_table_overwrite: refresh_sql.GOLD_FROM_RAW_ORDERS,
    maintenance.table_cluster: maintenance_sql.UNCHANGED_ARCHIVE,
    steps.resolve_customer: steps_sql.CUSTOMERS,
    steps.resolve_status: steps_sql.STATUSES,
    steps.resolve_id: steps_sql.IDS,
    steps.cast_quantity: steps_sql.QUANTITIES,
    steps.cast_amount: steps_sql.AMOUNTS,
    steps.trim_keys: steps_sql.TRIMMED_KEYS,
    steps.line_total: steps_sql.LINE_TOTALS,
    steps.clean_sales: steps_sql.CLEANED_LINES,
    steps.join_catalog_left: steps_sql.CATALOG_MATCHES,
    steps.fill_nulls: steps_sql.FILLED_RESELLER_ORDERS,
    steps.coalesce_category: steps_sql.CATEGORIES,
    steps.coalesce_supplier: steps_sql.SUPPLIERS,
    steps.audit_timestamp: steps_sql.PROCESSED_TIMESTAMPS,
    steps.project_silver: refresh_sql.SILVER_FROM_RESELLER,
    steps.silver_enriched: refresh_sql.SILVER_FROM_RAW_ORDERS,
    steps.customer_summary: refresh_sql.GOLD_FROM_RAW_ORDERS,
    steps.agg_order_count: steps_sql.ORDER_COUNTS,
    steps.agg_total_spent: steps_sql.SPENDING,
    steps.agg_avg_order_value: steps_sql.MEAN_ORDER_VALUES,
    steps.count_raw_rows: steps_sql.RAW_ROW_COUNT,
    steps.count_customers: steps_sql.CUSTOMER_COUNT,
    steps.event_extract_records: steps_sql.RECORD_OBJECTS,
    steps.event_extract_detail: steps_sql.DETAIL_OBJECTS,
    steps.event_decode_key: steps_sql.DECODED_KEYS,
    steps.event_extension_filter: steps_sql.ACCEPTED_KEYS,
    steps.event_verdict: steps_sql.RESPONSES,
    steps.event_errors: steps_sql.MALFORMED_EVENTS,
    steps.event_pattern_filter: steps_sql.CREATIONS_AND_DELETIONS,
}

# These results are not fully specified; other modules test them with invariants or brute force.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_hot_keys",
    "approx_order_value_quantiles",
    "customer_identity_groups",
    "learn_customer_segments",
    "learn_product_category",
    "learn_product_recommendations",
    "silver_cluster_by_customer",
    "silver_zorder_layout",
    "unmatched_product_suggestions",
}


def compare(query, lake):
    lake.assert_matches(lake.run(query), CASES[query])


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["lake_name"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, lake_name): pool.submit(
            compare, query, request.getfixturevalue(lake_name)
        )
        for query, lake_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("lake_name", ["typical", "odd", "empty"])
@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, lake_name):
    comparisons[query, lake_name].result()


def test_all_queries_are_covered():
    assert (
        set(queries.get_queries_by_name())
        == {query.__name__ for query in CASES} | QUERIES_WITHOUT_SQL
    )
