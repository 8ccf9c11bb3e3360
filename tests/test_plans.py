"""Tests of the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from cupel.queries import analytics, catalog, events, feeds, maintenance, steps
from tests.support import get_executed_plan, create_session_with_config


@pytest.fixture
def plan_of(typical):
    spark = create_session_with_config(
        typical.spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    return lambda query: get_executed_plan(query(spark, typical.path))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]


def test_silver_needs_no_shuffle(plan_of):
    plan = plan_of(steps.silver_enriched)
    assert count_shuffles(plan) == 0
    assert "BroadcastHashJoin" in plan
    assert {"product", "category", "supplier"} in get_scanned_columns(plan)


def test_gold_uses_partial_aggregation_before_single_shuffle(plan_of):
    plan = plan_of(steps.customer_summary)
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan and "Sort" not in plan
    order_columns, catalog_columns = get_scanned_columns(plan)
    assert order_columns == {"id", "customer_name", "product", "amount", "quantity"}
    assert catalog_columns == {"product"}


def test_completed_summary_prunes_partitions_and_columns(plan_of):
    plan = plan_of(maintenance.completed_customer_summary)
    assert re.search(r"PartitionFilters: \[[^\]]*status#\d+ = COMPLETED", plan)
    assert get_scanned_columns(plan) == [{"id", "customer_name", "total_price"}]


def test_top_products_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(analytics.top_products_per_category)
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.event_verdict,
        events.route_trigger_events,
        feeds.scan_csv_files,
        feeds.scan_json_files,
    ],
)
def test_parsing_runs_once_in_the_jvm(plan_of, query):
    plan = plan_of(query)
    assert "Python" not in plan and "Join" not in plan
    # Ignore the fallback parse: coalesce evaluates it only when the first parse fails.
    plan_without_fallback = re.sub(
        r"(coalesce\(.*?parseJson).*?parseJson.*", r"\1", plan
    )
    assert len(re.findall("parseJson|from_json", plan_without_fallback)) <= 1


def test_as_of_enrichment_has_only_equi_joins(plan_of):
    plan = plan_of(catalog.enrich_as_of_upload)
    assert re.findall(r"\w+Join|CartesianProduct", plan) == ["BroadcastHashJoin"] * 3
    assert count_shuffles(plan) == 0
