"""Tests for large-data and skew code paths, triggered on small data by lowering thresholds."""

import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, expr, rand, spark_partition_id, when

from cupel.operators import analytics, baskets, prices, skew, statuses
from cupel.operators.components import connected_components
from cupel.operators.edit_distance import find_fuzzy_matches
from cupel.operators.enrich import join_catalog
from cupel.queries import analytics_sql, catalog, quality, quality_sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    measured,
    create_session_with_config,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PARAMETRIZE_JOINS = pytest.mark.parametrize(
    "join", [skew.join_lookup, skew.join_large_lookup]
)


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame where every third row has key 0 and all other keys are unique."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, num_rows, numPartitions=32).select(key.alias("key"))


@PARAMETRIZE_JOINS
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_non_broadcast_lookup_join_matches_plain_join(spark, join, how):
    session = create_session_with_config(spark, NO_BROADCAST_CONFIG)
    df = create_df(
        session, "key int", [(key,) for key in [1] * 20 + [None, 2, 3]]
    ).repartition(5)
    lookup = create_df(
        session, "key int, label string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    joined = join(df, lookup, ["key"], how)
    assert "Broadcast" not in get_executed_plan(joined)
    assert_same_rows(joined, df.join(lookup, "key", how))


@PARAMETRIZE_JOINS
def test_hot_key_is_distributed_across_partitions(spark, join):
    no_aqe_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    session = create_session_with_config(spark, NO_BROADCAST_CONFIG | no_aqe_config)
    joined = join(
        create_skewed_df(session, 9000),
        session.range(9000).toDF("key"),
        ["key"],
        "inner",
    )
    partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1500


def test_aqe_splits_partitions_still_skewed_after_salting(spark):
    small_partition_config = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    session = create_session_with_config(
        spark, NO_BROADCAST_CONFIG | small_partition_config
    )
    df = create_skewed_df(session, 60_000).withColumn("payload", rand(0))
    lookup = session.range(100).groupBy((col("id") % 50).alias("key")).count()
    uniform_sample = session.range(5000).toDF("key")
    joined = skew.join_lookup(df, lookup, ["key"], sample_from=uniform_sample)
    assert "skew=true" in get_executed_plan(joined)


def test_salts_only_hot_and_null_products_and_counts_orders_once(spark):
    no_aqe_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "200",
    }
    session = create_session_with_config(spark, NO_BROADCAST_CONFIG | no_aqe_config)
    product = expr(
        "CASE id % 5 WHEN 0 THEN '0' WHEN 1 THEN NULL ELSE string(id % 20000) END"
    )
    orders = session.range(0, 4_000_000, numPartitions=40).select(
        product.alias("product")
    )
    product_catalog = session.range(20_000).selectExpr(
        "id AS product", "'' AS category", "'' AS supplier"
    )
    observation = Observation()
    with measured(session) as sampling_metrics:
        joined = join_catalog(orders, product_catalog, observation)
    with measured(session) as join_metrics:
        partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert sampling_metrics.rows_read < 200_000 and observation.get["rows"] == 4_000_000
    assert max(row["count"] for row in partition_sizes) < 800_000 / 6
    assert join_metrics.rows_shuffled < 4_000_000 + 20_000 * 1.2


def test_slice_count_does_not_affect_ranks_medians_or_transitions(odd):
    spark = create_session_with_config(
        odd.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    silver = spark.read.parquet(f"{odd.path}/silver_archive.parquet")
    orders = spark.read.parquet(f"{odd.path}/raw_orders.parquet")
    odd.assert_matches(
        analytics.rank_customers(silver, slices=7), analytics_sql.CUSTOMER_RANKS
    )
    odd.assert_matches(
        prices.find_price_outliers(silver, slices=31), analytics_sql.PRICE_OUTLIERS
    )
    for num_slices in (7, 90):
        odd.assert_matches(
            statuses.summarize_status_transitions(orders, num_slices),
            quality_sql.STATUS_TRANSITIONS,
        )


@pytest.mark.parametrize("piece_size", [3, 9])
def test_chunking_large_baskets_preserves_pairs(odd, piece_size):
    pairs = baskets.find_frequent_pairs(
        odd.table("silver_archive"), piece_size=piece_size
    )
    odd.assert_matches(pairs, analytics_sql.PRODUCT_PAIRS)


def test_single_large_basket_among_small_ones_is_paired_in_chunks(spark):
    rng = random.Random(4)
    customer_baskets = [rng.sample("abcdefghij", 3) for _ in range(40)] + ["abcdefghij"]
    rows = [
        (f"Buyer {i}", item)
        for i, basket in enumerate(customer_baskets)
        for item in basket
    ]
    pair_counts = Counter(
        pair
        for basket in customer_baskets
        for pair in itertools.combinations(sorted(basket), 2)
    )
    silver = create_df(spark, "customer_name string, product string", rows)
    assert_same_rows(
        baskets.find_frequent_pairs(silver, piece_size=3).select(
            "product_a", "product_b", "customers"
        ),
        [
            (*pair, customer_count)
            for pair, customer_count in pair_counts.items()
            if customer_count >= 3
        ],
    )


def test_pairs_per_task_are_bounded(spark):
    session = create_session_with_config(spark, {"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(5)
    customer_baskets = [rng.sample(range(4000), 200) for _ in range(400)]
    rows = [
        (f"Buyer {i}", str(item))
        for i, basket in enumerate(customer_baskets)
        for item in basket
    ]
    silver = create_df(session, "customer_name string, product string", rows)
    with measured(session) as metrics:
        baskets.find_frequent_pairs(silver)
    assert 0 < metrics.most_rows_of_a_task < 2_000_000
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


@pytest.mark.parametrize(("piece_size", "min_customers"), [(256, 3), (16, 1), (16, 4)])
def test_task_count_scales_with_pairs_without_changing_results(
    spark, piece_size, min_customers
):
    rng = random.Random(6)
    customer_baskets = [
        sorted(map(str, rng.sample(range(500), rng.randrange(40)))) for _ in range(300)
    ]
    rows = [
        (f"Buyer {i}", item)
        for i, basket in enumerate(customer_baskets)
        for item in basket
    ]
    pair_counts = Counter(
        pair
        for basket in customer_baskets
        for pair in itertools.combinations(basket, 2)
    )
    silver = create_df(spark, "customer_name string, product string", rows)
    with measured(spark) as metrics:
        frequent_pairs = baskets.find_frequent_pairs(
            silver, min_customers, piece_size=piece_size, task_pairs=2000
        )
    # The input is a single split, so one task replicates each purchase to every chunk of its basket.
    replicated_row_count = sum(
        len(basket) * math.ceil(len(basket) / piece_size) for basket in customer_baskets
    )
    assert metrics.most_rows_of_a_task <= replicated_row_count < len(pair_counts) / 4
    assert_same_rows(
        frequent_pairs.select("product_a", "product_b", "customers"),
        [
            (*pair, customer_count)
            for pair, customer_count in pair_counts.items()
            if customer_count >= min_customers
        ],
    )


def brute_force_connected_components(edges):
    """Compute connected components by merging the components of each edge's endpoints."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_on_chain_star_and_random_graph(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(120)] + [
        (200, leaf) for leaf in range(201, 300)
    ]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(110)]
    nodes_by_component = defaultdict(set)
    graph = create_df(spark, "a int, b int", edges)
    for node, component in connected_components(graph).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force_connected_components(edges)


def test_identity_groups_equal_brute_force(lake):
    orders = lake.rows(
        "SELECT id, trim(customer_name, ' ') AS n FROM raw_orders WHERE n <> ''"
    )
    name_counts = Counter(name for _, name in orders)
    first_name_by_key, edges = {}, []
    for order_id, name in orders:
        normalized_name = (
            unicodedata.normalize("NFC", name)
            .lower()
            .translate(dict.fromkeys(b" \t\xa0"))
        )
        for match_key in [
            ("spelling", normalized_name),
            *([("id", order_id)] if order_id else []),
        ]:
            edges.append((name, first_name_by_key.setdefault(match_key, name)))
    expected = [
        (
            name,
            min(group, key=lambda member: (-name_counts[member], member)),
            len(group),
            name_counts[name],
        )
        for group in brute_force_connected_components(edges)
        for name in group
    ]
    assert_same_rows(lake.run(quality.customer_identity_groups), expected)


def brute_force_edit_distance(left: str, right: str, max_distance: int) -> int:
    """Compute the edit distance recursively, returning ``max_distance + 1`` if it is greater."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    prefix_length = sum(
        1
        for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], zip(left, right))
    )
    left, right = left[prefix_length:], right[prefix_length:]
    if not left or not right:
        return len(left + right)
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(
        brute_force_edit_distance(*suffixes, max_distance - 1)
        for suffixes in suffix_pairs
    )


@pytest.mark.parametrize(("limit", "budget"), [(0, 32), (1, 1), (2, 4), (2, 10_000)])
def test_fuzzy_matches_equal_brute_force(spark, limit, budget):
    rng = random.Random(3)
    suffixes = ("".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(160))
    texts = sorted({rng.choice(["", "one brand "]) + suffix for suffix in suffixes})
    queries, candidates = texts[::2], texts[::3]
    matches = find_fuzzy_matches(
        create_df(spark, "text string", zip(queries)),
        create_df(spark, "text string, label string", zip(candidates, candidates)),
        limit,
        budget,
    )
    distances = (
        (query, candidate, brute_force_edit_distance(query, candidate, limit))
        for query in queries
        for candidate in candidates
    )
    assert_same_rows(
        matches.distinct(), [pair for pair in distances if pair[2] <= limit]
    )


def test_product_suggestions_equal_brute_force(lake):
    products_query = "SELECT trim(product, ' ') FROM {} WHERE product <> ''"
    ordered_products, catalog_products = (
        {name for (name,) in lake.rows(products_query.format(table))}
        for table in ("raw_orders", "product_catalog")
    )
    expected = []
    for product in ordered_products - catalog_products:
        scored_candidates = (
            (
                brute_force_edit_distance(product.lower(), candidate.lower(), 2),
                candidate,
            )
            for candidate in catalog_products
        )
        distance, suggestion = min(scored_candidates, default=(3, None))
        expected.append(
            (product, suggestion, distance) if distance <= 2 else (product, None, None)
        )
    assert_same_rows(lake.run(catalog.unmatched_product_suggestions), expected)
