"""Tests of newly trained and reloaded models against simple baselines on held-out data."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cupel.learning import categories, recommendations, segments
from cupel.operators.baskets import distinct_purchases
from cupel.operators.clean import normalize_text_fields
from cupel.queries import learning
from cupel.queries import shared_sql as sql
from cupel.queries.maintenance_sql import GOLD_FROM_ARCHIVE
from tests.support import assert_same_rows, create_df

PURCHASES_SQL = """SELECT DISTINCT customer_name, product FROM silver_archive
    WHERE customer_name NOT IN ('', 'Counter Guest') AND product <> ''"""


def train_naive_bayes(examples: dict[str, str]):
    """Train a pure-Python reference model and return its product-to-label-probabilities function."""
    word_counts = defaultdict(Counter)
    for product, label in examples.items():
        word_counts[label].update(filter(None, product.lower().split(" ")))
    vocabulary = set().union(*word_counts.values())
    priors = Counter(examples.values())

    def predict_proba(product: str) -> dict[str, float]:
        tokens = [word for word in product.lower().split(" ") if word in vocabulary]
        scores = {
            label: priors[label]
            * math.prod(
                (counts[word] + 1) / (counts.total() + len(vocabulary))
                for word in tokens
            )
            for label, counts in word_counts.items()
        }
        return {label: score / sum(scores.values()) for label, score in scores.items()}

    return predict_proba


def build_baseline(lake):
    """Return catalog labels, held-out products and a naive Bayes model trained on the rest."""
    labels = dict(
        lake.rows(f"""WITH {sql.CATALOG} SELECT product, min(category) FROM catalog
            WHERE product <> '' GROUP BY product HAVING count(DISTINCT category) = 1""")
    )
    held_out = {
        name for name in labels if hashlib.md5(name.encode()).hexdigest()[0] in "012"
    }
    return (
        labels,
        held_out,
        train_naive_bayes({name: labels[name] for name in set(labels) - held_out}),
    )


def test_category_predictions_match_reference_naive_bayes(lake):
    labels, held_out, model = build_baseline(lake)
    products = lake.rows(
        "SELECT DISTINCT trim(product, ' ') AS p FROM raw_orders WHERE p <> ''"
    )
    predictions = lake.run(learning.learn_product_category).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        [(name, "holdout", labels[name]) for name in held_out]
        + [(name, "unlabelled", None) for (name,) in products if name not in labels],
    )
    for row in predictions:
        probabilities = model(row.product)
        assert row.confidence == pytest.approx(max(probabilities.values()))
        assert row.confidence == pytest.approx(probabilities[row.predicted_category])


def test_category_model_is_accurate_and_reproducible_after_reload(typical, tmp_path):
    orders = normalize_text_fields(typical.table("raw_orders"))
    catalog = typical.table("product_catalog")
    predictions, accuracy = categories.train_and_predict_categories(
        orders, catalog, str(tmp_path)
    )
    labels, held_out, model = build_baseline(typical)
    probs = {name: model(name) for name in held_out}
    correct = sum(
        max(sorted(probs[name]), key=probs[name].get) == labels[name]
        for name in held_out
    )
    majority_class_count = max(Counter(labels[name] for name in held_out).values())
    assert accuracy == pytest.approx(correct / len(held_out))
    assert correct > 2 * majority_class_count

    rescored = categories.predict(
        predictions.select("product", "role", "label"), str(tmp_path)
    )
    assert_same_rows(rescored, predictions)


def test_model_without_training_data_predicts_null(spark, tmp_path):
    categories.train(
        create_df(spark, "product string, label string", []), str(tmp_path)
    )
    scored = categories.predict(
        create_df(spark, "product string", [("Pen",)]), str(tmp_path)
    )
    assert_same_rows(scored, [("Pen", None, None)])


def test_segments_cover_non_null_customers_with_positive_spend(lake):
    labelled = lake.run(learning.learn_customer_segments)
    lake.assert_matches(
        labelled.filter("segment BETWEEN 0 AND 4").drop("segment"),
        f"""SELECT customer_name, total_orders, avg_order_value FROM ({GOLD_FROM_ARCHIVE})
        WHERE customer_name IS NOT NULL AND avg_order_value > 0""",
    )


def test_segments_converge_with_inertia_no_worse_than_quantile_bins(typical, tmp_path):
    labelled = segments.train_and_assign_segments(
        typical.table("silver_archive"), str(tmp_path)
    )
    rows = sorted(
        labelled.collect(), key=lambda row: (row.total_orders, row.customer_name)
    )
    points = np.log1p([(row.total_orders, row.avg_order_value) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    idx = np.arange(len(rows))
    learned = np.array([row.segment for row in rows])
    bins = idx * 5 // len(rows)
    assert set(learned) == set(range(5))
    assert (squared_distances(learned).argmin(axis=1) == learned).mean() >= 0.95
    assert (
        squared_distances(learned)[idx, learned].sum()
        <= squared_distances(bins)[idx, bins].sum()
    )

    saved_model = segments.SegmentModel.load(typical.spark, str(tmp_path))
    assert_same_rows(labelled.withColumn("segment", saved_model.segment()), rows)


@pytest.mark.parametrize("totals", [[5.0], [5.0, 5.0], [5.0, 5.0, 70.0]])
def test_identical_customers_share_a_segment_on_small_inputs(spark, tmp_path, totals):
    rows = [("1", f"Buyer {number}", total) for number, total in enumerate(totals)]
    silver = create_df(
        spark, "id string, customer_name string, total_price double", rows
    )
    labelled = segments.train_and_assign_segments(silver, str(tmp_path)).collect()
    assert len({row.segment for row in labelled}) == len(set(totals))


def get_customer_baskets(lake) -> dict[str, set[str]]:
    baskets = defaultdict(set)
    for customer, product in lake.rows(PURCHASES_SQL):
        baskets[customer].add(product)
    return baskets


def get_later_purchases(lake) -> set[tuple]:
    return set(
        lake.rows(f"WITH {sql.TRIMMED} SELECT customer_name, product FROM trimmed")
    )


def test_recommends_top_five_unpurchased_products_per_customer(lake):
    baskets = get_customer_baskets(lake)
    later_purchases = get_later_purchases(lake)
    products = set().union(*baskets.values())
    recs_by_customer = defaultdict(list)
    for row in sorted(lake.run(learning.learn_product_recommendations).collect()):
        recs_by_customer[row.customer_name].append(row)
        assert row.hit == ((row.customer_name, row.product) in later_purchases)

    assert set(recs_by_customer) <= set(baskets)
    for customer, basket in baskets.items():
        rows, candidates = recs_by_customer[customer], products - basket
        assert [row.position for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.product for row in rows} & candidates) == len(rows)
        scores = [row.score for row in rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_best_seller_baseline_on_later_orders(typical, tmp_path):
    baskets = get_customer_baskets(typical)
    later_purchases = get_later_purchases(typical)
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        (customer, product) in later_purchases
        for customer, basket in baskets.items()
        for product in [product for product in best_sellers if product not in basket][
            :5
        ]
    )

    silver = typical.table("silver_archive")
    model_path = str(tmp_path / "model")
    orders = normalize_text_fields(typical.table("raw_orders"))
    recs, report = recommendations.train_and_recommend(silver, orders, model_path)
    assert report.best_seller_hits == baseline_hits
    assert report.hits == recs.filter("hit").count() > baseline_hits

    purchases = distinct_purchases(silver)
    saved_model = recommendations.load_model(typical.spark, model_path)
    assert_same_rows(
        recommendations.recommend(purchases, saved_model), recs.drop("hit")
    )


def brute_force_recommendations(
    baskets: dict[str, set[str]], category_map: dict[str, str]
) -> list[tuple]:
    """Return each customer's top five recommendations by scoring every unpurchased product."""

    def get_preference(basket):
        counts = Counter(map(category_map.get, basket))
        ranked = sorted(((count, name) for name, count in counts.items()), reverse=True)
        (top_count, top_category), (second_count, _), *_ = [
            *ranked,
            (0, None),
            (0, None),
        ]
        return top_category, min(
            top_count - second_count, recommendations.MIN_PREFERENCE_LEAD
        )

    pairs = [
        (get_preference(basket - {name}), name)
        for basket in baskets.values()
        for name in basket
    ]
    pair_counts = {key: count for key, count in Counter(pairs).items() if count > 1}
    buyer_counts = Counter(name for _, name in pairs)
    expected = []
    for customer, basket in baskets.items():
        scores = {
            name: pair_counts.get((get_preference(basket), name), 0)
            + buyer_counts[name] * recommendations.PRIOR_PURCHASES / len(pairs)
            for name in set(buyer_counts) - basket
        }
        top_five = sorted(scores, key=lambda name: (-scores[name], name))[:5]
        expected += [
            (customer, rank, name, scores[name])
            for rank, name in enumerate(top_five, 1)
        ]
    return expected


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = random.Random(5)
    category_map = {f"Item {number}": "abcde"[number % 5] for number in range(30)}
    sizes = [1, 2, 3, 5, 9] * 20 + [27, 30]
    baskets = {
        f"Buyer {n}": set(rng.sample(list(category_map), size))
        for n, size in enumerate(sizes)
    }
    rows = [
        (customer, name, category_map[name])
        for customer in baskets
        for name in baskets[customer]
    ]
    silver = create_df(
        spark, "customer_name string, product string, category string", rows
    )
    expected = brute_force_recommendations(baskets, category_map)

    recs, _ = recommendations.train_and_recommend(silver, silver, str(tmp_path))
    assert_same_rows(recs.drop("hit"), expected)
    model = recommendations.load_model(spark, str(tmp_path))
    chunked_recs = recommendations.recommend(
        distinct_purchases(silver), model, stretch=7
    )
    assert_same_rows(chunked_recs, expected)

    new_customer = create_df(
        spark, "customer_name string, product string", [("Ana", "Unheard of")]
    )
    assert recommendations.recommend(new_customer, model).count() == 5
