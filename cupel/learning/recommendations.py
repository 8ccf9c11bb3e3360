"""Recommend products bought by customers with the same category preference.

A customer's preference (``taste``) is the category they bought the most products from, plus its
lead over the runner-up. Training attributes each purchase to the customer's leave-one-out
preference. Otherwise a best seller that everyone buys would appear specific to customers who
prefer its category.

The model has one product ranking (``shelf``) per preference and an overall ranking. It needs no
pairwise product or customer comparisons: recommendations come from the top of two rankings.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from cupel.operators.baskets import distinct_purchases
from cupel.operators.skew import join_large_lookup, join_lookup, with_running_totals
from cupel.sinks.tables import overwrite_parquet
from cupel.sizing import get_shuffle_partitions
from cupel.storage import materialize

log = logging.getLogger(__name__)

# Weight of the overall popularity prior, in purchases by customers with the same preference.
PRIOR_PURCHASES = 200
# A lead of this many products indicates a clear category preference; larger leads add no signal.
MIN_PREFERENCE_LEAD = 2
# Rankings are searched in chunks of this many ranks. Nearly all customers need only the first.
RANK_CHUNK_SIZE = 1000

OVERALL_RANKING = "overall"

_PURCHASE_KEYS = ["customer_name", "product"]
_SEARCH_KEYS = ["customer_name", "shelf"]
_RECOMMENDATION_COLUMNS = ["customer_name", "position", "product", "score"]


@dataclass(frozen=True)
class HitReport:
    """Counts of recommendations purchased later, for the model and a best-seller baseline."""

    hits: int
    best_seller_hits: int


def _compute_product_priors(purchases_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compute each purchased product's ``prior`` and its most frequent ``category`` in silver."""
    categories_df = (
        silver_df.groupBy("product", "category")
        .count()
        .groupBy("product")
        .agg(max_by("category", struct("count", "category")).alias("category"))
    )
    prior = count("*") * PRIOR_PURCHASES / purchases_df.count()
    priors_df = purchases_df.groupBy("product").agg(prior.alias("prior"))
    return materialize(priors_df.join(categories_df, "product"))


def _category_preference(top_categories_col: str) -> Column:
    """Derive a preference from descending ``(count, category)`` entries; null if all counts are 0."""
    first = get(top_categories_col, 0)
    second = get(top_categories_col, 1)
    lead = least(first["count"] - zeroifnull(second["count"]), lit(MIN_PREFERENCE_LEAD))
    return when(first["count"] > 0, concat_ws(":", lead, first["category"]))


def _build_purchase_history(
    purchases_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Add the customer's ``basket_size``, ``taste`` and leave-one-out ``taste_without`` to purchases.

    Leaving out one purchase can promote at most the third category, so the top three are enough.
    """
    categorized_df = join_lookup(
        purchases_df, products_df.select("product", "category"), ["product"]
    )
    ranked_categories = sort_array(collect_list(struct("count", "category")), asc=False)
    customers_df = materialize(
        categorized_df.groupBy("customer_name", "category")
        .count()
        .groupBy("customer_name")
        .agg(
            F.sum("count").alias("basket_size"),
            F.slice(ranked_categories, 1, 3).alias("leaders"),
        )
    )

    def exclude_purchase(entry: Column) -> Column:
        is_same_category = entry["category"].eqNullSafe(col("category"))
        return entry.withField("count", entry["count"] - is_same_category.cast("int"))

    return materialize(
        join_large_lookup(categorized_df, customers_df, ["customer_name"])
        .withColumn(
            "others", sort_array(transform("leaders", exclude_purchase), asc=False)
        )
        .withColumns(
            {
                "taste": _category_preference("leaders"),
                "taste_without": _category_preference("others"),
            }
        )
        .select(*_PURCHASE_KEYS, "basket_size", "taste", "taste_without")
    )


def _build_product_rankings(history_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Rank products overall and per preference, where a single purchase is ignored as noise."""
    purchase_counts_df = (
        history_df.groupBy(col("taste_without").alias("shelf"), "product")
        .count()
        .filter("shelf is not null and count > 1")
    )
    scored_df = (
        purchase_counts_df.join(products_df, "product")
        .unionByName(
            products_df.withColumns({"shelf": lit(OVERALL_RANKING), "count": lit(0)})
        )
        .withColumns({"score": col("count") + col("prior"), "places": lit(1)})
    )
    ranked_df = with_running_totals(
        scored_df, ["shelf"], [desc("score"), "product"], ["places"]
    )
    rank = col("running_places").alias("rank")
    return ranked_df.select("shelf", rank, "product", "category", "score")


def _first_unpurchased_ranks(purchased_df: DataFrame, top_k: int) -> DataFrame:
    """Return the first ``top_k`` unpurchased ranks for searches whose ``depth`` fits in an array."""
    unpurchased = array_except(sequence(lit(1), F.max("depth")), collect_list("rank"))
    searches_df = purchased_df.groupBy(*_SEARCH_KEYS).agg(
        F.slice(unpurchased, 1, top_k).alias("free")
    )
    return searches_df.select(*_SEARCH_KEYS, explode("free").alias("rank"))


def _first_unpurchased_ranks_by_join(
    purchased_df: DataFrame, top_k: int, stretch: int
) -> DataFrame:
    """Return the first unpurchased ranks at any depth, repartitioning chunks before exploding."""
    start, depth = col("start"), col("depth")
    return (
        purchased_df.select(*_SEARCH_KEYS, depth)
        .distinct()
        .withColumn("start", explode(sequence(lit(1), depth, lit(stretch))))
        .repartition(
            get_shuffle_partitions(purchased_df.sparkSession), *_SEARCH_KEYS, start
        )
        .withColumn("rank", explode(sequence(start, least(start + stretch - 1, depth))))
        .join(purchased_df, [*_SEARCH_KEYS, "rank"], "left_anti")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*_SEARCH_KEYS).orderBy("rank")),
        )
        .filter(col("place") <= top_k)
        .select(*_SEARCH_KEYS, "rank")
    )


def _generate_candidates(
    history_df: DataFrame, model_df: DataFrame, top_k: int, stretch: int
) -> DataFrame:
    """Return each customer's top unpurchased products, with ``score`` and ``position``.

    Candidates come from the customer's preference ranking and the overall ranking; ``best_seller``
    flags the latter. After n purchases, the first n + ``top_k`` ranks contain ``top_k`` new
    products, which bounds the search depth.
    """
    (max_depth,) = history_df.agg(zeroifnull(F.max("basket_size")) + top_k).first()
    top_ranked_df = materialize(
        model_df.filter(col("rank") <= max_depth).drop("category")
    )
    searches_df = history_df.select(
        *_PURCHASE_KEYS,
        (col("basket_size") + top_k).alias("depth"),
        explode(array(lit(OVERALL_RANKING), "taste")).alias("shelf"),
    )
    purchased_df = join_lookup(searches_df, top_ranked_df, ["shelf", "product"])
    needs_chunking = col("depth") > stretch
    unpurchased_df = _first_unpurchased_ranks(
        purchased_df.filter(~needs_chunking), top_k
    )
    if max_depth > stretch:
        unpurchased_df = unpurchased_df.unionByName(
            _first_unpurchased_ranks_by_join(
                purchased_df.filter(needs_chunking), top_k, stretch
            )
        )

    is_best_seller = bool_or(col("shelf") == OVERALL_RANKING)
    score_window = Window.partitionBy("customer_name").orderBy(desc("score"), "product")
    unpurchased_df = materialize(unpurchased_df)
    return (
        join_lookup(
            unpurchased_df.repartition("customer_name"),
            top_ranked_df,
            ["shelf", "rank"],
            "inner",
            unpurchased_df,
        )
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.max("score").alias("score"), is_best_seller.alias("best_seller"))
        .withColumn("position", row_number().over(score_window))
    )


def load_model(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.parquet(model_path)


def recommend(
    purchases_df: DataFrame,
    model_df: DataFrame,
    top_k: int = 5,
    stretch: int = RANK_CHUNK_SIZE,
) -> DataFrame:
    """Recommend the ``top_k`` unpurchased products per customer, given distinct purchases."""
    history_df = _build_purchase_history(
        purchases_df, model_df.filter(col("shelf") == OVERALL_RANKING)
    )
    candidates_df = _generate_candidates(history_df, model_df, top_k, stretch)
    return candidates_df.filter(col("position") <= top_k).select(
        *_RECOMMENDATION_COLUMNS
    )


def train_and_recommend(
    silver_df: DataFrame, later_orders_df: DataFrame, model_path: str, top_k: int = 5
) -> tuple[DataFrame, HitReport]:
    """Train on silver, save the model, and flag recommendations found in later orders as ``hit``."""
    purchases_df = distinct_purchases(silver_df)
    products_df = _compute_product_priors(purchases_df, silver_df)
    history_df = _build_purchase_history(purchases_df, products_df)
    model_df = overwrite_parquet(
        _build_product_rankings(history_df, products_df), model_path
    )

    is_hit = col("hit")
    is_recommended = col("position") <= top_k
    is_best_seller = col("best_seller")
    candidates_df = _generate_candidates(
        history_df, model_df, top_k, RANK_CHUNK_SIZE
    ).filter(is_recommended | is_best_seller)
    ground_truth_df = later_orders_df.select(
        *_PURCHASE_KEYS, lit(True).alias("hit")
    ).distinct()
    evaluated_df = materialize(
        candidates_df.join(ground_truth_df, _PURCHASE_KEYS, "left").fillna(
            {"hit": False}
        )
    )

    report = HitReport(
        *evaluated_df.filter(is_hit)
        .agg(count_if(is_recommended), count_if(is_best_seller))
        .first()
    )
    log.info(
        "%d hits, against %d for the best sellers", report.hits, report.best_seller_hits
    )
    return (
        evaluated_df.filter(is_recommended).select(*_RECOMMENDATION_COLUMNS, "hit"),
        report,
    )
