"""Market basket analysis: customer purchases and products frequently bought together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cupel.operators.skew import join_lookup
from cupel.storage import materialize, setting

WALK_IN_NAME = "Counter Guest"

# Target number of products per chunk when a basket is split for pair generation.
BASKET_CHUNK_SIZE = 256

# Target number of pairs generated or counted per task.
PAIRS_PER_TASK = 2_000_000

_PAIR_KEYS = ["item_a", "item_b"]


def distinct_purchases(
    silver: DataFrame, walk_in_name: str = WALK_IN_NAME
) -> DataFrame:
    """Return distinct ``(customer_name, product)`` rows, excluding the name shared by walk-ins."""
    is_valid = ~col("customer_name").isin("", walk_in_name) & (col("product") != "")
    return materialize(
        silver.filter(is_valid).select("customer_name", "product").distinct()
    )


def _basket_sizes(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_name").agg(count("*").alias("basket_size"))


def _pairing_cost() -> Column:
    """Return a basket's pair generation cost in rows: its pair count plus its purchase count."""
    size = col("basket_size").cast("double")
    return size * (size + 1) / 2


def _estimate_task_count(
    spark: SparkSession, cost: float | None, task_pairs: int
) -> int:
    """Return a task count that bounds each task's share of ``cost`` and uses all cores."""
    return max(
        math.ceil((cost or 0) / task_pairs), spark.sparkContext.defaultParallelism
    )


def _count_pairs(
    purchases: DataFrame, min_customers: int, piece_size: int, n_tasks: int
) -> DataFrame:
    """Count item pairs and materialize those with at least ``min_customers`` ``customers``.

    A large basket is hashed into chunks of bounded size, and each pair of chunks forms its own
    group to distribute the work. Other baskets have a null ``basket_size`` and form one chunk.

    Pair generation and counting each use ``n_tasks`` tasks. By default, Spark would size partitions
    by the baskets' size in bytes, which is tiny compared to the pairs that a task has to hold.
    """
    spark = purchases.sparkSession
    n_chunks = coalesce(ceil(col("basket_size") / piece_size), lit(1))
    chunk = col("own")
    other_chunk = col("other")
    item = col("item")
    chunk_pairs = (
        purchases.withColumn("own", pmod(xxhash64(item), n_chunks))
        .withColumn("other", explode(sequence(lit(0), n_chunks - 1)))
        .withColumns(
            {"low": least(chunk, other_chunk), "high": greatest(chunk, other_chunk)}
        )
        .repartition(n_tasks, "customer_name", "low", "high")
        .groupBy("customer_name", "low", "high")
        .agg(
            collect_list(when(chunk == col("low"), item)).alias("lows"),
            collect_list(when(chunk == col("high"), item)).alias("highs"),
        )
    )
    pair_counts = (
        chunk_pairs.withColumn("one", explode("lows"))
        .withColumn("two", explode("highs"))
        .filter("low < high or one < two")
        .groupBy(
            least("one", "two").alias("item_a"), greatest("one", "two").alias("item_b")
        )
        .agg(count("*").alias("customers"))
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(n_tasks)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        return materialize(pair_counts.filter(col("customers") >= min_customers))


def _count_pairs_skew_aware(
    purchases: DataFrame, min_customers: int, piece_size: int, task_pairs: int
) -> DataFrame:
    """Count frequent pairs exactly, without generating every pair in the largest baskets.

    Each item's purchases in its ``min_customers - 1`` largest baskets are deferred. A frequent pair
    is still generated from the smallest basket that contains it (prefix filtering: Chaudhuri, Ganti
    and Kaushik, ICDE 2006), so deferred purchases are only looked up for those candidate pairs.
    """
    is_large = isnotnull("basket_size")
    size_window = Window.partitionBy("item").orderBy(
        desc("basket_size"), "customer_name"
    )
    deferred = materialize(
        purchases.filter(is_large)
        .withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_customers)
        .select("customer_name", "item", lit(True).alias("held"))
    )
    flagged = purchases.join(deferred, ["customer_name", "item"], "left")
    prefix_purchases = flagged.filter(isnull("held"))
    (cost,) = _basket_sizes(prefix_purchases).agg(F.sum(_pairing_cost())).first()
    n_tasks = _estimate_task_count(purchases.sparkSession, cost, task_pairs)
    candidates = _count_pairs(prefix_purchases, 1, piece_size, n_tasks)

    pair_items = candidates.withColumn("item", explode(array(*_PAIR_KEYS)))
    is_first = col("item") == col("item_a")
    probes = join_lookup(
        pair_items, deferred.drop("held"), ["item"], "inner"
    ).withColumn("item", when(is_first, col("item_b")).otherwise(col("item_a")))
    large_basket_items = materialize(flagged.filter(is_large))
    # A customer with both items deferred matches twice and must be counted only once.
    deferred_matches = (
        join_lookup(probes, large_basket_items, ["customer_name", "item"], "inner")
        .filter(isnull("held") | is_first)
        .select(*_PAIR_KEYS, "customers", lit(1).alias("more"))
    )
    is_frequent = col("customers") >= min_customers
    # Each pair has only a few rows here, so map-side aggregation would just waste memory.
    return materialize(
        deferred_matches.unionByName(
            candidates.filter(is_frequent).withColumn("more", lit(0))
        )
        .repartition(n_tasks, *_PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg((F.max("customers") + F.sum("more")).alias("customers"))
        .filter(is_frequent)
    )


def find_frequent_pairs(
    silver: DataFrame,
    min_customers: int = 3,
    walk_in_name: str = WALK_IN_NAME,
    piece_size: int = BASKET_CHUNK_SIZE,
    task_pairs: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return product pairs with at least ``min_customers`` common buyers, and their lift.

    Infrequent products are pruned before pair generation, and the rest get integer ids so that
    pairs are grouped on integers rather than strings. Prefix filtering is used when large baskets
    would produce most of the pairs. Each task handles about ``task_pairs`` pairs, regardless of
    the total.
    """
    purchases = distinct_purchases(silver, walk_in_name)
    items = materialize(
        purchases.groupBy("product")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= min_customers)
        .withColumn("item", monotonically_increasing_id())
    )
    baskets = _basket_sizes(purchases)
    is_large = col("basket_size") > piece_size
    cost = _pairing_cost()
    n_customers, total_cost, is_skewed = baskets.agg(
        count("*"), F.sum(cost), F.sum(when(is_large, cost).otherwise(-cost)) > 0
    ).first()

    eligible = join_lookup(purchases, items, ["product"], "inner").select(
        "customer_name", "item"
    )
    with_sizes = join_lookup(
        eligible, materialize(baskets.filter(is_large)), ["customer_name"]
    )
    if is_skewed:
        frequent_pairs = _count_pairs_skew_aware(
            materialize(with_sizes), min_customers, piece_size, task_pairs
        )
    else:
        n_tasks = _estimate_task_count(silver.sparkSession, total_cost, task_pairs)
        frequent_pairs = _count_pairs(with_sizes, min_customers, piece_size, n_tasks)

    pairs = frequent_pairs
    for key, side in zip(_PAIR_KEYS, ("one", "two")):
        lookup = items.select(
            col("item").alias(key), struct("product", "buyers").alias(side)
        )
        pairs = join_lookup(pairs, lookup, [key], "inner", sample_from=frequent_pairs)
    a = least("one", "two")
    b = greatest("one", "two")
    return pairs.select(
        a["product"].alias("product_a"),
        b["product"].alias("product_b"),
        "customers",
        a["buyers"].alias("buyers_a"),
        b["buyers"].alias("buyers_b"),
        (
            col("customers").cast("double") * n_customers / a["buyers"] / b["buyers"]
        ).alias("lift"),
    )
