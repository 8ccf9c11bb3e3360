"""Predict a product's category from the words in its name using multinomial naive Bayes.

The vocabulary and categories grow with the catalog, so the model is stored as two count tables
joined at scoring time, rather than as a size-limited in-memory matrix.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    explode_outer,
    isnull,
    least,
    lit,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

from cupel.operators.enrich import prepare_catalog
from cupel.operators.skew import join_large_lookup
from cupel.sinks.tables import overwrite_parquet
from cupel.storage import materialize

log = logging.getLogger(__name__)

# Products whose MD5 digest starts with one of these digits are held out from training.
HOLDOUT_DIGITS = ("0", "1", "2")

# Sum log scores and odds as decimals so that results do not depend on shuffle order.
_LOG_SCORE_TYPE = "decimal(16,14)"
_ODDS_TYPE = "decimal(28,26)"
_WORDS_SCHEMA = "word string, label string, count bigint"
_CATEGORIES_SCHEMA = "label string, products bigint, words bigint"


def _words() -> Column:
    return regexp_extract_all(lower("product"), lit("[^ ]+"), 0)


def get_labelled_products(catalog_df: DataFrame) -> DataFrame:
    """Return catalog products that have exactly one category, with that category as ``label``."""
    return (
        prepare_catalog(catalog_df)
        .filter(col("product") != "")
        .groupBy("product")
        .agg(F.min("category").alias("label"), F.max("category").alias("other"))
        .filter("label = other")
        .drop("other")
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Compute and save word and category counts from ``(product, label)`` examples."""
    words_df = train_df.select(explode(_words()).alias("word"), "label")
    words_df = words_df.groupBy("word", "label").count()
    categories_df = train_df.groupBy("label").agg(
        count("*").alias("products"), F.sum(size(_words())).alias("words")
    )
    overwrite_parquet(words_df, f"{model_path}/words")
    overwrite_parquet(categories_df, f"{model_path}/categories")


def _baseline_log_score(vocab_size: int) -> Column:
    """Return a category's log score for ``n_known`` words that are all unseen in that category."""
    return F.log("products") - col("n_known") * F.log(col("words") + vocab_size)


def _argmax_label() -> Column:
    """Aggregate to the ``(loss, label)`` with the top ``score``; ties go to the smallest label."""
    return F.min(struct((-col("score")).alias("loss"), "label"))


def _sum_odds(odds: Column) -> Column:
    return F.sum(odds.cast(_ODDS_TYPE)).cast("double")


def _compute_baselines(
    categories_df: DataFrame, lengths_df: DataFrame, vocab_size: int
) -> DataFrame:
    """Find the top baseline category (``usual``) per ``n_known`` and sum the odds relative to it."""
    distinct_lengths = lengths_df.agg(collect_set("n_known")).scalar()
    scores_df = materialize(
        categories_df.withColumn("lengths", distinct_lengths)
        .withColumn("n_known", explode("lengths"))
        .select("n_known", "label", _baseline_log_score(vocab_size).alias("score"))
    )
    best_baseline_df = scores_df.groupBy("n_known").agg(_argmax_label().alias("usual"))
    total_odds = _sum_odds(exp(col("score") + col("usual.loss"))).alias("usual_odds")
    return (
        join_large_lookup(scores_df, best_baseline_df, ["n_known"])
        .groupBy("n_known", "usual")
        .agg(total_odds)
    )


def predict(products_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_category`` and its probability, ``confidence``, to distinct products.

    A product is scored only against categories that share a word with it. Scores for the other
    categories depend only on its number of known words, so they are summed once per word count.
    Out-of-vocabulary words are ignored. An empty model predicts null.
    """
    spark = products_df.sparkSession
    word_counts_df = spark.read.schema(_WORDS_SCHEMA).parquet(f"{model_path}/words")
    categories_df = spark.read.schema(_CATEGORIES_SCHEMA).parquet(
        f"{model_path}/categories"
    )
    vocab_df = word_counts_df.select("word", lit(True).alias("known")).distinct()
    vocab_size = vocab_df.count()

    product_words_df = products_df.select(
        "product", explode_outer(_words()).alias("word")
    )
    known_words_df = materialize(
        join_large_lookup(product_words_df, vocab_df, ["word"])
        .groupBy("product")
        .agg(collect_list(when(col("known"), col("word"))).alias("known"))
        .withColumn("n_known", size("known"))
    )
    word_scores_df = (
        join_large_lookup(
            known_words_df.withColumn("word", explode_outer("known")),
            word_counts_df,
            ["word"],
        )
        .groupBy("product", "n_known", "label")
        .agg(
            F.sum(log1p("count").cast(_LOG_SCORE_TYPE)).cast("double").alias("evidence")
        )
    )
    scored_df = join_large_lookup(word_scores_df, categories_df, ["label"])
    scored_df = materialize(
        scored_df.withColumn("score", _baseline_log_score(vocab_size) + col("evidence"))
    )
    baselines_df = materialize(
        _compute_baselines(categories_df, known_words_df, vocab_size)
    )
    scored_df = join_large_lookup(scored_df, baselines_df, ["n_known"])

    best_match = when(F.max("score").isNotNull(), _argmax_label())
    best_labels_df = scored_df.groupBy("product").agg(
        least(best_match, F.min("usual")).alias("best")
    )
    log_odds = col("score") + col("best.loss")
    odds_gain = zeroifnull(_sum_odds(exp(log_odds) - exp(log_odds - col("evidence"))))
    total_odds = odds_gain + F.max(
        col("usual_odds") * exp(col("best.loss") - col("usual.loss"))
    )
    predictions_df = (
        scored_df.join(best_labels_df, "product")
        .groupBy("product", col("best.label").alias("predicted_category"))
        .agg(when(total_odds < 1, 1.0).otherwise(1 / total_odds).alias("confidence"))
    )
    return products_df.join(predictions_df, "product", "left")


def train_and_predict_categories(
    orders_df: DataFrame, catalog_df: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on a catalog split, then classify the holdout set and unlabelled ordered products.

    Returns the predictions, with ``role`` set to holdout or unlabelled, and the holdout accuracy.
    """
    labelled_df = materialize(get_labelled_products(catalog_df))
    is_holdout = substring(md5("product"), 1, 1).isin(*HOLDOUT_DIGITS)
    train(labelled_df.filter(~is_holdout), model_path)

    ordered_products_df = (
        orders_df.select("product").filter(col("product") != "").distinct()
    )
    role = when(isnull("label"), "unlabelled").otherwise("holdout")
    products_df = (
        labelled_df.filter(is_holdout)
        .unionByName(
            ordered_products_df.join(labelled_df, "product", "left_anti"),
            allowMissingColumns=True,
        )
        .select("product", role.alias("role"), "label")
    )
    predictions_df = materialize(predict(products_df, model_path))
    is_correct = col("label") == col("predicted_category")
    (accuracy,) = predictions_df.agg(avg(is_correct.cast("int"))).first()
    log.info("held-out accuracy of the category model: %s", accuracy)
    return predictions_df, accuracy
