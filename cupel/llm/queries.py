"""Queries that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Every query does a full scan of its input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
)

from cupel.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    pii,
    quality,
    top_k,
    toxicity,
    url_filter,
)
from cupel.llm.corpus import load
from cupel.llm.pii_kinds import KINDS
from cupel.operators.skew import repartition_for_parallelism

# Crawl-specific allow/block rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# A domain is blocklisted if its name contains one of these keywords.
UNWANTED_TOPICS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans as text."""
    docs = repartition_for_parallelism(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.find_personal_data(docs).select(
        "doc_id",
        *(
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.base
        ),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.cluster_near_duplicates(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 neighbours by inner product, quantized to steps of 1/64."""
    vector = top_k.quantize(col("embedding"), 64).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or partial benchmark matches in each document, allowing up to 10% edits."""
    docs = repartition_for_parallelism(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    benchmark = load(spark, data_dir, "benchmark")
    annotated_docs = decontamination.with_benchmark_matches(
        docs, benchmark, partial=True
    )
    return annotated_docs.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens, with ids and a CRC per piece."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = packing.pack_documents(
        docs, tokenizer_path, end_id=1, capacity=2048, by_word=True
    )
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return pack_for_training(load(spark, data_dir, "documents")).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl's URL rules, falling back to a domain blocklist."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rules)).toDF("verdict", "host", "path")
    # The blocklisted domain is the host suffix starting at the label that contains the keyword.
    domain_pattern = (
        rf"(?<![^.])(?=[^.]*?\b(?:{'|'.join(UNWANTED_TOPICS)})\b)[^.]++\..+"
    )
    blocklist = pages.select(
        regexp_extract(url_filter.extract_host(col("url")), domain_pattern, 0)
    )
    return url_filter.classify_urls(pages, rules, blocklist.toDF("domain")).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out 20% of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = load(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    model = quality.fit_classifier(docs, labels.filter(~is_held_out))
    score = model.probabilities(spark, col("text"))[1]
    scored_docs = repartition_for_parallelism(docs).select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def severity_model(docs: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    """Fit a four-grade severity model from the binary toxicity flags in the ``labels`` table."""
    labels = load(docs.sparkSession, data_dir, "labels")
    toxic_flags = labels.select("doc_id", col("toxic").alias("label"))
    return toxicity.fit_severity(docs, toxic_flags, grade_flags=True)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxic flag (grade above 0)."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    assessment = severity_model(docs, data_dir).assess(col("text")).alias("assessed")
    graded_docs = (
        repartition_for_parallelism(docs)
        .select("doc_id", assessment)
        .select("doc_id", "assessed.*")
    )
    return graded_docs.withColumn("toxic", col("grade") > 0)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from each document's text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)
