"""Helpers for testing the text operators on small, entirely synthetic corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, create_session_with_config

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def with_placeholder_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns that each contain their own column name."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def session_without_broadcast(spark: SparkSession) -> SparkSession:
    return create_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )
