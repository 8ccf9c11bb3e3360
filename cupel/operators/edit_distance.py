"""An exact edit distance join that only compares texts sharing a segment.

If a text is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011), so segments serve as blocking keys.

A common segment, such as a brand name, can match much of both inputs. Instead of being compared
pairwise or dropped, such an oversized block is subdivided: the shared segment is removed and the
remainders, still within k edits, are split again until the blocks are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from cupel.operators.skew import join_large_lookup
from cupel.storage import materialize

# A block is compared pairwise if that takes at most this many comparisons per text.
COMPARISONS_PER_TEXT = 32


def _split_into_segments(
    texts: DataFrame, max_distance: int, max_shift: int
) -> DataFrame:
    """Emit a row per segment of ``rest``, hashing it into ``block`` and removing it from ``rest``.

    ``size`` is the reference text's remaining length, which determines the segment boundaries. A
    query text is probed at every shift that edits before and after the segment could cause.
    """
    n_segments = max_distance + 1
    segment = col("piece")
    shift = col("shift")
    size = col("size")
    start = (segment * size / n_segments).cast("int")
    width = ((segment + 1) * size / n_segments).cast("int") - start
    offset = start + shift
    length = F.length("rest")
    is_valid_shift = (
        (F.abs(shift) <= segment)
        & (F.abs(length - size - shift) <= max_distance - segment)
        & offset.between(0, length - width)
    )
    return (
        texts.withColumn("piece", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("shift", explode(sequence(lit(-max_shift), lit(max_shift))))
        .filter(is_valid_shift)
        .withColumns(
            {
                "block": xxhash64(
                    "block", size, segment, substring("rest", offset + 1, width)
                ),
                "rest": overlay("rest", lit(""), offset + 1, width),
                "size": size - width,
            }
        )
        .drop("piece", "shift")
    )


def _find_shared_blocks(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int,
    comparisons_per_text: int,
) -> DataFrame:
    """Return blocks present in both inputs, flagging those too large to compare as ``crowded``."""
    members = queries.select("block", "size", lit(True).alias("wanted")).unionByName(
        references.select("block", "size", lit(False).alias("wanted"))
    )
    n_queries = count_if("wanted")
    n_references = count_if(~col("wanted"))
    n_pairs = n_queries.cast("double") * n_references
    # With at most k characters left, a block's texts are already similar, so stop splitting.
    is_oversized = (n_pairs > comparisons_per_text * (n_queries + n_references)) & (
        F.min("size") > max_distance
    )
    blocks = members.groupBy("block").agg(
        n_pairs.alias("pairs"), is_oversized.alias("crowded")
    )
    return materialize(blocks.filter("pairs > 0").drop("pairs"))


def find_fuzzy_matches(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return ``(text, label, distance)`` for all query-reference pairs within ``max_distance``.

    ``queries`` has a ``text`` column and ``references`` has ``(text, label)``. The distance is the
    Levenshtein distance over code points. The result may contain duplicate pairs.
    """
    length = F.length("text")
    initial_cols = {"block": lit(0).cast("bigint"), "rest": col("text")}
    sizes = sequence(greatest(length - max_distance, lit(0)), length + max_distance)
    queries = queries.withColumns(initial_cols).withColumn("size", explode(sizes))
    references = references.withColumns(
        {**initial_cols, "size": length}
    ).withColumnRenamed("text", "known_text")

    candidates = []
    while True:
        queries = _split_into_segments(queries, max_distance, max_shift=max_distance)
        references = _split_into_segments(references, max_distance, max_shift=0)
        blocks = _find_shared_blocks(
            queries, references, max_distance, comparisons_per_text
        )
        small_block_queries = queries.join(
            blocks.filter("not crowded"), "block", "left_semi"
        )
        joined = join_large_lookup(small_block_queries, references, ["block"], "inner")
        candidates.append(joined.select("text", "known_text", "label"))

        oversized_blocks = blocks.filter("crowded")
        if oversized_blocks.isEmpty():
            break
        queries = materialize(
            queries.join(oversized_blocks, "block", "left_semi").distinct()
        )
        references = materialize(
            references.join(oversized_blocks, "block", "left_semi")
        )

    distance = levenshtein("text", "known_text", max_distance).alias("distance")
    pairs = reduce(DataFrame.unionByName, candidates)
    return pairs.select("text", "label", distance).filter("distance >= 0")
