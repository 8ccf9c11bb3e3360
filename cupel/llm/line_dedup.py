"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

This is an exact set-similarity join using only DataFrame operations. Each line's words are sorted
by ascending frequency, and two lines are compared only if their prefixes share a word (prefix
filter), their sizes are close (length filter) and enough words follow the shared one (positional
filter); see Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
WWW 2008. A parity bitmap prunes most remaining pairs (Sandes, Teodoro and Melo, "Bitmap filter",
2017). The filters have no false negatives, and candidates are verified against the actual words.

Duplicate clusters are never expanded into all pairs. Exact duplicates are reduced to their first
occurrence before the join. A line needs only one earlier match, so it is first checked against the
best candidate among the heads of its posting lists. The full lists are searched only if that fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.llm.corpus import deduplicate_by_key, unique_column_name
from cupel.operators.search import array_literal
from cupel.storage import ScratchSpace, materialize, setting

# Words are counted in this many hash slots, which bounds the frequency lookup table in the plan.
_SLOT_BITS = 18
FREQUENCY_SLOTS = 1 << _SLOT_BITS

# Spark aggregates in a fast hash map as long as the keys fit, so size it to hold all slots.
_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Intermediate tables hold mostly hashes, which do not benefit from dictionary encoding.
_PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

_LEVEL_BITS = 5
_LINE_KEYS = ["doc_id", "line_no"]
# Each bitmap covers the tokens with all bits of a mask set, for lines above a word count threshold.
# One bitmap filters long lines poorly; two partition the tokens into halves, four into quarters.
_HALVES_FROM, _QUARTERS_FROM = 72, 160
_BITMAPS = {
    "whole": (0, 0),
    "half": (1 << 6, _HALVES_FROM),
    "other_half": (1 << 7, _QUARTERS_FROM),
    "quarter": (3 << 6, _QUARTERS_FROM),
}


def _normalize_line(line: Column) -> Column:
    """Lowercase the line and replace tabs and carriage returns with spaces."""
    normalized = line
    for whitespace in "\t\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return lower(
        when(line.contains("\t") | line.contains("\r"), normalized).otherwise(line)
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's ``digest`` and the 32-bit ``hashes`` of its distinct words.

    Word hash collisions can cause false positives in the filters, but never false negatives.
    Each blank line gets a unique digest.
    """
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    digest = when(trim("line") == "", xxhash64(*_LINE_KEYS)).otherwise(xxhash64("line"))
    long_hashes = transform(split("line", " "), lambda word: xxhash64(word))
    distinct_hashes = array_except(long_hashes, array(xxhash64(lit(""))))
    hashes = transform(distinct_hashes, lambda word_hash: F.hash(word_hash))
    normalized_lines = lines.withColumn("line", _normalize_line(col("line")))
    return normalized_lines.select(
        *_LINE_KEYS, digest.alias("digest"), hashes.alias("hashes")
    )


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist rows on executor disks, which is much faster than Parquet for arrays.

    Lineage is preserved, so blocks from a lost executor are recomputed. Compression is disabled
    because hashes do not compress, and small batches avoid repeatedly copying growing buffers.
    """
    with (
        setting(
            rows.sparkSession, "spark.sql.inMemoryColumnarStorage.compressed", "false"
        ),
        setting(
            rows.sparkSession, "spark.sql.inMemoryColumnarStorage.batchSize", "1000"
        ),
    ):
        try:
            yield rows.persist(StorageLevel.DISK_ONLY)
        finally:
            rows.unpersist()


def _build_frequency_levels(lines: DataFrame) -> Column:
    """Build an array literal mapping each hash slot to a level that increases with frequency."""
    words = lines.select(explode_outer("hashes").alias("word"))
    counts = words.groupBy(
        col("word").bitwiseAND(FREQUENCY_SLOTS - 1).alias("slot")
    ).count()
    slots_by_level = counts.groupBy(floor(2 * log2("count"))).agg(collect_list("slot"))
    with setting(lines.sparkSession, _FAST_MAP_BITS_CONF, str(_SLOT_BITS)):
        sorted_slot_groups = sorted(slots_by_level.collect())
    levels = [0] * FREQUENCY_SLOTS
    max_level = (1 << _LEVEL_BITS - 1) - 1
    for level, (_, slots) in enumerate(sorted_slot_groups, ~max_level):
        for slot in slots:
            levels[slot] = min(level, max_level)
    return array_literal(levels, "int")


def _bitmap(hashes: Column, mask: int, size_threshold: int) -> Column:
    """Build a 64-bit parity bitmap of the hashes that have all bits of ``mask`` set."""

    def toggle_bit(acc: Column, word_hash: Column) -> Column:
        toggled = acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), word_hash)
        )
        if not mask:
            return toggled
        return call_function("if", word_hash.bitwiseAND(mask) == mask, toggled, acc)

    bits = aggregate(hashes, lit(0).cast("long"), toggle_bit)
    return zeroifnull(when(F.size(hashes) > size_threshold, bits))


def _deduplicate_exact_lines(lines: DataFrame, percent: int) -> DataFrame:
    """Return the first occurrence of each line with its ``size``, bitmaps and token ``prefix``.

    A token holds a word's frequency level in its high bits and the word's hash in its low bits, so
    tokens sort by ascending frequency.
    """
    frequency_levels = _build_frequency_levels(lines)

    def encode_token(word_hash: Column) -> Column:
        level = zeroifnull(
            get(frequency_levels, word_hash.bitwiseAND(FREQUENCY_SLOTS - 1))
        )
        hash_bits = shiftrightunsigned(word_hash, _LEVEL_BITS)
        return shiftleft(level, 32 - _LEVEL_BITS).bitwiseOR(hash_bits)

    hashes = col("hashes")
    size = F.size("hashes").cast("long")
    max_unmatched = floor(size * (100 - percent) / 100).cast("int")
    signatures = lines.select(
        *_LINE_KEYS,
        "digest",
        size.alias("size"),
        *(_bitmap(hashes, *spec).alias(name) for name, spec in _BITMAPS.items()),
        F.slice(
            sort_array(transform(hashes, encode_token)), 1, max_unmatched + 1
        ).alias("prefix"),
    )
    # Spark sorts by the grouping keys, and two numeric keys are much cheaper than using the prefix.
    group_keys = "digest", "whole"
    first_occurrence = F.min(struct(*signatures.drop(*group_keys).columns)).alias(
        "first"
    )
    return (
        signatures.groupBy(*group_keys).agg(first_occurrence).select("first.*", "whole")
    )


def _candidate_filter(percent: int, bit_mask: Column | None = None) -> Column:
    """Build the join condition for two postings aliased ``x`` and ``y``.

    A true match always passes at its rarest shared token. If ``bit_mask`` is given, only those
    bits of the bitmaps are compared.
    """
    sizes = col("x.size"), col("y.size")
    total_size = sizes[0] + sizes[1]
    length_filter = 100 * least(*sizes) >= percent * greatest(*sizes)
    max_overlap = least(sizes[0] - col("x.position"), sizes[1] - col("y.position"))

    def within_hamming_bound(*disjoint_diffs: Column) -> Column:
        return (100 + percent) * reduce(add, map(bit_count, disjoint_diffs)) <= (
            100 - percent
        ) * total_size

    def xor(*bitmaps: Column) -> Column:
        return reduce(lambda acc, bitmap: acc.bitwiseXOR(bitmap), bitmaps)

    def diff_bitmaps(name: str) -> Column:
        bits = xor(col(f"x.{name}"), col(f"y.{name}"))
        return bits if bit_mask is None else bits.bitwiseAND(bit_mask)

    whole, half, other_half, quarter = map(diff_bitmaps, _BITMAPS)
    quarters = quarter, xor(half, quarter), xor(other_half, quarter)
    return (
        (col("x.token") == col("y.token"))
        & within_hamming_bound(whole)
        & length_filter
        & ((100 + percent) * max_overlap >= percent * total_size)
        & (
            (least(*sizes) <= _HALVES_FROM)
            | within_hamming_bound(half, xor(whole, half))
        )
        & (
            (least(*sizes) <= _QUARTERS_FROM)
            | within_hamming_bound(*quarters, xor(whole, *quarters))
        )
    )


def _comes_before(left: str, right: str) -> Column:
    return expr(
        f"{left}.doc_id < {right}.doc_id"
        f" OR {left}.doc_id = {right}.doc_id AND {left}.line_no < {right}.line_no"
    )


def _build_prefix_postings(unique_lines: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``token``, with its ``position`` and filter columns."""
    postings = unique_lines.select("*", posexplode("prefix").alias("position", "token"))
    # Stored columns are read back as nullable, which would add null checks to every comparison.
    numeric_cols = "line_no", "size", *_BITMAPS, "position", "token"
    return postings.select(
        "doc_id", *(zeroifnull(name).alias(name) for name in numeric_cols)
    )


def _prune_index(index: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Filter the index to the entries that could match any of the given postings.

    Postings are aggregated by token and size, keeping the bits on which their bitmaps agree. This
    reduces a cluster of near duplicates to a few rows, so the index can be joined without a sort.
    """
    differing_bits = (bit_and(name).bitwiseXOR(bit_or(name)) for name in _BITMAPS)
    summaries = postings.groupBy("token", "size").agg(
        F.min("position").alias("position"),
        bitwise_not(
            reduce(lambda acc, bits: acc.bitwiseOR(bits), differing_bits)
        ).alias("agreed"),
        *(bit_and(name).alias(name) for name in _BITMAPS),
    )
    summaries = summaries.hint("shuffle_hash").alias("y")
    return index.alias("x").join(
        summaries, _candidate_filter(percent, col("y.agreed")), "left_semi"
    )


def _find_candidate_postings(
    unique_lines: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct postings that may match another line; semi joins stop at the first hit.

    The smaller line of a match needs enough overlap that its rarest shared token lies in roughly
    the first half of its prefix. Only those postings are indexed, which avoids the longest posting
    lists. Two indexed postings find each other, so only the matches of unindexed candidates need
    to be added separately.
    """
    postings = _build_prefix_postings(unique_lines)
    size = col("size")
    is_indexed = (100 + percent) * (size - col("position")) >= 2 * percent * size
    index = postings.filter(is_indexed)
    is_other_line = _comes_before("x", "y") | _comes_before("y", "x")
    candidates = postings.alias("x").join(
        index.alias("y"), _candidate_filter(percent) & is_other_line, "left_semi"
    )
    candidates = scratch.store(candidates)
    index_matches = _prune_index(index, candidates.filter(~is_indexed), percent)
    extra_candidates = index_matches.join(
        candidates.hint("shuffle_hash"), [*_LINE_KEYS, "position"], "left_anti"
    )
    return candidates.unionByName(scratch.store(extra_candidates))


def _get_line_texts(docs: DataFrame, requested_lines: DataFrame) -> DataFrame:
    """Return the text of each requested line as ``line``, normalized by :func:`_normalize_line`."""
    line_numbers = requested_lines.select(*_LINE_KEYS).distinct().groupBy("doc_id")
    line_numbers = line_numbers.agg(collect_list("line_no").alias("numbers"))
    doc_lines = docs.select("doc_id", "text").join(
        line_numbers.hint("shuffle_hash"), "doc_id"
    )
    doc_lines = doc_lines.select(
        "doc_id", "numbers", split("text", "\n").alias("lines")
    )

    def extract_line(line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"),
            _normalize_line(get("lines", line_no)).alias("line"),
        )

    return doc_lines.select("doc_id", inline(transform("numbers", extract_line)))


def _find_candidate_pairs(
    later: DataFrame, earlier: DataFrame, percent: int
) -> DataFrame:
    """Pair lines in the ``later`` postings with each earlier ``partner`` passing the filters."""
    partner = struct(
        bit_count(col("x.whole").bitwiseXOR(col("y.whole"))).alias("unlike"),
        col("y.doc_id").alias("other_id"),
        col("y.line_no").alias("other_no"),
        (col("x.size") + col("y.size")).alias("total"),
    )
    pairs = later.alias("x").join(
        earlier.alias("y"), _candidate_filter(percent) & _comes_before("y", "x")
    )
    return pairs.select("x.doc_id", "x.line_no", partner.alias("partner"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return the keys of lines whose Jaccard similarity to ``partner`` meets the threshold."""
    shared_words = array_intersect(split("line", " "), split("other", " "))
    overlap = F.size(array_remove(shared_words, "")).cast("long")
    return (
        pairs.select(*_LINE_KEYS, "partner.*")
        .join(texts, _LINE_KEYS)
        .join(texts.toDF("other_id", "other_no", "other"), ["other_id", "other_no"])
        .filter((100 + percent) * overlap >= percent * col("total"))
        .select(*_LINE_KEYS)
    )


def _get_retained_line_numbers(docs: DataFrame, percent: int) -> DataFrame:
    """Return, for each ``doc_id``, the sorted numbers of the lines with no earlier match."""
    with ScratchSpace(docs.sparkSession, **_PLAIN_PARQUET_OPTIONS) as scratch:
        with _persist_on_disk(_hash_lines(docs)) as lines:
            unique_lines = scratch.store(_deduplicate_exact_lines(lines, percent))
        candidates = _find_candidate_postings(unique_lines, percent, scratch)
        texts = scratch.store(_get_line_texts(docs, candidates))

        earliest = F.min(struct(*_LINE_KEYS, "position", *_BITMAPS)).alias("earliest")
        list_heads = candidates.groupBy("token", "size").agg(earliest)
        list_heads = list_heads.select("token", "size", "earliest.*")
        best_pairs = (
            _find_candidate_pairs(candidates, list_heads, percent)
            .groupBy(*_LINE_KEYS)
            .agg(F.min("partner"))
        )
        initial_matches = scratch.store(
            _verify_candidate_pairs(
                best_pairs.toDF(*_LINE_KEYS, "partner"), texts, percent
            )
        )
        unmatched = candidates.join(
            initial_matches.hint("shuffle_hash"), _LINE_KEYS, "left_anti"
        )
        fallback_matches = _verify_candidate_pairs(
            _find_candidate_pairs(unmatched, candidates, percent).distinct(),
            texts,
            percent,
        )

        duplicates = initial_matches.union(fallback_matches).toDF("doc_id", "gone")
        line_status = unique_lines.select(*_LINE_KEYS).unionByName(
            duplicates, allowMissingColumns=True
        )
        # A document's lines are now spread across partitions, so shuffle before collecting lists.
        line_status = line_status.repartition("doc_id")
        retained = array_except(collect_list("line_no"), collect_list("gone"))
        return materialize(
            line_status.groupBy("doc_id").agg(sort_array(retained).alias("kept"))
        )


def remove_repeated_lines(
    docs: DataFrame, percent: int = 80, count_as: str = "n_removed"
) -> DataFrame:
    """Remove exact and near-duplicate lines, and add the number removed as column ``count_as``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Each line is compared
    as a set of lowercased words, split on spaces, tabs and carriage returns. A line is removed if
    its Jaccard similarity to any earlier line, retained or not, is at least ``percent`` / 100.

    Blank lines are retained, so null and empty texts are unchanged. A document with all its lines
    removed gets an empty text. Lines and texts may have any length. Rows with a null id are
    dropped, and duplicate ids keep the row with the greatest text. All other columns pass through,
    except that an existing ``count_as`` column is replaced. Empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    docs = deduplicate_by_key(docs)
    retained_col = unique_column_name(docs, "_kept")
    lines_col = unique_column_name(docs, "_lines")
    line_numbers = _get_retained_line_numbers(docs, percent).toDF(
        "doc_id", retained_col
    )
    text = array_join(
        transform(retained_col, lambda line_no: get(lines_col, line_no)), "\n"
    )
    text = when(col("text").isNotNull(), text)
    n_removed = coalesce(array_size(lines_col) - array_size(retained_col), lit(0)).cast(
        "long"
    )
    return (
        docs.join(
            line_numbers.hint("shuffle_hash"),
            docs["doc_id"] == line_numbers["doc_id"],
            "left",
        )
        .drop(line_numbers["doc_id"])
        .withColumns(
            {
                lines_col: split("text", "\n"),
                retained_col: coalesce(retained_col, array()),
            }
        )
        .withColumns({"text": text, count_as: n_removed})
        .drop(retained_col, lines_col)
    )
