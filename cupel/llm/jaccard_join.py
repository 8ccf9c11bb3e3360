"""Exact, size-aware Jaccard similarity self-join on word shingles.

The join uses prefix filtering: with tokens sorted by ascending frequency, two similar sets share
one token within a short prefix, and two if the prefix is one token longer. Small sets enumerate the
token pairs in that prefix and use them as highly selective join keys. Large sets have too many
pairs, so they scan single-token posting lists instead. The size boundary between the two minimizes
the total estimated cost (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", SIGMOD 2018).

Document pairs are never materialized as rows. Documents with the same size and shared shingles are
collapsed into one weighted set. Posting lists with the same minimum set id are searched as a group,
so a set is shuffled once for all the lists it shares with its near-duplicates. Skewed groups are
split into tiles of bounded size, and each tile emits only a count and one edge per set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cupel.llm import arrays, shingles
from cupel.llm.corpus import deduplicate_by_key
from cupel.operators.components import connected_components
from cupel.operators.skew import join_large_lookup
from cupel.storage import ScratchSpace, materialize

# Cost of shuffling one enumerated token pair as a row, measured in posting list entries scanned.
SUBSET_COST = 500
# Target set count and approximate token limit per block. A tile is a pair of blocks.
BLOCK_SETS, BLOCK_TOKENS = 256, 1 << 19
# A set is replicated once per block in its group, so beyond _FEW_BLOCKS the blocks grow instead.
_FEW_BLOCKS, _MAX_BLOCK_GROWTH = 16, 8


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return (sizes * percent + 99) // 100


def _uses_single_token_search(
    sizes: np.ndarray, percent: int, boundary: int
) -> np.ndarray:
    """Flag sets that probe by single tokens: large sets and those needing an overlap of one."""
    return (sizes >= boundary) | (_min_overlap(sizes, percent) < 2)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash token pairs to negative join keys, which cannot collide with single-token keys."""
    hashes = arrays.mix64(arrays.mix64(first.view(np.uint64)) + second.view(np.uint64))
    return ~(hashes >> 1).view(np.int64)


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the power-of-two set size below which enumerating pairs is cheaper than scanning."""
    prefix_length = (size("tokens") - ceil(col("size") * percent / 100) + 1).cast("int")
    scan_cost = aggregate(
        F.slice("tokens", 1, prefix_length),
        lit(0.0),
        lambda acc, token: acc + F.pow(2, shiftright(token, shingles.HASH_BITS)),
    )
    savings = scan_cost - SUBSET_COST / 2 * prefix_length * (prefix_length + 1)
    savings_by_size = sets.groupBy(floor(log2("size"))).agg(F.sum(savings))
    total_savings, candidates = 0.0, [(0.0, 1)]
    for log2_size, bucket_savings in sorted(savings_by_size.collect()):
        total_savings += bucket_savings
        candidates.append((total_savings, 2 << log2_size))
    return max(candidates)[1]


def _generate_postings(
    batches: Iterable[pa.RecordBatch], percent: int, boundary: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's inverted index keys, with ``searches`` marking those it also probes."""
    for batch in batches:
        tokens, offsets = arrays.unlist(batch["tokens"])
        set_ids = batch["set_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        prefix_lengths = np.diff(offsets) - _min_overlap(sizes, percent) + 1
        uses_single_token = _uses_single_token_search(sizes, percent, boundary)

        prefixes = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
        keys = arrays.to_list_array(prefixes, arrays.lengths_to_offsets(prefix_lengths))
        yield pa.record_batch(
            {"set_id": set_ids, "searches": uses_single_token, "keys": keys}
        )

        for row in np.flatnonzero(sizes < boundary):
            prefix = tokens[offsets[row] : offsets[row + 1]][: prefix_lengths[row] + 1]
            first, second = np.triu_indices(len(prefix), 1)
            keys = arrays.to_list_array(
                _pair_keys(prefix[first], prefix[second]), [0, len(first)]
            )
            indices = [row]
            yield pa.record_batch(
                {
                    "set_id": set_ids[indices],
                    "searches": ~uses_single_token[indices],
                    "keys": keys,
                }
            )


def _group_posting_lists(
    sets: DataFrame, percent: int, boundary: int, scratch: ScratchSpace
) -> DataFrame:
    """Group posting lists by their minimum set id (``head``), returning ``(head, set_id, keys)``.

    Lists that have a single entry or are never probed are dropped.
    """
    postings = scratch.store(
        sets.select("set_id", "size", "tokens").mapInArrow(
            partial(_generate_postings, percent=percent, boundary=boundary),
            "set_id long, searches boolean, keys array<long>",
        )
    ).select("set_id", "searches", explode("keys").alias("key"))
    list_heads = scratch.store(
        postings.groupBy("key")
        .agg(
            F.min("set_id").alias("head"),
            ((count("*") > 1) & F.max("searches")).alias("worthwhile"),
        )
        .filter("worthwhile")
        .select("key", "head")
    )
    candidate_postings = join_large_lookup(postings, list_heads, ["key"], "inner")
    return candidate_postings.groupBy("head", "set_id").agg(
        collect_list("key").alias("keys")
    )


def _build_tiles(
    groups: DataFrame, sets: DataFrame, sets_per_block: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each group into blocks and replicate sets to their ``(low, high)`` tiles."""
    blocks_by_count = count("*") / sets_per_block
    blocks_by_count = greatest(
        least(blocks_by_count, lit(_FEW_BLOCKS)), blocks_by_count / _MAX_BLOCK_GROWTH
    )
    n_blocks = ceil(
        least(greatest(blocks_by_count, F.sum("size") / BLOCK_TOKENS), count("*") / 2)
    )
    skewed_groups = scratch.store(
        groups.join(sets, "set_id")
        .groupBy("head")
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    return (
        join_large_lookup(groups, skewed_groups, ["head"])
        .fillna({"n_blocks": 1})
        .join(sets, "set_id")
        .withColumn("block", pmod(xxhash64("set_id"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            "head",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            *("block", "set_id", "size", "copies", "keys", "tokens"),
        )
    )


def _build_token_bitsets(token_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of tokens shared by multiple sets, and a bitset for each set."""
    tokens, offsets = arrays.unlist(token_lists)
    unique_tokens, inverse, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    vocabulary = unique_tokens[counts > 1]
    is_shared = counts[inverse] > 1
    rows = arrays.offsets_to_run_ids(offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bitsets = np.zeros((len(offsets) - 1, len(vocabulary) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + columns // 64,
        1 << np.uint64(columns % 64),
    )
    return vocabulary, bitsets


def _pop_lowest_bit(bitsets: np.ndarray) -> np.ndarray:
    """Clear the lowest set bit of each row in place and return its position."""
    word_idx = np.arange(len(bitsets)), (bitsets != 0).argmax(axis=1)
    positions = (
        64 * word_idx[1]
        + np.bitwise_count(bitsets[word_idx] ^ (bitsets[word_idx] - 1))
        - 1
    )
    bitsets[word_idx] &= bitsets[word_idx] - 1
    return positions


def _find_similar_pairs(
    tile: pa.Table, percent: int, boundary: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, similar earlier rows)`` as indices into a tile, which must be sorted by size.

    A pair can occur in several groups, so it counts only in the group with its first common key.
    """
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_diagonal_tile = tile["low"][0] == tile["high"][0]
    uses_single_token = _uses_single_token_search(sizes, percent, boundary)
    vocabulary, bitsets = _build_token_bitsets(tile["tokens"])

    keys, offsets = arrays.unlist(tile["keys"])
    order = np.argsort(keys, kind="stable")
    postings = arrays.offsets_to_run_ids(offsets)[order]
    list_starts = np.searchsorted(keys[order], keys)
    n_preceding = np.argsort(order) - list_starts

    for row in range(1, len(tile)):
        key_indices = np.arange(offsets[row], offsets[row + 1])
        key_indices = key_indices[(keys[key_indices] >= 0) == uses_single_token[row]]
        hit_counts = np.bincount(
            postings[
                arrays.concat_ranges(list_starts[key_indices], n_preceding[key_indices])
            ]
        )
        candidates = np.flatnonzero(hit_counts)
        candidates = candidates[is_diagonal_tile | (blocks[candidates] != blocks[row])]
        intersections = bitsets[candidates] & bitsets[row]
        overlap = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        is_similar = 100 * overlap >= percent * (
            sizes[row] + sizes[candidates] - overlap
        )
        if is_similar.any():
            intersections = intersections[is_similar]
            first_key = vocabulary[_pop_lowest_bit(intersections)]
            if not uses_single_token[row]:
                first_key = _pair_keys(
                    first_key, vocabulary[_pop_lowest_bit(intersections)]
                )
            yield row, candidates[is_similar][np.isin(first_key, keys[key_indices])]


def _search_tiles(tiles: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return each matched set's ``n_links`` and minimum reachable set id within each tile."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
        set_ids = tile["set_id"].to_numpy()
        doc_counts = tile["copies"].to_numpy()
        roots = set_ids.copy()
        n_links = np.zeros(len(set_ids), np.int64)
        for row, similar_rows in _find_similar_pairs(tile, percent, boundary):
            n_links[row] += doc_counts[similar_rows].sum()
            n_links[similar_rows] += doc_counts[row]
            roots_to_merge = np.unique(roots[np.append(similar_rows, row)])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    by_tile = tiles.groupBy("head", "low", "high")
    return by_tile.applyInArrow(summarize_tile, "set_id long, root long, n_links long")


def _build_clusters(
    sets: DataFrame, edges: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(digest, component_id, n_links)`` for sets whose documents have a near-duplicate."""
    components = connected_components(edges.select("set_id", "root").toDF("a", "b"))
    min_ids = scratch.store(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    set_components = join_large_lookup(
        components.toDF("set_id", "component"), min_ids, ["component"]
    )
    inter_set_links = edges.groupBy("set_id").agg(F.sum("n_links").alias("outward"))

    # Documents in the same set differ in their unique shingles, so they may miss the threshold.
    meets_threshold = (100 + percent) * col("n_shared") >= 2 * percent * col("size")
    intra_set_links = when(meets_threshold, col("copies") - 1).otherwise(0)
    return (
        sets.join(set_components, "set_id", "left")
        .join(inter_set_links, "set_id", "left")
        .select(
            "digest",
            coalesce("least", "set_id").alias("component_id"),
            (intra_set_links + coalesce("outward", lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    sets_per_block: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster documents, returning ``(doc_id, n_shingles, component_id, n_links)`` for each.

    A document is represented by its distinct shingles of ``width`` words, split on ASCII whitespace
    with A to Z lowercased; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent. ``component_id`` is the minimum id in the
    connected component, and ``n_links`` counts the directly linked documents. Shingles are compared
    by 56-bit hash. ``boundary`` (chosen by estimated cost by default) and ``sets_per_block`` affect
    only performance.

    Null or blank text has no shingles or links, and long text is never truncated. Rows with a null
    id are dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty input
    gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width must be positive, and percent must lie between 1 and 100"
        )
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        shingle_stats = scratch.store(shingles.compute_shingle_stats(docs, width))
        digest = struct(xxhash64("size", "tokens"), xxhash64("tokens", "size"))
        doc_tokens = shingles.find_shared_tokens(docs, shingle_stats, width, percent)
        doc_tokens = scratch.store(doc_tokens.withColumn("digest", digest))
        sets = scratch.store(
            doc_tokens.groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                F.first("tokens").alias("tokens"),
            )
            .withColumn("n_shared", size("tokens").cast("long"))
        )

        boundary = boundary or choose_size_boundary(sets, percent)
        groups = scratch.store(_group_posting_lists(sets, percent, boundary, scratch))
        edges = scratch.store(
            _search_tiles(
                _build_tiles(groups, sets, sets_per_block, scratch), percent, boundary
            )
        )
        clusters = scratch.store(_build_clusters(sets, edges, percent, scratch))

        clustered_docs = join_large_lookup(
            doc_tokens.select("doc_id", "digest"), clusters, ["digest"], "inner"
        )
        shingle_counts = (
            shingle_stats.filter("is_doc")
            .select("key", "n")
            .toDF("doc_id", "n_shingles")
        )
        return materialize(
            shingle_counts.join(clustered_docs, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row of each :func:`cluster_near_duplicates` cluster, with all columns."""
    docs = deduplicate_by_key(docs)
    clusters = cluster_near_duplicates(docs, width, percent)
    duplicates = clusters.filter("doc_id != component_id").select("doc_id")
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
