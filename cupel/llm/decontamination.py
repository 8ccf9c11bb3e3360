"""Detect benchmark contamination in documents by exact and fuzzy substring matching.

If an item occurs with at most k edits and is split into k + 1 seeds, at least one seed matches
exactly. An Aho-Corasick automaton finds all seed hits in a single scan, and the surrounding text is
verified with Myers' bit-parallel edit distance (JACM 1999). Short seeds often match by chance, so
each hit must first extend to its segment, a few adjacent seeds that fit in one machine word
(Navarro and Baeza-Yates, "Very fast and simple approximate string matching", 1999). This filter has
no false negatives either, because at least one segment has fewer edits than seeds.

A document may quote only part of an item, or deduplication may have removed some of its lines, so
the same scan can also search for an item's lines and word n-grams. Fuzzy matching would give false
positives for short items, so they must match exactly and on word boundaries.

The benchmark is broadcast, so the documents are never shuffled.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from cupel.llm import arrays
from cupel.llm.corpus import unique_column_name
from cupel.storage import materialize

# Approximate characters of items and parts indexed per pass. Larger benchmarks take more passes.
SHARD_CHARS = 4_000_000
# Word n-gram size for partial matches, long enough to make chance matches unlikely.
PART_WORDS = 13

_WORD_BITS = 64
_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 1 << 14
_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int64()}))
_UNSPACED_SCRIPTS = re.compile(r"\b(CJK|HIRAGANA|KATAKANA|THAI|LAO|KHMER|MYANMAR)\b")


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def extract_item_parts(item: str, min_chars: int) -> list[str]:
    """Return the normalized ``PART_WORDS``-word n-grams and lines of at least ``min_chars``."""
    words = normalized(item).split()
    ngrams = (
        " ".join(words[i : i + PART_WORDS]) for i in range(len(words) - PART_WORDS + 1)
    )
    lines = (
        line for line in map(normalized, item.splitlines()) if len(line) >= min_chars
    )
    return sorted({*ngrams, *lines} - {normalized(item)})


def _myers_step(match_mask, v_pos, v_neg, last_bit):
    """Advance Myers' recurrence by one text character, on integers or integer arrays.

    Return the new positive and negative vertical deltas and the change in edit distance.
    """
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    delta = 1 * (h_pos & last_bit != 0) - 1 * (h_neg & last_bit != 0)
    h_pos, h_neg = h_pos << 1, h_neg << 1
    return h_neg | ~(diag_zero | h_pos), h_pos & diag_zero, delta


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of the text."""
    char_masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    all_bits = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_pos, v_neg = all_bits, 0
    min_distance = distance = len(pattern)
    for char in text:
        v_pos, v_neg, delta = _myers_step(char_masks[char], v_pos, v_neg, last_bit)
        v_pos = v_pos & all_bits
        v_neg = v_neg & all_bits
        distance = distance + delta
        min_distance = min(min_distance, distance)
    return min_distance


def _is_word_char(char: str) -> bool:
    """Check for a letter, mark or digit, excluding scripts written without spaces between words."""
    unspaced_script = _UNSPACED_SCRIPTS.search(unicodedata.name(char, ""))
    return unicodedata.category(char)[0] in "LMN" and not unspaced_script


def _is_word_boundary(text: str, pos: int) -> bool:
    return not (
        0 < pos < len(text)
        and _is_word_char(text[pos - 1])
        and _is_word_char(text[pos])
    )


class ExactMatchIndex:
    """Aho-Corasick index for matching non-empty items exactly and on word boundaries."""

    def __init__(self, items: Sequence[tuple[int, str]]) -> None:
        self._ids = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            self._ids[text].append(item_id)
            self._automaton.add_word(text, text)
        self._automaton.make_automaton()

    def ids_in(self, text: str) -> list[int]:
        if not self._ids:
            return []
        matched_items = {
            item
            for last_pos, item in self._automaton.iter(text)
            if _is_word_boundary(text, last_pos + 1)
            and _is_word_boundary(text, last_pos + 1 - len(item))
        }
        return [item_id for item in matched_items for item_id in self._ids[item]]


class FuzzyMatchIndex:
    """Seed-and-extend index for fuzzy matching of benchmark items against batches of texts."""

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        percent: int,
        parts: Sequence[tuple[int, str]] = (),
        short_items: Sequence[tuple[int, str]] = (),
    ) -> None:
        self._exact = ExactMatchIndex(short_items)
        self._n_whole = len(items)
        self._items = [
            (item_id, text, len(text) * percent // 100)
            for item_id, text in chain(items, parts)
        ]
        seed_postings = defaultdict(list)
        segments = []
        masks = []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            seed_offsets = np.arange(max_edits + 2) * len(text) // (max_edits + 1)
            seeds_per_segment = max(_WORD_BITS // np.diff(seed_offsets).max(), 1)
            for seed_indices in np.array_split(
                np.arange(max_edits + 1), max_edits // seeds_per_segment + 1
            ):
                start = seed_offsets[seed_indices[0]]
                for i in seed_indices:
                    posting = len(segments), seed_offsets[i + 1] - 1 - start
                    seed_postings[text[seed_offsets[i] : seed_offsets[i + 1]]].append(
                        posting
                    )
                symbols = self._symbols(
                    text[start : seed_offsets[seed_indices[-1] + 1]][:_WORD_BITS]
                )
                masks.append(np.zeros(_ALPHABET_SIZE, np.uint64))
                np.add.at(
                    masks[-1], symbols, 1 << np.arange(len(symbols), dtype=np.uint64)
                )
                segments.append((item_idx, start, len(symbols), len(seed_indices) - 1))

        self._segments = np.array(segments)
        self._masks = np.array(masks, np.uint64).ravel()
        self._uses = np.array(list(chain.from_iterable(seed_postings.values())))
        self._n_uses = np.array([len(postings) for postings in seed_postings.values()])
        self._first_use = arrays.lengths_to_offsets(self._n_uses)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(seed_postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()

    @staticmethod
    def _symbols(text: str) -> np.ndarray:
        """Map characters to a reduced alphabet. Collisions can only lower the edit distance."""
        return (arrays.to_code_points(text) % _ALPHABET_SIZE).astype(np.uint8)

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of segment ids with a seed hit, and their implied starts in the text."""
        hit_stream = chain.from_iterable(self._automaton.iter(text))
        while len(
            hits := np.fromiter(islice(hit_stream, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            hits = hits.reshape(-1, 2)
            chunk_ids = np.cumsum(self._n_uses[hits[:, 1]]) // (2 * _HIT_BATCH_SIZE)
            for chunk in np.split(hits, arrays.find_run_offsets(chunk_ids)[1:-1]):
                ends, seed_ids = chunk.T
                n_postings = self._n_uses[seed_ids]
                segment_ids, seed_ends = self._uses[
                    arrays.concat_ranges(self._first_use[seed_ids], n_postings)
                ].T
                yield segment_ids, np.repeat(ends, n_postings) - seed_ends

    def _extends(
        self, symbols: np.ndarray, segment_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each segment matches near its start with fewer edits than it has seeds."""
        _, _, lengths, max_edits = self._segments[segment_ids].T
        last_bit = 1 << (lengths - 1).astype(np.uint64)
        v_neg = np.zeros(len(segment_ids), np.uint64)
        v_pos = ~v_neg
        distance = lengths
        min_distance = lengths
        scan_starts = starts - max_edits
        mask_offsets = segment_ids * _ALPHABET_SIZE
        for step in range((lengths + 2 * max_edits).max()):
            match_mask = self._masks[
                mask_offsets + symbols.take(scan_starts + step, mode="clip")
            ]
            v_pos, v_neg, delta = _myers_step(match_mask, v_pos, v_neg, last_bit)
            distance = distance + delta
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits

    def _windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield candidate match windows as ``(item index, start, end)``, merging overlaps."""
        if not self._items:
            return
        symbols = self._symbols(text)
        starts_by_item = defaultdict(set)
        for segment_ids, starts in self._hits(text):
            is_match = self._extends(symbols, segment_ids, starts)
            item_indices, segment_offsets, _, _ = self._segments[
                segment_ids[is_match]
            ].T
            for item_idx, start in zip(
                item_indices.tolist(), (starts[is_match] - segment_offsets).tolist()
            ):
                starts_by_item[item_idx].add(start)
        for item_idx, starts in sorted(starts_by_item.items()):
            _, pattern, max_edits = self._items[item_idx]
            starts = np.array(sorted(starts)) - max_edits
            width = len(pattern) + 2 * max_edits
            for overlapping_starts in np.split(
                starts, np.flatnonzero(np.diff(starts) > width) + 1
            ):
                yield item_idx, max(overlapping_starts[0], 0), overlapping_starts[
                    -1
                ] + width

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's matched items and minimum edit distances (null if only partial)."""
        docs = [normalized(text) for text in arrays.decode_strings(texts)]
        doc_starts = arrays.lengths_to_offsets([len(doc) + 1 for doc in docs])[:-1]
        doc_matches = [dict.fromkeys(self._exact.ids_in(doc), 0) for doc in docs]
        # Full items come first, so parts are verified only for items that have not matched yet.
        for item_idx, start, end in self._windows("\n".join(docs)):
            item_id, pattern, max_edits = self._items[item_idx]
            first, last = np.searchsorted(doc_starts, [start, end], side="right")
            for doc_idx in range(first - 1, last):
                window = docs[doc_idx][
                    max(start - doc_starts[doc_idx], 0) : end - doc_starts[doc_idx]
                ]
                if item_idx >= self._n_whole:
                    if (
                        item_id not in doc_matches[doc_idx]
                        and min_substring_edit_distance(pattern, window) <= max_edits
                    ):
                        doc_matches[doc_idx][item_id] = None
                elif (
                    distance := min_substring_edit_distance(pattern, window)
                ) <= max_edits:
                    doc_matches[doc_idx][item_id] = min(
                        distance, doc_matches[doc_idx].get(item_id, distance)
                    )
        return pa.array(
            [list(matches.items()) for matches in doc_matches], _MATCHES_TYPE
        )


def _match_benchmark_shard(
    shard: DataFrame, percent: int, min_chars: int, partial: bool
) -> Column:
    result_type = "array<struct<item_id: long, distance: long>>"
    rows = shard.collect()
    items = [(item_id, normalized(text)) for item_id, text in rows]
    short_items = [item for item in items if 0 < len(item[1]) < min_chars]
    items = [item for item in items if len(item[1]) >= min_chars]
    if not items and not short_items:
        return array().cast(result_type)
    parts = []
    if partial:
        parts = [
            (item_id, part)
            for item_id, text in rows
            for part in extract_item_parts(text, min_chars)
        ]
    broadcast_args = shard.sparkSession.sparkContext.broadcast(
        (items, percent, parts, short_items)
    )
    return arrays.apply_text_udf(
        col("text"), lambda: FuzzyMatchIndex(*broadcast_args.value).search, result_type
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 10,
    min_chars: int = 20,
    name: str = "matches",
    shard_chars: int = SHARD_CHARS,
    partial: bool = False,
) -> DataFrame:
    """Add column ``name`` with the sorted ``(item_id, distance)`` benchmark matches in ``text``.

    Both sides are lowercased and their whitespace is collapsed. An item matches if its edit
    distance to a substring of the text is at most ``percent`` percent of its length, rounded down.
    Items shorter than ``min_chars`` must match exactly and on word boundaries. Null and blank
    items never match.

    With ``partial``, an item also matches if any of its ``PART_WORDS``-word n-grams, or any line of
    at least ``min_chars``, matches at the same edit rate. The distance always refers to the full
    item and is null if the match is only partial.

    Each row is searched independently and in full, regardless of its id or any duplicates. Null or
    empty text has no matches. Benchmark rows are deduplicated, and an empty benchmark gives no
    matches. Other columns are preserved, but an existing ``name`` column is overwritten.
    """
    if not 0 <= percent < 50 or min_chars < 1:
        raise ValueError(
            "percent must lie between 0 and 49, and min_chars must be positive"
        )
    items = benchmark.select(col("item_id").cast("long"), "text")
    items = items.filter(length("text") > 0).distinct()
    expansion_factor = (
        PART_WORDS + 2 if partial else 1
    )  # A word is indexed in its n-grams, line and item.
    n_shards = (
        expansion_factor
        * (items.agg(F.sum(length("text"))).first()[0] or 0)
        // shard_chars
        + 1
    )
    for shard_idx in range(n_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_idx
        )
        matches = _match_benchmark_shard(shard, percent, min_chars, partial)
        if (
            shard_idx
        ):  # Materialize between passes so that a task holds only one index at a time.
            docs = materialize(docs)
            matches = concat(name, matches)
        docs = docs.withColumn(name, sort_array(matches))
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, percent: int = 10, min_chars: int = 20
) -> DataFrame:
    """Drop rows in which :func:`with_benchmark_matches` finds a full or partial match.

    All input columns are preserved.
    """
    matches_col = unique_column_name(docs, "matches")
    annotated_docs = with_benchmark_matches(
        docs, benchmark, percent, min_chars, name=matches_col, partial=True
    )
    return annotated_docs.filter(size(matches_col) == 0).drop(matches_col)
