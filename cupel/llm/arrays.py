"""Whole-batch array routines for the operators that run NumPy inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    begins = np.ones(len(ordered) + 1, bool)
    begins[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(begins)


def distinct_in_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each run's distinct values in ascending order, and the offsets of the shortened runs."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    first = np.ones(len(values) + 1, bool)
    first[1:-1] = values[1:] != values[:-1]
    first[offsets] = True
    return values[first[:-1]], lengths_to_offsets(first[:-1])[offsets]


def unlist(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists as all their values, and the offsets of the rows."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``slice_bytes`` of ``text``.

    The arrays made from a text are many times its size; this keeps them small and in the cache.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    text: Column,
    prepare: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """A value for each text, from a function on slices of texts that each task prepares once."""

    @arrow_udf(result_type)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for rows in slice_text_batches(
            pa.record_batch({"text": column}) for column in columns
        ):
            yield function(rows["text"])

    return apply(text)


def _to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def decode_strings(texts: pa.Array) -> list[str]:
    """The texts with null as empty, and invalid UTF-8 replaced rather than refused."""
    return [text.decode(errors="replace") for text in _to_utf8_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class WordSpans(NamedTuple):
    """The words of a batch of texts, as spans of the texts' UTF-8 bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: (
        np.ndarray
    )  # Text number i has the words from offsets[i] to offsets[i + 1].

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split at any of the ``separators``, which include the space. Null has no words."""
        encoded = _to_utf8_bytes(texts)
        joined = b" ".join([b"", *encoded, b" " * 8])
        in_word = joined.translate(bytes(byte not in separators for byte in range(256)))
        edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool))) + 1
        starts, ends = edges[::2], edges[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        data = np.frombuffer(joined, np.uint8)
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_starts))

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Spans of one to eight bytes, each as a number."""
        at_any_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return at_any_byte[starts] << np.uint64(64 - 8 * lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, however long."""
        hashes = mix64(self.read(self.starts, np.minimum(self.lengths, 8)))
        longer = np.flatnonzero(self.lengths > 8)
        chunks = (self.lengths[longer] - 1) // 8
        word = np.repeat(longer, chunks)
        skipped = 8 * concat_ranges(1, chunks)
        rest = self.read(
            self.starts[word] + skipped, np.minimum(self.lengths[word] - skipped, 8)
        )
        np.add.at(hashes, word, mix64(mix64(rest) + skipped.astype(np.uint64)))
        return mix64(hashes + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64)
