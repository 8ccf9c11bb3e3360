"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The packer counts its open sequences by fill level and places each document to minimize the sum of
the squared counts (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm
for bin packing", JACM 2006). This keeps gaps of many sizes available, so most later documents find
an exact fit.

Documents are hash-partitioned by id into shards of bounded size, and each shard is packed online in
id order. The result is therefore independent of input partitioning and task retries.
"""

from __future__ import annotations

from collections import defaultdict, deque
from itertools import chain
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cupel.llm.corpus import deduplicate_by_key, estimate_text_bytes
from cupel.llm.tokens import ID_BYTES, tokenize
from cupel.operators.skew import repartition_for_parallelism

SHARD_BYTES = 8 << 20

_ROW_BYTES = 64
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A contiguous range of tokens from the document at index ``doc``."""

    doc: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer that places documents into sequences of at most ``capacity`` tokens."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the best fill level for ``length`` more tokens, or 0 to start a new sequence.

        Ties are broken in favor of the fullest sequence.
        """
        source_counts = self.counts[: self.capacity + 1 - length]
        target_counts = self.counts[length:]
        source_delta = 1 - 2 * source_counts
        target_delta = 1 + 2 * target_counts
        source_delta[0] = target_delta[-1] = (
            0  # The sum excludes empty and full sequences.
        )
        cost_delta = np.where(
            source_counts > 0, source_delta + target_delta, np.iinfo(np.int64).max
        )
        cost_delta[0] = target_delta[0]
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, doc_idx: int, n_tokens: int) -> None:
        """Add a document. If it exceeds ``capacity``, it fills whole sequences first."""
        for start in range(0, n_tokens, self.capacity):
            length = min(self.capacity, n_tokens - start)
            level = self.best_level(length)
            sequence = self._at_level[level].pop() if level else []
            sequence.append(Piece(doc_idx, start, length))
            self._at_level[level + length].append(sequence)
            self.counts[level] -= level > 0
            self.counts[level + length] += 1

    def finish(self, max_padding: float) -> list[list[Piece]]:
        """Split the emptiest sequences to fill the largest gaps, then return all sequences.

        Splitting stops once the padding fraction is below ``max_padding``, or the total padding is
        less than one sequence.
        """
        full = self._at_level.pop(self.capacity, [])
        open_sequences = deque(
            chain.from_iterable(map(self._at_level.get, sorted(self._at_level)))
        )
        padding = sum(map(self._room, open_sequences))
        while padding >= self.capacity * max(
            1, max_padding * (len(full) + len(open_sequences))
        ):
            source = open_sequences.popleft()
            while source:
                doc_idx, start, length = source.pop()
                free_space = self._room(open_sequences[0])
                open_sequences[0].append(Piece(doc_idx, start, min(length, free_space)))
                if length >= free_space:
                    full.append(open_sequences.popleft())
                if length > free_space:
                    source.append(
                        Piece(doc_idx, start + free_space, length - free_space)
                    )
            padding -= self.capacity
        return [*full, *open_sequences]

    def _room(self, sequence: list[Piece]) -> int:
        return self.capacity - sum(piece.length for piece in sequence)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
    by_word: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    encoded in ``ids`` as in :func:`tokenize`. It is placed at ``offset`` in ``sequence_id``;
    sequence ids are unique but not consecutive. Documents are split only if they exceed
    ``capacity``, or at the end of a shard to reduce its padding fraction to ``max_padding``.

    A null or empty text produces only ``end_id``, and texts are never truncated. Rows with a null
    id are dropped, and duplicate ids keep the row with the greatest text. Other columns are
    ignored. Empty input produces empty output.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    n_shards = estimate_text_bytes(docs, per_row=_ROW_BYTES) // shard_bytes + 1

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        encoded_docs = shard["ids"].to_pylist()
        n_tokens = np.array([len(ids) // ID_BYTES for ids in encoded_docs])
        packer = SumOfSquaresPacker(capacity)
        for doc_idx, length in enumerate(n_tokens.tolist()):
            packer.add(doc_idx, length)

        placements, ids = [], []
        for sequence_idx, sequence in enumerate(packer.finish(max_padding)):
            offset = 0
            for doc_idx, start, length in sequence:
                placements.append((doc_idx, start, length, sequence_idx, offset))
                ids.append(
                    encoded_docs[doc_idx][
                        ID_BYTES * start : ID_BYTES * (start + length)
                    ]
                )
                offset += length
        doc_indices, starts, lengths, sequence_indices, offsets = np.array(placements).T
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": n_tokens[doc_indices],
                "sequence_id": sequence_indices * n_shards + key[0].as_py(),
                "offset": offsets,
                "ids": ids,
            }
        )

    return (
        tokenize(repartition_for_parallelism(docs), tokenizer_path, end_id, by_word)
        .withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{_PIECES_SCHEMA}, ids binary")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows padded to ``capacity`` tokens.

    Sequences whose length is a power of two are not padded.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            ordered_ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
    )
    padded = rpad("ids", capacity * ID_BYTES, lit(pack("<I", pad_id)))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )
