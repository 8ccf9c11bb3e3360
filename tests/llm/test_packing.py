"""Tests for sequence packing: the sum-of-squares placement rule and lossless token round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from cupel.llm.queries import pack_for_training
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    random_text,
    get_tokenizer_path,
    with_placeholder_columns,
)
from tests.support import assert_same_rows, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's 12,5 İ ΟΔΟΣ é ́a\xa0b\x1cc\x85d e 😀\x00",
    "one<|endoftext|>two <|ENDOFTEXT|>",
    "z" * 20_000,
]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    packer, counts = SumOfSquaresPacker(12), Counter()
    for doc_id, length in enumerate(lengths):
        outcomes = {}
        for level in [0, *(level for level in counts if level + length <= 12)]:
            new_counts = counts - Counter([level]) + Counter([level + length])
            del new_counts[12]
            outcomes[sum(count**2 for count in new_counts.values()), -level] = (
                new_counts
            )
        assert packer.best_level(length) == -min(outcomes)[1]
        packer.add(doc_id, length)
        counts = outcomes[min(outcomes)]


@given(st.lists(st.integers(1, 40), max_size=40), st.sampled_from([0, 0.1, 1]))
def test_finish_preserves_all_tokens_and_respects_max_padding(lengths, max_padding):
    packer = SumOfSquaresPacker(16)
    for doc_id, length in enumerate(lengths):
        packer.add(doc_id, length)
    sequences = packer.finish(max_padding)
    pieces = [piece for sequence in sequences for piece in sequence]
    positions = [
        (doc_id, start + i) for doc_id, start, length in pieces for i in range(length)
    ]
    assert sorted(positions) == [
        (doc_id, i) for doc_id, n in enumerate(lengths) for i in range(n)
    ]
    assert all(
        0 < sum(piece.length for piece in sequence) <= 16 for sequence in sequences
    )
    assert 16 * len(sequences) - sum(lengths) < 16 * max(
        1, max_padding * len(sequences)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(5)
    texts = EDGE_CASE_TEXTS + [
        random_text(rng, rng.randint(1, 150)) for _ in range(400)
    ]
    path = get_tokenizer_path(name)
    docs = documents(spark, texts)
    settings = {"end_id": 1, "capacity": 256, "by_word": by_word, "shard_bytes": 80_000}
    pieces = pack_documents(docs, path, **settings)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 256).collect()
    }

    restored = defaultdict(list)
    sequence_lengths = Counter()
    for piece in pieces.orderBy("doc_id", "start").collect():
        assert piece.start == len(restored[piece.doc_id])
        token_ids = unpack_token_ids(sequences[piece.sequence_id].ids)
        restored[piece.doc_id] += token_ids[piece.offset : piece.offset + piece.length]
        sequence_lengths[piece.sequence_id] += piece.length
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert list(restored.values()) == expected
    assert max(
        sequence_lengths.values()
    ) == 256 and sequence_lengths.total() > 0.99 * 256 * len(sequence_lengths)
    assert_same_rows(pack_documents(docs.repartition(5), path, **settings), pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    token_bytes = (7).to_bytes(4, "little")
    rows = [(0, 0, 4, token_bytes * 4), (1, 0, 3, token_bytes * 3)]
    pieces = create_df(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    sequences = sorted(assemble_sequences(pieces, 8, pad_id=9).collect())
    assert [unpack_token_ids(row.ids) for row in sequences] == [
        [7] * 4,
        [7] * 3 + [9] * 5,
    ]


def test_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a"), (1, None), (1, None), (2, "")]
    docs = with_placeholder_columns(
        create_df(spark, DOCS_SCHEMA, rows), "ids", "shard", "start", "place"
    )
    eos_bytes = (1).to_bytes(4, "little")
    expected = [
        (doc_id, 0, 1, zlib.crc32(eos_bytes), 1, 0, doc_id - 1, eos_bytes)
        for doc_id in (1, 2)
    ]
    assert_same_rows(pack_for_training(docs), expected)


def test_empty_input(spark):
    assert pack_for_training(documents(spark, [])).collect() == []
