"""Token ids of whole texts, from a file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cupel.llm import arrays

ID_BYTES = 4

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256


class TokenEncoder:
    """Turns texts into all their ids, and the offsets of the texts among those."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids
            for text in arrays.decode_strings(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), arrays.lengths_to_offsets(
            list(map(len, ids))
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same, encoding only the words that are not remembered from earlier texts."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().cast(pa.binary()).dictionary_encode()
        # The slice's words are fewer than the remembered ones, so they make the hash table.
        in_slice = pc.index_in(self._words, words.dictionary)
        places = np.full(len(words.dictionary), -1)
        places[in_slice.drop_null()] = np.flatnonzero(in_slice.is_valid())
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        self._remember(words.dictionary.take(new))
        ids, word_offsets = arrays.unlist(self._ids.take(places).take(words.indices))
        return ids, word_offsets[split.offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _remember(self, words: pa.Array) -> None:
        lists = [self._ids]
        for some in batched(arrays.decode_strings(words), _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(some) + 1))
            lists.append(arrays.to_list_array(np.array(encoded.ids, "<u4"), offsets))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(lists)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool
) -> DataFrame:
    """``(doc_id, ids)``: each text's token ids and then ``end_id``, as little-endian uint32.

    ``by_word`` is for tokenizers that drop white space and never merge across it. Each distinct
    word is then encoded only once, which gives the same ids several times faster.
    """
    # A worker keeps its copy of a broadcast from task to task, and with it the encoder's words.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = TokenEncoder(shared.value["definition"])
        encoder = shared.value["encoder"]
        for rows in arrays.slice_text_batches(batches, 3 * arrays.SLICE_BYTES):
            ids, offsets = (encoder.by_word if by_word else encoder.whole)(rows["text"])
            ended = np.insert(ids, offsets[1:], end_id)
            parts = np.split(ended, (offsets + np.arange(len(offsets)))[1:-1])
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "ids": [p.tobytes() for p in parts]}
            )

    return docs.mapInArrow(encode, "doc_id long, ids binary")
