"""Tokenize documents with a ``tokenizers`` vocabulary and split the token ids into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from presstally.llm.tasks import (
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_batch,
)

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 2_048
_REMEMBERED_WORDS = 600_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` is binary, packed as ``ID_TYPE``.
    A null or empty text produces one piece containing only ``end_id``. Rows are processed
    independently, regardless of ``doc_id``. Set ``by_word`` only if the tokenizer drops whitespace
    and no token spans it; each distinct word is then tokenized once, which is several times faster.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    tokenize = partial(_tokenize_batch, definition, by_word, capacity, end_id)
    return map_batches(texts_df, tokenize, _PIECE_SCHEMA)


class Encoder:
    """A tokenizer for Arrow columns. Both methods return flattened ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text with a single tokenizer call."""
        ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            [*map(len, ids)]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize only uncached words, then concatenate the per-word ids for each text."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        word_starts = lengths_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            word_starts[lengths_to_offsets(word_lists.value_lengths().to_numpy())],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        unused = np.flatnonzero(input_indices < 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, words.take(misses)])
        all_ids = pa.concat_arrays(
            [self._word_ids, *self._tokenize(words.take(misses))]
        )
        # Evict the least recently used words first.
        retained = np.concatenate([hits, cache_indices[misses], unused])[
            :_REMEMBERED_WORDS
        ]
        self._words, self._word_ids = all_words.take(retained), all_ids.take(retained)
        return all_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            yield list_array(
                np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
            )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one shared encoder per Python worker, so its word cache persists across tasks."""
    return Encoder(definition)


def _tokenize_batch(
    definition: Broadcast,
    by_word: bool,
    capacity: int,
    end_id: int,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(definition.value)
    for chunk in slice_batch(batch, "text", _SLICE_BYTES):
        ids, offsets = (encoder.by_word if by_word else encoder.whole)(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        piece_lengths = np.minimum(
            capacity, token_counts[doc_indices] - piece_indices * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": binary_array(
                    ids, lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
                ),
            }
        )
