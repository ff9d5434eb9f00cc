"""N-best encoding of texts with a SentencePiece model, and decoding of token ids.

Subword regularisation trains on alternative segmentations (Kudo, ACL 2018). A path's score is the
sum of the model's scores for its pieces. For a unigram model the best path is therefore the
model's standard encoding. A BPE model scores a piece by its negated merge rank, so its best path
decodes to the same text but may differ from the result of greedy merging.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from presstally.llm.piece_lattice import PieceTrie, best_segmentations
from presstally.llm.tasks import (
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    ship_library,
    slice_batch,
    text_bytes,
)

# SentencePiece conventions: the whitespace marker, the decoded text of the unknown piece, and the
# penalty subtracted from the lowest piece score to score an unknown character.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_SEGMENTATION_SCHEMA = (
    "doc_id long, rank int, score double, ids array<int>, lossless boolean"
)

# Size budget for one batch slice: text bytes multiplied by the number of segmentations requested.
_SLICE_BYTES = 8 << 20


def encode_n_best(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """Return each whole text's ``n`` best segmentations as ``(doc_id, rank, score, ids, lossless)``.

    Ranks start at 1, and ties are ordered deterministically. A text with fewer segmentations
    returns all of them; a null or empty text has one, with no ids and a score of 0. Rows are
    encoded independently, regardless of ``doc_id``. ``lossless`` is true if the ids decode to the
    exact input. It is false if the model normalises the text or lacks one of its characters, or if
    the text contains the whitespace marker.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_bytes(make_valid_utf8("text")).alias("text"),
    )
    encode = partial(_encode_batch, _broadcast_model(docs, model_path), n)
    return map_batches(texts_df, encode, _SEGMENTATION_SCHEMA)


def decode_ids(
    df: DataFrame, model_path: str, ids_col: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode the array column ``ids_col`` into the column ``text``. Null arrays decode to null.

    Control pieces decode to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and byte pieces that form invalid UTF-8 become U+FFFD.
    """
    ship_library(df.sparkSession)
    model = _broadcast_model(df, model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _load_vocabulary(model.value).decode(id_lists)

    decoded = arrow_udf(decode, "binary")(col(ids_col).cast("array<long>"))
    return df.withColumn(text, make_valid_utf8(decoded.cast("string")))


class Vocabulary:
    """Lookup structures for encoding and decoding, built from a serialised SentencePiece model."""

    def __init__(self, serialised: bytes):
        self.model = model = SentencePieceProcessor(model_proto=serialised)
        pieces, byte_ids, decoded_pieces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                decoded_pieces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[decoded_pieces[-1]] = piece_id
            elif model.is_unknown(piece_id):
                decoded_pieces.append(_UNKNOWN_TEXT.encode())
            elif model.is_control(piece_id):
                decoded_pieces.append(b"")
            else:
                decoded_pieces.append(piece.replace(_SPACE_MARK, " ").encode())
                if not model.is_unused(piece_id):
                    pieces[piece.encode()] = (piece_id, model.get_score(piece_id))
        self.index = PieceTrie(
            pieces,
            model.unk_id(),
            min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY,
            [piece_id for _, piece_id in sorted(byte_ids.items())] or None,
        )
        self._spellings = pa.array(decoded_pieces, pa.binary())
        self._adds_space = model.normalize("a").startswith(_SPACE_MARK)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self._spellings))
        _, offsets, data = self._spellings.take(
            np.where(in_vocabulary, ids, self.index.unknown_id)
        ).buffers()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = binary_array(
            data or b"", np.frombuffer(offsets, np.int32, len(ids) + 1)[list_offsets]
        )
        if self._adds_space:
            stripped = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
        return pc.if_else(id_lists.is_valid(), texts, None)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


@lru_cache(maxsize=1)
def _load_vocabulary(serialised: bytes) -> Vocabulary:
    return Vocabulary(serialised)


def _encode_batch(
    model: Broadcast, n: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    vocabulary = _load_vocabulary(model.value)
    for chunk in slice_batch(batch, "text", max(1, _SLICE_BYTES // max(n, 4))):
        texts = [
            vocabulary.model.normalize(text) or b""
            for text in chunk["text"].to_pylist()
        ]
        segmentations = list(best_segmentations(vocabulary.index, texts, n))
        counts = [len(paths) for paths in segmentations]
        doc_indices = np.repeat(np.arange(len(chunk)), counts)
        scores, paths = zip(*(path for paths in segmentations for path in paths))
        ids = list_array(
            np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "rank": (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(counts)[doc_indices]
                    + 1
                ).astype(np.int32),
                "score": np.array(scores),
                "ids": ids,
                "lossless": pc.equal(
                    vocabulary.decode(ids), chunk["text"].take(doc_indices)
                ),
            }
        )
