"""Passage deduplication using sliding sentence spans (based on Raffel et al., JMLR 2020).

Each span of consecutive sentences is hashed, occurrences of each hash are ranked by corpus
position, and sentences covered by any later occurrence are removed. That shuffle carries only
hashes and offsets; texts are shuffled once, to join them with the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    rank,
    when,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from presstally.llm.documents import (
    DOCUMENT_KEY,
    join_decisions,
    document_key,
    unpack_row,
)
from presstally.llm.tasks import (
    map_batches,
    lengths_to_offsets,
    slice_batch,
    text_bytes,
)
from presstally.workspace import materialize

# A sentence ends at terminal punctuation before whitespace, a full-width terminator or a newline.
_SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())

# Sentences with more words than this are split into clauses. Otherwise a duplicate passage in the
# middle of a run-on sentence could go undetected.
_MAX_SENTENCE_WORDS = 30
_CLAUSE_END = re.compile(rb"[,;:]\s+")

# Clauses that are still too long (e.g. transcripts) are split at least once per this many words.
# All copies of a 50-word passage then share chunks totalling over 30 words, regardless of context.
_PIECE_WORDS = 10
_WORD = re.compile(rb"\s*\S+\s*")

# The key holds 96 bits of the span hash, so collisions are unlikely even with trillions of spans.
_SPAN_KEY = ("span_high", "span_low")
_DIGEST = np.dtype([("span_high", "<i8"), ("span_low", "<i4"), ("unused", "<i4")])
_SPAN_SCHEMA = "doc_id long, text_hash long, span_high long, span_low int, first int, count int, seen boolean"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths for a repeated sentence span to count as a duplicate.

    A span needs ``sentences`` sentences and ``words`` words, so "Yes. No. Maybe." may repeat. A
    span of at least ``long_words`` words qualifies regardless of its sentence count.

    A span with enough sentences but too few words is extended with context to ``long_words`` words
    for matching. It is always detected inside a duplicate passage of ``passage_words`` words.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.sentences < 1 or self.long_words < 1:
            raise ValueError("a span holds at least one sentence and one word")

    def spans(self, word_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the shortest qualifying spans that start or end at each sentence.

        Together these cover every sentence of every longer qualifying span.
        """
        size = len(word_counts)
        index = np.arange(size)
        starts = np.concatenate([index, size - self._ends(word_counts[::-1])])
        ends = np.concatenate([self._ends(word_counts), size - index])
        in_bounds = (starts >= 0) & (ends <= size)
        return np.divmod(np.unique((starts * (size + 1) + ends)[in_bounds]), size + 1)

    def windows(self, word_counts: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield context windows of ``long_words`` words for matching spans with too few words.

        Each is (span's first sentence, window's first word, span's word offset in the window).
        The stride ensures that any ``passage_words`` words around the span contain a full window.
        """
        word_offsets = [0, *accumulate(word_counts)]
        stride = max(1, self.passage_words - self.long_words + 1)
        for first, (start, end) in enumerate(
            zip(word_offsets, word_offsets[self.sentences :])
        ):
            if (
                end - start < self.words
                and (context_words := self.long_words - (end - start)) > 0
            ):
                for offset in (*range(0, context_words, stride), context_words):
                    if 0 <= start - offset <= word_offsets[-1] - self.long_words:
                        yield first, start - offset, offset

    def _ends(self, word_counts: list[int]) -> np.ndarray:
        word_offsets = lengths_to_offsets(word_counts)
        min_ends = word_offsets.searchsorted(word_offsets[:-1] + self.words)
        long_ends = word_offsets.searchsorted(word_offsets[:-1] + self.long_words)
        return np.minimum(
            np.maximum(np.arange(len(min_ends)) + self.sentences, min_ends), long_ends
        )


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    count_column: str | None = "removed_sentences",
) -> DataFrame:
    """Remove duplicate spans that satisfy ``rule`` from ``text``, keeping the first occurrence.

    Requires ``doc_id`` and ``text``. All rows and columns are preserved, and ``count_column``, if
    given, holds the number of sentences removed. Occurrences are ordered by id (nulls last), then
    text hash, then position in the text. Rows with the same id and text are treated as one
    document and get the same result. Spans are compared word by word, ignoring whitespace
    differences. Unpunctuated text is split into chunks of a few words, which count as sentences.
    Null text stays null, text without duplicates is byte-identical, and text that consists only
    of duplicates becomes empty.
    """
    duplicates = find_duplicate_spans(hash_spans(docs, rule))
    cuts = materialize(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            collect_set(array("first", "count")).alias("cuts")
        )
    )

    has_duplicates = col("cuts").isNotNull()
    remove_spans_udf = arrow_udf(_remove_spans_from_texts, "text binary, removed long")
    joined = join_decisions(docs, cuts).withColumn(
        "edit", remove_spans_udf(when(has_duplicates, text_bytes("row.text")), "cuts")
    )
    text = coalesce(col("edit.text").cast("string"), col("row.text"))
    return unpack_row(joined, {"text": text, count_column: col("edit.removed")})


def hash_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return one row per span: document key, hash, ``first`` sentence and sentence ``count``.

    ``seen`` is true if the span also occurs in an earlier document of the same batch slice.
    """
    texts = docs.select(*document_key(), text_bytes("text").alias("text"))
    return map_batches(texts, partial(_hash_batch, rule), _SPAN_SCHEMA)


def find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all ``spans`` except the first occurrence of each hash.

    Spans marked ``seen`` are known duplicates, so they are salted by document key to avoid skew.
    Even a passage found in every text sends only one document per slice to the unsalted partition.
    """
    salt = when(col("seen"), F.hash(*DOCUMENT_KEY))
    window = Window.partitionBy(*_SPAN_KEY, "lane").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "first"
    )
    ranked = spans.withColumn("lane", salt).withColumn("copy", rank().over(window))
    return ranked.filter(col("seen") | (col("copy") > 1)).select(*spans.columns)


def split_sentences(text: bytes) -> list[bytes]:
    """Split ``text`` into sentences, keeping trailing whitespace so that the split is lossless."""
    sentences = []
    for sentence in _split_after(_SENTENCE_END, text):
        if _is_run_on(sentence):
            for clause in _split_after(_CLAUSE_END, sentence):
                sentences += (
                    _split_by_content(clause) if _is_run_on(clause) else [clause]
                )
        else:
            sentences.append(sentence)
    return sentences


def _is_run_on(text: bytes) -> bool:
    return (
        len(text) > 2 * _MAX_SENTENCE_WORDS and len(text.split()) > _MAX_SENTENCE_WORDS
    )


def _split_by_content(clause: bytes) -> list[bytes]:
    """Split after the minimum-hash word in each window (winnowing; Schleimer et al., SIGMOD 2003).

    Boundaries depend only on nearby words. Identical adjacent words are never split, so a
    repeated word is not mistaken for a duplicate passage.
    """
    words = clause.split()
    hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
    min_positions = sliding_window_view(hashes, _PIECE_WORDS).argmin(axis=1)
    ends = np.unique(min_positions + np.arange(len(min_positions)) + 1).tolist()
    bounds = [end for end in ends if end < len(words) and words[end - 1] != words[end]]
    raw_words = _WORD.findall(clause)
    return [
        b"".join(raw_words[start:end])
        for start, end in pairwise([0, *bounds, len(words)])
    ]


def _split_after(delimiter: re.Pattern, text: bytes) -> list[bytes]:
    content_start = len(text) - len(text.lstrip())
    bounds = [0, *(match.end() for match in delimiter.finditer(text, content_start))]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    return [text[start:end] for start, end in pairwise(bounds)]


def _hash_batch(rule: SpanRule, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in map(_deduplicate_and_sort, slice_batch(batch, "text", _SLICE_BYTES)):
        digests, starts, ends = zip(
            *(_hash_text(text.as_py(), rule) for text in part["text"])
        )
        hashes = np.frombuffer(b"".join(digests), _DIGEST)
        doc_indices = np.repeat(
            np.arange(len(part)), [len(doc_starts) for doc_starts in starts]
        )
        first = np.concatenate(starts)
        end = np.concatenate(ends)
        yield pa.record_batch(
            {name: part[name].take(doc_indices) for name in DOCUMENT_KEY}
            | {name: hashes[name].copy() for name in _SPAN_KEY}
            | {"first": first.astype(np.int32), "count": (end - first).astype(np.int32)}
            | {"seen": _min_owner_per_hash(hashes, doc_indices) < doc_indices}
        )


def _deduplicate_and_sort(part: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate and sort rows by document key, with null ids last."""
    keys = enumerate(zip(*(part[name].to_pylist() for name in DOCUMENT_KEY)))
    row_by_key = {
        (doc_id is None, doc_id, text_hash): row for row, (doc_id, text_hash) in keys
    }
    return part.take([row_by_key[key] for key in sorted(row_by_key)])


def _min_owner_per_hash(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return, for each span, the minimum document index among spans with the same hash."""
    buffers = [None, pa.py_buffer(hashes.view(np.uint8))]
    digests = pa.Array.from_buffers(pa.binary(_DIGEST.itemsize), len(hashes), buffers)
    hash_ids = digests.dictionary_encode().indices.to_numpy()
    min_doc_indices = np.full(len(doc_indices), doc_indices.max(initial=0))
    np.minimum.at(min_doc_indices, hash_ids, doc_indices)
    return min_doc_indices[hash_ids]


def _hash_text(text: bytes, rule: SpanRule) -> tuple[bytes, np.ndarray, np.ndarray]:
    sentences = [
        b" ".join(sentence.split()) + b" " for sentence in split_sentences(text)
    ]
    word_counts = [sentence.count(b" ") for sentence in sentences]
    starts, ends = rule.spans(word_counts)
    normalised = b"".join(sentences)
    byte_offsets = lengths_to_offsets([len(s) for s in sentences])
    ranges = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
    digests = [xxh3_128_digest(normalised[start:end]) for start, end in ranges]
    if windows := list(rule.windows(word_counts)):
        words = normalised.split(b" ")
        # Seed with the span's offset so two spans in one window are not treated as duplicates.
        digests += [
            xxh3_128_digest(
                b" ".join(words[start : start + rule.long_words]), seed=offset + 1
            )
            for _, start, offset in windows
        ]
        short_starts = np.array([first for first, _, _ in windows])
        starts = np.append(starts, short_starts)
        ends = np.append(ends, short_starts + rule.sentences)
    return b"".join(digests), starts, ends


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    edits = [
        (
            _remove_spans_from_text(text.as_py(), spans.as_py())
            if spans.is_valid
            else (None, 0)
        )
        for text, spans in zip(texts, cuts)
    ]
    return pa.array(edits, pa.struct({"text": pa.binary(), "removed": pa.int64()}))


def _remove_spans_from_text(text: bytes, cuts: list[list[int]]) -> tuple[bytes, int]:
    removed_indices = {
        index for first, count in cuts for index in range(first, first + count)
    }
    sentences = split_sentences(text)
    output_parts: list[bytes] = []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            body = sentence.rstrip()
            output_parts += [body, sentence[len(body) :]]
        elif output_parts and b"\n" in sentence and b"\n" not in output_parts[-1]:
            # Preserve the removed sentence's line break so that adjacent lines are not merged.
            output_parts[-1] = sentence[len(sentence.rstrip()) :]
    if output_parts and len(sentences) - 1 in removed_indices:
        output_parts.pop()
    return b"".join(output_parts), len(removed_indices)
