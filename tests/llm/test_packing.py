import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presstally.llm import queries, tokenizing
from presstally.llm.packing import assemble_sequences, pack_pieces
from presstally.llm.packing_plan import (
    best_fit,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from presstally.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from tests.llm.helpers import CONFLICTING_COLUMNS, collect_sorted, sort_rows, table

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def reference_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_gapless_sequences(rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.just(0) | st.just(10**12), min_size=1, max_size=30)
)
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned = Counter()
    for runs, repeats in plan_sequences(np.array([0, *counts])):
        assert 0 < sum(length * count for length, count in runs) <= len(counts)
        for length, count in runs:
            assigned[length] += count * repeats
    assert assigned == Counter(dict(enumerate(counts, 1)))


def test_pattern_packing_finds_optimum_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    assert sum(layout.repeats for layout in best_fit(histogram)) == 1_100
    assert sum(layout.repeats for layout in plan_sequences(histogram)) == 900


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 500, 24))
    patterns = enumerate_patterns(histogram, depth=3)
    repeats = fit_repeats(patterns, histogram)
    piece_counts = np.array(
        [np.bincount(pattern, minlength=25) for pattern in patterns]
    )
    gradient = piece_counts @ (
        np.linspace(0, 1, 25) * (repeats @ piece_counts - histogram)
    )
    assert (
        (repeats >= 0).all()
        and (gradient > -0.01).all()
        and (abs(gradient[repeats > 0]) < 0.01).all()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"aAΣİé'sl1.! \t\n\x1c\x85\xa0\u0301\u2003😀", "<|endoftext|>", "'re"]
            )
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, texts):
    column = pa.array(texts, pa.string())
    for actual, expected in zip(encoder.by_word(column), encoder.whole(column)):
        assert actual.tolist() == expected.tolist()


def test_retokenizes_words_evicted_from_cache(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 3)
    for text in ("one two three four five", "five six one", "two six seven"):
        column = pa.array([text])
        assert encoder.by_word(column)[0].tolist() == encoder.whole(column)[0].tolist()


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer
):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(tokenizer, docs, 4_096)
    )
    lower_bound = math.ceil(sum(row.length for row in rows) / 4_096)
    assert count_gapless_sequences(rows, 4_096) <= lower_bound + 1


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_splits_packs_and_assembles_edge_case_documents(
    spark, with_clashing_columns, name
):
    docs = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (None, "no id"),
        (None, "no id"),
    ]
    docs += [(5, "Once more"), (5, "Once more"), (6, " ".join(map(str, range(3_000))))]
    path = get_tokenizer_path(name)
    by_word = name == queries.WORD_TOKENIZER
    pieces = tokenize_into_pieces(
        with_clashing_columns(table(spark, docs)), path, 16, 1, by_word=by_word
    )
    packed = pack_pieces(pieces, 16)
    rows = packed.collect()
    expected = reference_pieces(Tokenizer.from_file(path), docs, 16)
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(rows, 16)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[row.offset * ID_TYPE.itemsize :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_duplicate_rows_get_distinct_positions(spark, with_clashing_columns):
    packed = pack_pieces(
        with_clashing_columns(table(spark, [(1, 0, 3)] * 3_000, PIECES_SCHEMA)), 10
    )
    assert count_gapless_sequences(packed.collect(), 10) == 1_000
    assert packed.first()[3:-2] == CONFLICTING_COLUMNS


def test_empty_input_returns_no_sequences_and_invalid_lengths_raise(spark):
    assert collect_sorted(queries.pack_documents(table(spark, []))) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, length) for length in (None, 0, 5, 11)], PIECES_SCHEMA
            ),
            10,
        )
