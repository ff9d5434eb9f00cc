from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    count_distinct,
    every,
    struct,
)
from sentencepiece import SentencePieceProcessor

from presstally.llm import queries
from presstally.llm.piece_lattice import PieceTrie, best_segmentations
from presstally.llm.sentence_pieces import Vocabulary, decode_ids, encode_n_best
from presstally.llm.tokenizing import get_tokenizer_path
from tests.llm.helpers import collect_sorted, sort_rows, table

UNKNOWN_PIECE = (0, -20.0)

# Appending this field to a serialised model makes SentencePiece treat it as a unigram model.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


def enumerate_segmentations(text: str, pieces: dict) -> list[tuple[float, tuple]]:
    if not text:
        return [(0.0, ())]
    prefixes = {text[0]: UNKNOWN_PIECE} | {
        p: entry for p, entry in pieces.items() if text.startswith(p)
    }
    return [
        (score + suffix_score, (piece_id, *suffix_ids))
        for piece, (piece_id, score) in prefixes.items()
        for suffix_score, suffix_ids in enumerate_segmentations(
            text[len(piece) :], pieces
        )
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-6, 0), max_size=14
    ),
    st.lists(st.text("aaabbé😀", max_size=11), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_n_best_segmentations_match_brute_force(scores, texts, n_best):
    pieces = {
        piece: (piece_id, float(score))
        for piece_id, (piece, score) in enumerate(scores.items(), 1)
    }
    trie = PieceTrie(
        {piece.encode(): entry for piece, entry in pieces.items()}, *UNKNOWN_PIECE
    )
    results = best_segmentations(trie, [text.encode() for text in texts], n_best)
    for text, result in zip(texts, results, strict=True):
        paths = enumerate_segmentations(text, pieces)
        actual = [(score, tuple(ids.tolist())) for score, ids in result]
        assert [score for score, _ in actual] == sorted(
            (s for s, _ in paths), reverse=True
        )[:n_best]
        assert len(set(actual) & set(paths)) == len(actual)


def test_scores_match_sentencepiece_nbest_encode(model_path):
    model_proto = Path(model_path).read_bytes()
    vocabulary = Vocabulary(model_proto)
    unigram = SentencePieceProcessor(model_proto=model_proto + UNIGRAM_TRAINER_SPEC)
    for text in (
        "Unbelievably international",
        "the theatre, or another one",
        "Grüße aus Köln",
    ):
        normalized = vocabulary.model.normalize(text).encode()
        [actual] = best_segmentations(vocabulary.index, [normalized], 8)
        expected = unigram.nbest_encode(text, nbest_size=8)
        assert [score for score, _ in actual] == [
            sum(map(unigram.get_score, ids)) for ids in expected
        ]


def test_all_segmentations_of_edge_case_texts_round_trip(
    spark, model_path, with_clashing_columns
):
    docs = [
        (1, " Two  spaces\nand a line "),
        (2, "bytes for 𓀀 and \x00"),
        (3, "ab" * 20_000),
    ]
    docs += [(None, "twice over"), (None, "twice over")]
    empty_docs = [(4, None), (5, "")]
    encoded = encode_n_best(
        with_clashing_columns(table(spark, docs + empty_docs)), model_path, 3
    )
    decoded = decode_ids(encoded, model_path).collect()
    assert sort_rows((row.doc_id, row.rank, row.text) for row in decoded) == sort_rows(
        [(doc_id, rank, text) for doc_id, text in docs for rank in (1, 2, 3)]
        + [(4, 1, ""), (5, 1, "")]
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert all(
        row.lossless and processor.decode(row.ids) == row.text for row in decoded
    )


def test_literal_whitespace_marker_is_flagged_as_lossy(spark, model_path):
    assert not encode_n_best(table(spark, [(1, "a▁b")]), model_path, 1).first().lossless
    assert encode_n_best(table(spark, []), model_path).collect() == []


def test_decodes_edge_case_token_ids(spark, model_path):
    cases = [
        (None, None),
        ([], ""),
        ([1, 272, 2], "the"),
        ([272, None, 2**40], "the ⁇  ⁇ "),
    ]
    cases.append(([3 + 0xFF], "\ufffd"))
    df = table(spark, cases, "ids array<long>, expected string")
    assert all(row.text == row.expected for row in decode_ids(df, model_path).collect())


def test_query_returns_distinct_lossless_segmentations_by_descending_score(
    spark, sample_dir
):
    segmentations = queries.document_segmentations(spark, sample_dir)
    per_document = segmentations.groupBy("doc_id").agg(
        every("lossless"),
        array_sort(collect_list(struct("rank", "score")))["score"],
        count_distinct("ids"),
    )
    actual = collect_sorted(per_document)
    assert len(actual) == queries.read_table(spark, sample_dir, "documents").count()
    for _, lossless, scores, distinct_count in actual:
        assert (
            lossless
            and scores == sorted(scores, reverse=True)
            and distinct_count == len(scores)
        )
