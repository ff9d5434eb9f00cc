import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from presstally.llm.sentence_dedup import (
    SpanRule,
    hash_spans,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    random_text,
    collect_sorted,
    random_sentence,
    sort_rows,
    table,
)
from tests.plans import executed_plan, watch_writes


def reference_dedup(texts: list[list[str]], rule: SpanRule) -> list[list[str]]:
    """Deduplicate by brute force, comparing sentence spans of every length with all earlier spans."""
    seen, results = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                num_words = len(span.split())
                meets_thresholds = (
                    end - start >= rule.sentences and num_words >= rule.words
                )
                if span in seen and (meets_thresholds or num_words >= rule.long_words):
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        results.append(
            [
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            ]
        )
    return results


def test_matches_brute_force_over_all_spans(spark, as_if_large):
    rng = random.Random(2)
    rule = SpanRule(sentences=3, words=8, long_words=14)
    pool = [random_sentence(rng, num_words) for num_words in (1, 1, 2, 3, 5, 6, 9, 15)]
    texts = [rng.choices(pool, k=rng.randint(0, 14)) for _ in range(80)]
    docs = table(spark, enumerate(map(" ".join, texts))).repartition(5)
    assert collect_sorted(remove_repeated_spans(docs, rule)) == [
        (doc_id, " ".join(deduped), len(texts[doc_id]) - len(deduped))
        for doc_id, deduped in enumerate(reference_dedup(texts, rule))
    ]


def test_removes_later_occurrences_and_handles_edge_case_rows(
    spark, with_clashing_columns
):
    rng = random.Random(3)
    passage = random_text(rng, 6)
    unique = [random_text(rng, 2) for _ in range(5)]
    cases = [
        ((None, f"{unique[0]} {passage}"), unique[0], 6),
        ((1, f"{passage}  {unique[1]}\n"), f"{passage}  {unique[1]}\n", 0),
        ((1, f"{passage}  {unique[1]}\n"), f"{passage}  {unique[1]}\n", 0),
        ((2, f"{unique[2]} {passage}\n{unique[3]}"), f"{unique[2]}\n{unique[3]}", 6),
        ((2, passage.replace(" ", " \t ") + f" {unique[4]}"), unique[4], 6),
        ((3, passage), "", 6),
        ((4, "Yes. No. Maybe."), "Yes. No. Maybe.", 0),
        ((5, "Yes. No. Maybe."), "Yes. No. Maybe.", 0),
        ((6, None), None, 0),
        ((7, ""), "", 0),
        ((8, " \n "), " \n ", 0),
    ]
    docs = with_clashing_columns(table(spark, [row for row, *_ in cases]))
    assert collect_sorted(remove_repeated_spans(docs)) == sort_rows(
        (doc_id, text, *CONFLICTING_COLUMNS, removed)
        for (doc_id, _), text, removed in cases
    )


def test_deduplicates_within_long_document(spark):
    passage = random_text(random.Random(4), 5)
    docs = table(spark, [(1, " ".join([passage] * 8_000))])
    assert collect_sorted(remove_repeated_spans(docs)) == [(1, passage, 5 * 7_999)]


def test_removes_duplicate_passage_inside_run_on_sentence(spark):
    rng = random.Random(5)
    clauses = ", ".join(random_sentence(rng, 8)[:-1] for _ in range(7))
    docs = table(
        spark, [(1, f"First, {clauses}, then."), (2, f"Again: {clauses}, and so on.")]
    )
    assert collect_sorted(
        remove_repeated_spans(docs).filter("removed_sentences > 0")
    ) == [(2, "Again: and so on.", 7)]


def test_detects_fifty_word_duplicates_in_unpunctuated_text(spark):
    rng = random.Random(6)

    def random_phrase(num_words: int) -> str:
        return random_sentence(rng, num_words)[:-1].lower()

    passages = [random_phrase(50) for _ in range(60)]
    parts = [
        (random_phrase(rng.randint(1, 40)), passage, random_phrase(25))
        for passage in 2 * passages
    ]
    texts = [" ".join(doc_parts) for doc_parts in parts]
    actual = collect_sorted(remove_repeated_spans(table(spark, enumerate(texts))))
    assert actual[:60] == [(doc_id, texts[doc_id], 0) for doc_id in range(60)]
    for doc_id, text, _ in actual[60:]:
        prefix, _, suffix = parts[doc_id]
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(texts[doc_id].split()) - len(text.split()) > 30


def test_removes_short_sentences_only_inside_long_duplicate_spans(spark):
    rng = random.Random(7)

    def random_words(count: int) -> list[str]:
        return random_sentence(rng, count)[:-1].lower().split()

    def make_cases(
        lengths: tuple[int, ...], prefix_len: int, shared_len: int
    ) -> list[tuple[str, str, int]]:
        """Build two texts that share ``shared_len`` words.

        Each case is a tuple of (input text, expected text, number of sentences removed).
        """
        sentences = [random_sentence(rng, length) for length in lengths]
        prefix = random_words(prefix_len)
        suffix = random_words(shared_len - sum(lengths) - prefix_len)
        cases = []
        for expect_removal in (False, shared_len >= 50):
            head, tail = (
                " ".join(words) + "."
                for words in (random_words(1) + prefix, suffix + random_words(1))
            )
            text = " ".join([head, *sentences, tail])
            cases.append(
                (text, f"{head} {tail}", len(sentences))
                if expect_removal
                else (text, text, 0)
            )
        return cases

    cases = [
        case
        for lengths in [(5, 5, 5, 4), (6, 6, 7), (1, 1, 1), (1, 2, 1, 2, 1)]
        for shared_len in (29, 50)
        for prefix_len in range(30)
        if 0 <= shared_len - sum(lengths) - prefix_len < 30
        for case in make_cases(lengths, prefix_len, shared_len)
    ]
    docs = table(spark, enumerate(text for text, _, _ in cases))
    assert collect_sorted(remove_repeated_spans(docs)) == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)
    ]


def test_single_repeated_word_is_one_sentence():
    assert split_sentences(b"la " * 500) == [b"la " * 500]


def test_invalid_utf8_and_empty_input_pass_through(spark):
    # These bytes are deliberately invalid UTF-8.
    malformed = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff. b").alias("text")
    )
    cleaned = remove_repeated_spans(
        malformed.withColumn("text", col("text").cast("string"))
    )
    assert cleaned.select(col("text").cast("binary")).first()[0] == b"a\xff. b"
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    text = '\n He paid 3.50. "Why?" she asked\n\nはい。いいえ'
    actual = [sentence.decode() for sentence in split_sentences(text.encode())]
    assert actual == [
        "\n He paid 3.50. ",
        '"Why?" ',
        "she asked\n\n",
        "はい。",
        "いいえ",
    ]


@given(st.text('ab .!\n。"', max_size=30))
def test_sentence_splitting_is_lossless(text):
    assert b"".join(split_sentences(text.encode())).decode() == text


@given(
    st.lists(
        st.sampled_from(["a ", "b\t", "cd  ", " é ", "e"]), min_size=50, max_size=120
    )
)
def test_splitting_unpunctuated_text_is_lossless(words):
    text = "".join(words).encode()
    assert b"".join(split_sentences(text)) == text


def test_frequent_passage_is_deduplicated_map_side_without_joins(spark):
    passage = random_text(random.Random(9))
    docs = table(spark, [(doc_id, passage) for doc_id in [None, *range(200, 0, -1), 1]])
    unseen_spans = hash_spans(docs.coalesce(1)).filter(~col("seen"))
    assert collect_sorted(unseen_spans.select("doc_id").distinct()) == [(1,)]
    with watch_writes(executed_plan) as plans:
        deduped = remove_repeated_spans(docs, count_column=None).filter("text != ''")
    assert collect_sorted(deduped) == [(1, passage)] * 2
    assert "Join" not in "".join(plans)
