"""Tests for substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histore.llm.substrings import remove_repeated_spans
from histore.llm.suffix_automaton import build_automaton
from tests.llm.corpora import (
    Doc,
    documents,
    edited,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)

SHORT_TEXTS = st.text("abc", max_size=12)


@given(st.lists(st.tuples(SHORT_TEXTS, st.integers(1, 2)), max_size=4), SHORT_TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, text):
    def count_occurrences(substring):
        return sum(
            count * passage.startswith(substring, i)
            for passage, count in passages
            for i in range(len(passage))
        )

    expected = [
        max(
            (
                length
                for length in range(1, end + 1)
                if count_occurrences(text[end - length : end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(build_automaton(passages).matching_statistics(text)) == expected


def make_corpus():
    rng = random.Random(1)
    passage = make_random_text(rng, 70)
    article = make_random_text(rng, 700)
    repeated_span = make_random_text(rng, 40)
    texts = [
        f"{make_random_text(rng, rng.randrange(40))} {passage}\n{make_random_text(rng, rng.randrange(40))}"
        for _ in range(12)
    ]
    texts += [edited(rng, article, edits) for edits in (0, 0, 1, 3, 9, 30)]
    texts += [
        f"{repeated_span} {make_random_text(rng, 9)} {repeated_span}",
        "la " * 35,
        "li " * 36,
        "do re mi " * 13,
        passage.upper(),
    ]
    for length in (34, 35, 36):
        shared_span = make_random_text(rng, length)
        texts += [
            f"left{length} {shared_span} one",
            f"right{length}\t{shared_span.replace(' ', '  ')}",
        ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(10)]
    return [
        Doc(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_docs()


def brute_force(docs, width):
    doc_words = [split_into_words(doc.text) for doc in docs]
    doc_ngrams = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for doc, words, ngrams in zip(docs, doc_words, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield doc.doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    ("width", "options"),
    [
        pytest.param(35, {}, id="broadcast"),
        pytest.param(35, {"sample_docs": 0}, id="routed"),
        pytest.param(35, {"sample_docs": 0, "crowd": 1}, id="crowded"),
        pytest.param(
            9, {"sample_docs": 20, "popular_words": 150, "crowd": 4}, id="all three"
        ),
        pytest.param(1, {"sample_docs": 5}, id="single words"),
    ],
)
def test_removes_exactly_the_words_in_repeated_ngrams(spark, width, options):
    docs = make_corpus()
    rows = results(
        remove_repeated_spans(
            documents(spark, docs, "N_Words", "runs"), width, **options
        )
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_into_words(row.kept_text)))
        for row in rows
    ]
    assert Counter(actual) == Counter(brute_force(docs, width))
    assert all(
        row.n_removed == sum(span.stop - span.first for span in row.removed_spans)
        for row in rows
    )
    assert all(row.kept_text == row.text for row in rows if not row.n_removed)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = [Doc(1, " new\ta b c d\nend\n"), Doc(2, "a b c"), Doc(3, "so b  c d")]
    rows = sorted(results(remove_repeated_spans(documents(spark, docs), 3)))
    assert [(row.kept_text, row.removed_spans) for row in rows] == [
        (" new\tend\n", [(1, 5)]),
        ("", [(0, 3)]),
        ("so ", [(1, 4)]),
    ]


def test_handles_empty_input(spark):
    assert results(remove_repeated_spans(documents(spark, []))) == []
