"""Tests that recurring lines are removed, with or without variable fields, and all other text is preserved."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from histore.llm.line_templates import drop_template_lines, parse_leaf
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)


def test_parse_leaf_matches_reference_parser():
    lines = np.random.default_rng(0).integers(2, 5, (300, 7)).astype(np.uint32)
    templates, assignments = [], []
    for line in lines.tolist():
        match_counts = [
            sum(token == other for token, other in zip(template, line))
            for template in templates
        ]
        if max(match_counts, default=0) < 0.7 * 7:
            templates.append(line)
            match_counts.append(7)
        assignments.append(match_counts.index(max(match_counts)))
        templates[assignments[-1]] = [
            token * (token == other)
            for token, other in zip(templates[assignments[-1]], line)
        ]
    assert parse_leaf(lines, 0.7).tolist() == [
        templates[index] for index in assignments
    ]


@pytest.mark.parametrize("run_lines", [1024, 8])
def test_removes_only_boilerplate_lines(spark, run_lines):
    rng, docs, expected = random.Random(12), make_edge_case_docs(), {}
    for doc_id in range(40):
        body_lines = [
            make_random_text(rng, 20),
            "",
            f"Posted by {make_random_text(rng, 4)}",
            f"{doc_id} {doc_id * 7}",
            "Said twice.",
            "Said twice.",
        ]
        body_lines = body_lines[: 6 if doc_id < 4 else 4]
        boilerplate = {
            f"Posted by {make_random_text(rng, 1)}{'x' * doc_id} on the old forum": "Posted by <*> on the old forum",
            f"{doc_id}:00 Page {doc_id} of  40\r": "<*> Page <*> of <*>",
            "All rights reserved.": "All rights reserved.",
        }
        header, *footers = boilerplate
        docs.append(Doc(doc_id, "\n".join([header, *body_lines, *footers])))
        expected[docs[-1].text] = (
            "\n".join(body_lines),
            [0, len(body_lines) + 1, len(body_lines) + 2],
            list(boilerplate.values()),
        )
    docs += [
        Doc(100 + index, "An article\nthat is copied as a whole") for index in range(9)
    ]

    rows = results(
        drop_template_lines(
            documents(spark, docs, "n_lines", "line"), run_lines=run_lines
        )
    )
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)
    for row in rows:
        assert (row.kept_text, row.dropped_lines, row.templates) == expected.get(
            row.text, (row.text, [], [])
        )
        assert row.n_lines == sum(
            bool(split_into_words(line)) for line in (row.text or "").split("\n")
        )
        assert row.n_dropped == len(row.dropped_lines)


@pytest.mark.parametrize("run_lines", [1024, 8])
def test_detects_rare_template_in_large_leaf(spark, run_lines):
    rng = random.Random(3)

    def make_words(count):
        return " ".join(
            "".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(count)
        )

    at_threshold = [f"Posted by {make_words(1)} on the old forum" for _ in range(5)]
    below_threshold = [f"Posted by {make_words(1)} in a new thread" for _ in range(4)]
    noise = [f"Posted by {make_words(5)}" for _ in range(3000)]
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate(at_threshold + below_threshold + noise)
    ]
    rows = results(drop_template_lines(documents(spark, docs), run_lines=run_lines))
    dropped = {row.text: row.templates for row in rows if row.n_dropped}
    assert dropped == {
        text: ["Posted by <*> on the old forum"] for text in at_threshold
    }


def test_merging_single_line_runs_matches_single_pass_parse(spark):
    rng = random.Random(4)
    docs = [
        Doc(doc_id, "Posted by " + " ".join(rng.choices("abcdefghijkl", k=5)))
        for doc_id in range(300)
    ]
    merged, single_pass = (
        sorted(
            results(
                drop_template_lines(
                    documents(spark, docs), min_texts=2, run_lines=run_lines
                )
            )
        )
        for run_lines in (1, 1024)
    )
    assert merged == single_pass
    assert 0 < sum(row.n_dropped for row in single_pass) < len(docs)


def test_variable_fields_do_not_count_as_matches():
    templates = np.array([[2, 3, 0, 0, 4, 5, 6], [2, 3, 0, 0, 4, 7, 8]], np.uint32)
    assert parse_leaf(templates, 0.7).tolist() == templates.tolist()


def test_keep_first_preserves_line_in_lowest_id_document(spark):
    docs = [
        Doc(doc_id, f"{body}\nSign up now")
        for doc_id, body in [(7, "b"), (None, "d"), (3, "a"), (9, "c")]
    ]
    rows = results(
        drop_template_lines(documents(spark, docs), min_texts=4, keep_first=True)
    )
    assert sorted(row.kept_text for row in rows) == ["a\nSign up now", "b", "c", "d"]


def test_empty_input_returns_no_rows(spark):
    assert results(drop_template_lines(documents(spark, []))) == []
