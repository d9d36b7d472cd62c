"""Tests that text metrics match a Python reference and calibrated thresholds meet their risk bound."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from histore.llm.quality import (
    GRID_STEPS,
    CalibrationConfig,
    binomial_tail,
    choose_step,
    evaluate_quality,
    compute_text_metrics,
)
from tests.compare import get_final_plan
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def compute_expected_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_computes_metrics_and_applies_base_filter_without_labels(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "A ", "#<", "\n", "\r\n", " \n", "\U0001f600"]
    docs = [
        Doc(doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(120)
    ] + make_edge_case_docs()
    rows = results(
        evaluate_quality(
            documents(spark, docs, "kept", "stratum", "lines"),
            make_labels_df(spark, []),
        )
    )
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(row.text)
        for row in rows
    )
    assert all(row.kept == (not row.base_failed) for row in rows)


def test_calibrates_thresholds_per_stratum(spark):
    rng = random.Random(8)

    def make_symbol_text(count):
        return make_random_text(rng, 60).replace(" ", "# ", count)

    # Symbols are normal in code but indicate junk in the other strata. "de" and "fr" are pooled.
    specs = [
        ("code", 30, 1, 150),
        ("en", 0, 1, 150),
        (None, 0, 1, 150),
        ("de", 0, 1, 60),
        ("fr", 0, 1, 60),
    ]
    specs += [("en", 30, 0, 20), (None, 30, 0, 20), ("de", 30, 0, 20)]
    samples = [
        (lang, make_symbol_text(n_symbols), label)
        for lang, n_symbols, label, count in specs
        for _ in range(count)
    ]
    docs = [Doc(doc_id, text, lang) for doc_id, (lang, text, _) in enumerate(samples)]
    docs += [
        Doc(-1, make_symbol_text(30), "unlabelled"),
        Doc(-2, make_symbol_text(2), "en"),
    ]
    labels = [(doc_id, label) for doc_id, (_, _, label) in enumerate(samples)] + [
        (0, 0),
        (1, None),
        (None, 0),
    ]
    config = CalibrationConfig(risk=0.1, min_clean=100)
    rows = results(
        evaluate_quality(
            documents(spark, docs), make_labels_df(spark, labels), guarantee=config
        )
    )
    junk_ids = [
        -1,
        *(doc_id for doc_id, (_, _, label) in enumerate(samples) if not label),
    ]
    assert {
        row.doc_id: row.failed_rules[0] for row in rows if not row.kept
    } == dict.fromkeys(junk_ids, "symbols")


def test_risk_bound_holds_when_objective_favours_stricter_thresholds():
    rng = np.random.default_rng(0)
    config = CalibrationConfig(risk=0.11, clean_worth=0)
    junk_counts = Counter(range(1, GRID_STEPS + 1))
    violations = 0
    rejection_rates = []
    for _ in range(400):
        clean_counts = Counter(rng.integers(1, GRID_STEPS + 1, 300).tolist())
        rejection_rates.append(
            1
            - (choose_step(clean_counts, junk_counts, config, 0.05) or GRID_STEPS)
            / GRID_STEPS
        )
        violations += rejection_rates[-1] > config.risk
    assert violations <= 0.05 * 400
    assert np.mean(rejection_rates) > config.risk / 2


def test_selects_no_threshold_with_too_few_labels():
    assert (
        choose_step(Counter({0: 148}), Counter({40: 9}), CalibrationConfig(), 0.05)
        is None
    )
    assert (
        choose_step(Counter({0: 149}), Counter({40: 9}), CalibrationConfig(), 0.05)
        == 20
    )


@pytest.mark.parametrize(
    ("hits", "trials"), [(0, 0), (0, 50), (3, 400), (8, 400), (30, 400), (400, 400)]
)
def test_binomial_tail_matches_exact_cdf(hits, trials):
    p = Fraction(1, 50)
    expected = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(hits + 1)
    )
    assert binomial_tail(hits, trials, 0.02) == pytest.approx(float(expected), rel=1e-9)


def test_metrics_plan_has_no_python_udf_or_shuffle_and_splits_words_once(spark):
    plan = get_final_plan(
        compute_text_metrics(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count(r"\S+, 0)") == 1


def test_handles_empty_input(spark):
    assert (
        results(evaluate_quality(documents(spark, []), make_labels_df(spark, [(1, 1)])))
        == []
    )
