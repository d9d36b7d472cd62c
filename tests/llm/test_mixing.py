"""Tests that source mixing meets its size targets and samples documents according to priority."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from histore.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def compute_expected_targets(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in weights
        if shares[source] > 2 * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_expected_targets(
            sizes, remaining_weights, budget - sum(capped.values())
        )
        if capped
        else shares
    )


def test_each_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(6)
    sources = ["B", "a", "a", "a", "src10", "src2", "ｚ", "\U0001f600", None]
    docs = [
        Doc(
            doc_id,
            make_random_text(rng, rng.randint(1, 90)),
            source=rng.choice(sources),
        )
        for doc_id in range(400)
    ]
    docs += [*make_edge_case_docs(long_words=300), Doc(999, "", source="wordless")]
    input_df = documents(spark, docs, "size", "copies", "priority")
    mixed_df = mix_sources(
        input_df, assign_cyclic_weights(input_df, (5, 2, 1)), volume=1.5
    )
    rows = results(mixed_df)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)

    sizes = {
        source: sum(len(split_into_words(row.text)) for row in group)
        for source, group in by_source.items()
    }
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, (5, 2, 1) * 9)), 1.5 * sum(sizes.values())
    )
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (d.doc_id, len(split_into_words(d.text))) for d in docs
    )
    for source, group in by_source.items():
        full_epochs = int(targets[source] // sizes[source]) if sizes[source] else 0
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in group
        )
        assert {row.copies for row in group} <= {full_epochs, min(full_epochs + 1, 2)}
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
    assert repeat_rows(mixed_df).count() == sum(row.copies for row in rows)

    rerun_df = mix_sources(
        documents(spark, docs[::-1]).repartition(5),
        assign_cyclic_weights(input_df, (5, 2, 1)),
        volume=1.5,
    )
    assert Counter((r.doc_id, r.copies) for r in rerun_df.collect()) == Counter(
        (r.doc_id, r.copies) for r in rows
    )


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'one word more' AS text", "'web' AS source"
    )
    docs_df = docs_df.withColumn(
        "merit", F.expr("array(NULL, 1, 3, 50)[int(doc_id % 4)]")
    )
    mixed_df = mix_sources(
        docs_df, make_weights_df(spark, web=1.0), volume=0.45, priority="merit"
    )
    inclusion_rates = dict(mixed_df.groupBy("merit").avg("copies").collect())
    assert inclusion_rates == {
        None: 0,
        1: pytest.approx(0.2, abs=0.03),
        3: pytest.approx(0.6, abs=0.03),
        50: 1,
    }
    assert sum(inclusion_rates.values()) == pytest.approx(1.8)


def test_excludes_unweighted_source_and_caps_copies(spark):
    docs = [
        Doc(1, "a b"),
        Doc(2, make_random_text(random.Random(0), 90_000), source="unweighted"),
    ]
    rows = sorted(
        results(
            mix_sources(
                documents(spark, docs), make_weights_df(spark, web=1.0, absent=9.0)
            )
        )
    )
    assert [(row.size, row.target, row.copies) for row in rows] == [
        (2, 4, 2),
        (90_000, 0, 0),
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert results(mix_sources(empty_df, assign_cyclic_weights(empty_df, (1,)))) == []
