"""End-to-end and per-stage tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from histore.llm.frames import stored
from tests.llm.corpora import (
    Doc,
    documents,
    edited,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)

EDGE_CASE_DOCS = make_edge_case_docs(long_words=20_000)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Return a function that writes the documents and labels tables and returns their directory."""

    def write_corpus(docs, labels):
        docs_df = documents(spark, docs, "kept", "copies", "given").withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, monkeypatch):
    rng = random.Random(15)
    clean = [
        Doc(
            n,
            f"{make_random_text(rng, 90)}\nSubscribe to issue {n} today",
            source=f"s{n % 3}",
        )
        for n in range(300)
    ]
    junk = [
        Doc(n, make_random_text(rng, 90).replace(" ", "### ")) for n in range(300, 320)
    ]
    duplicates = [
        Doc(400, clean[5].text),
        Doc(401, edited(rng, clean[6].text.split("\n")[0], 1)),
    ]
    labels = [(doc.doc_id, int(doc in clean)) for doc in clean + junk[:10]]
    input_dir = corpus_dir(
        clean + junk + duplicates + make_edge_case_docs(long_words=3000), labels
    )
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df, name: stage_outputs.setdefault(name, stored(df, name)),
    )

    pieces = corpus_pipeline.run(spark, input_dir).collect()
    *intermediate_dfs, _ = stage_outputs.values()
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in intermediate_dfs
    )
    filtered, trimmed, deduplicated, mixed = map(results, intermediate_dfs)

    expected_ids = [*range(300), -5, -7, -8, -8, None]
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*expected_ids, -7, 400, 401]
    )
    assert [row.doc_id for row in trimmed if "Subscribe" in row.text] == [0]
    assert len(trimmed) == len(filtered)
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected_ids)
    assert set(mixed) < set(deduplicated)
    assert set(Counter(mixed).values()) == {1, 2}
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.fixture
def on_odd_rows(spark, corpus_dir):
    """Return a function that runs one stage on all edge-case documents, including those normally dropped upstream."""
    input_dir = corpus_dir(EDGE_CASE_DOCS, [(None, 1), (-5, None)])
    return lambda stage: stage(
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )


def to_doc_multiset(df):
    rows = results(df)
    assert all(row.kept == row.copies == row.given == "extra" for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return Counter(Doc(row.doc_id, row.text, row.lang, row.source) for row in rows)


def test_quality_filter_drops_only_short_edge_case_rows(on_odd_rows):
    expected = Counter(
        doc for doc in EDGE_CASE_DOCS if len(split_into_words(doc.text)) >= 50
    )
    assert to_doc_multiset(on_odd_rows(corpus_pipeline.keep_quality)) == expected


def test_line_deduplication_preserves_edge_case_rows(on_odd_rows):
    assert to_doc_multiset(on_odd_rows(corpus_pipeline.drop_boilerplate)) == Counter(
        EDGE_CASE_DOCS
    )


def test_near_deduplication_keeps_each_edge_case_row_once(on_odd_rows):
    assert to_doc_multiset(on_odd_rows(corpus_pipeline.drop_near_copies)) == Counter(
        set(EDGE_CASE_DOCS)
    )


def test_mixing_repeats_blank_rows_once_per_full_source_epoch(on_odd_rows):
    input_counts = Counter(EDGE_CASE_DOCS)
    mixed_counts = to_doc_multiset(on_odd_rows(corpus_pipeline.mix_sources))
    assert mixed_counts.keys() == input_counts.keys()
    for doc, count in input_counts.items():
        # The null source is small enough that every row is upsampled to two copies.
        allowed_copies = (
            {2} if doc.source is None else {1, 2} if split_into_words(doc.text) else {1}
        )
        assert mixed_counts[doc] / count in allowed_copies


def test_packing_includes_every_edge_case_row(on_odd_rows):
    pieces = on_odd_rows(corpus_pipeline.pack_sequences).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        doc.doc_id for doc in EDGE_CASE_DOCS
    )
    assert [bytes(piece.token_ids) for piece in pieces if piece.doc_id in (-1, -2)] == [
        bytes(4)
    ] * 2


def test_handles_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([], [])).collect() == []
