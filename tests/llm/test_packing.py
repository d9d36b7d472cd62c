"""Tests that splitting and packing preserve token IDs and respect sequence capacity limits."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from histore.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from histore.llm.queries import TOKENIZER
from histore.llm.tokens import CachingEncoder, tokenize_and_split
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
)


def tokenizer_file(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    rng = random.Random(13)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), remembered=50
    )
    fragments = [
        "the",
        "A",
        "é",
        "7",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        ".",
        ",",
        "'s",
        "'",
        "<|endoftext|>",
        "\U0001f600",
    ]
    for _ in range(20):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(60)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_packed_sequences_contain_all_document_pieces(spark):
    rng = random.Random(14)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = [
        Doc(doc_id, make_random_text(rng, rng.randrange(40))) for doc_id in range(300)
    ]
    docs += [
        Doc(1000 + count, " a" * count) for count in (62, 63, 64, 127)
    ] + make_edge_case_docs()
    expected = Counter()
    for doc in docs:
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        spans = pairwise(sorted({0, *range(len(ids), 0, -64)}))
        expected.update(
            (doc.doc_id, n, start, tuple(ids[start:stop]))
            for n, (start, stop) in enumerate(spans)
        )

    pieces_df = tokenize_and_split(
        documents(spark, docs, "length"), tokenizer_file(), 64, 0
    )
    packed_df = pack_pieces(pieces_df, SequenceCapacity(64), block_pieces=1000)
    actual = [
        (r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.token_ids, "<u4")))
        for r in packed_df.collect()
    ]
    assert Counter(actual) == expected

    sequences = assemble_sequences(packed_df).collect()
    unpacked = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) <= 64
        unpacked.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    assert unpacked == Counter((doc_id, ids) for doc_id, _, _, ids in actual)
    assert len(sequences) <= 1.01 * sum(len(piece[3]) for piece in actual) / 64


def test_enforces_all_capacity_limits():
    lengths = np.random.default_rng(0).integers(1, 60, 500)
    sequence_ids, _ = pack_best_fit(
        lengths, SequenceCapacity(tokens=100, pieces=4, attention=3600)
    )
    max_usage = [np.bincount(sequence_ids, lengths**power).max() for power in (1, 0, 2)]
    assert max_usage[:2] == [100, 4]
    assert 3500 < max_usage[2] <= 3600


def test_capacity_weights_determine_best_fit_sequence():
    lengths = np.array([80, 45, 45, 5])
    assert pack_best_fit(lengths, SequenceCapacity(100, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(100, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_handles_invalid_lengths_and_column_name_collisions(spark):
    pieces_df = documents(
        spark,
        [Doc(length, "") for length in (None, -1, 4, 4, 11)],
        "offset",
        "sequence_id",
    )
    rows = results(
        pack_pieces(
            pieces_df.withColumnRenamed("doc_id", "length"), SequenceCapacity(8)
        )
    )
    actual = Counter((row.length, row.sequence_id, row.offset) for row in rows)
    assert actual == Counter(
        [(11, 0, 0), (4, 1, 0), (4, 1, 4), (None, 1, 8), (-1, 1, 8)]
    )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), tokenizer_file(), 8, 0)
        ).collect()
        == []
    )
