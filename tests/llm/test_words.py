"""Tests that the vectorized text kernels match plain Python on arbitrary text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histore.llm.context_tree import byte_grams
from histore.llm.minhash import compute_half_keys, compute_shingle_sets
from histore.llm.tasks import sum_by_key, iter_text_chunks
from histore.llm.voters import Terms
from histore.llm.words import Words
from tests.llm.corpora import split_into_words

PIECES = st.sampled_from(
    [
        "a",
        "A",
        "é",
        "É",
        "\x00",
        "x" * 7,
        "y" * 60,
        " ",
        "\t",
        "\n",
        "\x0b",
        "\x1c",
        " ",
    ]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=6)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_words_match_reference_and_hash_consistently(texts, lower):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [word for text in texts for word in split_into_words(text, lower)]
    assert [
        words.between(i, i + 1).decode() for i in range(len(words.starts))
    ] == expected
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_chunking_keeps_rows_intact_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["aa", None, "bbb", "c" * 20, "d", ""]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch, batch[:0]], limit=5)
    ]
    assert chunks == [["aa", None, "bbb"], ["c" * 20], ["d", ""]]


def test_sum_by_key_preserves_totals_across_flushes():
    keys = np.random.default_rng(0).integers(0, 50, (20, 10))
    totals = Counter()
    batches = list(
        sum_by_key(((part, np.ones(10, np.int64)) for part in keys), limit=8)
    )
    for batch_keys, counts in batches:
        totals.update(dict(zip(batch_keys.to_pylist(), counts.to_pylist())))
    assert len(batches) > 1
    assert totals == Counter(keys.ravel().tolist())


@pytest.mark.parametrize("texts", [[None], ["", " \n"]])
def test_kernels_handle_chunk_with_no_words(texts):
    chunk = pa.array(texts, pa.string())
    assert compute_half_keys(*compute_shingle_sets(chunk, 5), 2, 3).tolist() == [
        [0, 0]
    ] * len(texts)
    assert [part.size for part in Terms(chunk).distinct()] == [0, 0]
    assert byte_grams(chunk, 1)[0].tolist() == [0x0A0A] * len(texts)
