"""Score texts with a context-tree model of the corpus and a word unigram baseline.

Both models are tables with one log probability per *item*: a byte in its context, or a word. They cover every item
in the corpus and grow with it, so only the most frequent items are broadcast. The remaining items are looked up
with a join, which has no hot keys because those items are rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histore.llm import context_tree
from histore.llm.frames import Store, left_join_columns, digest, scratch_tables, stored
from histore.llm.tasks import (
    Batches,
    Columns,
    CachedBroadcast,
    map_batches,
    map_texts,
    sum_by_key,
    iter_text_chunks,
)
from histore.llm.words import Words, to_list_array

ItemExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNTING_CHUNK_BYTES = 1 << 21
_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    *,
    depth: int = 4,
    broadcast_items: int = 1 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows matching ``train_filter`` (all by default) and add the following columns to every row.

    - ``n_bytes``, ``score`` (log10 probability) and ``bits_per_byte`` under context-tree weighting over ``depth``
      bytes. The model is frozen: it does not adapt while scoring a text.
    - ``n_tokens`` (words plus an end token), ``n_known`` (tokens seen in training), ``train_tokens``, and
      ``base_score``, the log10 probability under the unigram model with add-one smoothing. Words are identified by
      a 64-bit hash.

    ASCII letters are lowercased and whitespace is normalized to a single space. Null or empty text contains only
    the end token. A null ``train_filter`` value is treated as false, duplicate rows each count in training, and ids
    may be null or duplicated. With no training rows, every byte costs eight bits. Each model broadcasts at most
    ``broadcast_items`` items.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(f"depth must lie in 0 to {context_tree.MAX_DEPTH}")
    key = digest(doc_id, text)
    extract_ngrams = partial(context_tree.byte_grams, depth=depth)
    is_training = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    texts = docs.select(
        key.alias("key"), is_training.alias("trains"), F.col(text).alias("text")
    )
    with scratch_tables(docs.sparkSession, "scoring") as store:
        tree_model = store(
            context_tree.fit(store(_count_items(texts, extract_ngrams)), depth, store)
        )
        byte_scores = _sum_log_probabilities(
            texts, extract_ngrams, tree_model, broadcast_items, store
        ).selectExpr(
            "key",
            "items AS n_bytes",
            "log10 AS score",
            "-log10 * log2(10) / items AS bits_per_byte",
        )
        word_counts = store(_count_items(texts, _tokenize_words))
        train_tokens, vocab_size = word_counts.selectExpr(
            "coalesce(sum(trained), 0)", "count_if(trained > 0)"
        ).first()
        unigram_model = word_counts.withColumn(
            "log10", F.log10((F.col("trained") + 1) / (train_tokens + vocab_size + 1))
        )
        word_scores = _sum_log_probabilities(
            texts, _tokenize_words, unigram_model, broadcast_items, store
        ).selectExpr(
            "key",
            "items AS n_tokens",
            "known AS n_known",
            f"{train_tokens}L AS train_tokens",
            "log10 AS base_score",
        )
        scores = stored(byte_scores.join(word_scores, "key"), "scores")
    return left_join_columns(docs, key, scores)


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_items(texts: DataFrame, extract_items: ItemExtractor) -> DataFrame:
    """Count each ``item`` in all texts (``seen``) and in training texts (``trained``), with map-side aggregation."""

    def count_per_chunk(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _COUNTING_CHUNK_BYTES):
            train_flags = chunk["trains"].to_numpy(zero_copy_only=False)
            for is_training in np.unique(train_flags):
                items, counts = (
                    pa.array(
                        extract_items(chunk["text"].filter(train_flags == is_training))[
                            0
                        ]
                    )
                    .value_counts()
                    .flatten()
                )
                yield items, counts.to_numpy() * is_training, counts

    schema = "item long, trained long, seen long"
    partial_counts = map_batches(
        texts.drop("key"), lambda batches: sum_by_key(count_per_chunk(batches)), schema
    )
    return partial_counts.groupBy("item").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
    )


def _collect_frequent_items(model: DataFrame, limit: int) -> pa.Table:
    """Collect repeated items, using the lowest power-of-two frequency threshold that selects at most ``limit``."""
    bit_length, min_bits = F.length(F.bin("seen")), 65
    for num_bits, num_items in sorted(
        model.where("seen > 1").groupBy(bit_length).count().collect(), reverse=True
    ):
        if num_items > limit:
            break
        min_bits, limit = num_bits, limit - num_items
    return (
        model.where(bit_length >= min_bits)
        .selectExpr("item", "log10", "trained > 0 AS known")
        .toArrow()
    )


def _sum_log_probabilities(
    texts: DataFrame,
    extract_items: ItemExtractor,
    model: DataFrame,
    broadcast_limit: int,
    store: Store,
) -> DataFrame:
    """Return each key's item count (``items``), count seen in training (``known``) and total ``log10`` probability."""
    frequent_items = CachedBroadcast(
        texts.sparkSession,
        # A lookup miss returns index -1, which selects the appended defaults.
        lambda items, log_probs, known: (
            pd.Index(items),
            np.append(log_probs, 0.0),
            np.append(known, False),
        ),
        *(
            column.to_numpy()
            for column in _collect_frequent_items(model, broadcast_limit).columns
        ),
    )

    def score_frequent_items(chunk: pa.RecordBatch) -> Columns:
        (items, offsets), (index, log_probs, known) = (
            extract_items(chunk["text"]),
            frequent_items.get(),
        )
        positions = index.get_indexer(items)
        misses = np.flatnonzero(positions < 0)
        sums = np.add.reduceat(
            known[positions], offsets[:-1], dtype=np.int64
        ), np.add.reduceat(log_probs[positions], offsets[:-1])
        return (
            chunk["key"],
            np.diff(offsets),
            *sums,
            to_list_array(items[misses], np.searchsorted(misses, offsets)),
        )

    schema = "key binary, items long, known long, log10 double, rare array<long>"
    frequent_scores = store(
        map_texts(texts, score_frequent_items, schema).dropDuplicates(["key"])
    )
    rare_scores = frequent_scores.selectExpr("key", "explode(rare) AS item").join(
        model, "item"
    )
    partial_scores = frequent_scores.drop("rare").union(
        rare_scores.selectExpr("key", "0L", "bigint(trained > 0)", "log10")
    )
    return partial_scores.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("items", "known", "log10"))
    )
