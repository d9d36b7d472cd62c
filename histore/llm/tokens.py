"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from histore.llm.tasks import Columns, CachedBroadcast, map_texts
from histore.llm.words import (
    counts_to_bounds,
    to_binary_array,
    is_letter,
    concat_ranges,
    get_bytes_and_offsets,
)

# Use large chunks because the cached fragments are rehashed for every chunk.
_CHUNK_BYTES = 3 << 20
_FRAGMENT_BATCH_SIZE = 4096


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    length: int,
    eos_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece, with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``.

    Each document is encoded with the ``tokenizers`` file, without adding special tokens, and ``eos_id`` is appended.
    Only documents longer than ``length`` tokens are split; the first piece holds the remainder. ``token_ids`` contains
    little-endian uint32 values. A null or empty text produces only the EOS token. Null document IDs are preserved, and
    duplicate rows produce duplicate pieces. The tokenizer is broadcast, so executors do not need a copy of the file.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    encoder = CachedBroadcast(
        docs.sparkSession,
        CachingEncoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, bounds = encoder.get().encode(chunk["text"])
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        doc_lengths = np.diff(bounds) + 1
        counts = -(-doc_lengths // length)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
        piece = concat_ranges(np.zeros_like(counts), counts)
        end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece) * length
        start = np.maximum(end - length, 0)
        return (
            chunk["doc_id"].take(doc_idx),
            piece,
            start,
            end - start,
            to_binary_array(ids, counts_to_bounds(end - start)),
        )

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, start long, length long, token_ids binary"
    return map_texts(texts, tokenize_chunk, schema, _CHUNK_BYTES)


class CachingEncoder:
    """Tokenizer wrapper that caches the token IDs of up to ``remembered`` distinct text fragments.

    The output matches the tokenizer's, because texts are split only where byte-level pre-tokenization is guaranteed
    to split them too. For any other kind of tokenizer, each text is a single fragment.
    """

    def __init__(
        self,
        tokenizer_json: str,
        remembered: int = 750_000,
        max_cache_bytes: int = 16 << 20,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(json.loads(tokenizer_json))
        self._limits = remembered, max_cache_bytes
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's start offset plus the final end offset."""
        data, text_starts = get_bytes_and_offsets(
            texts.cast(pa.binary()).fill_null(b"")
        )
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        ids = self._look_up(to_binary_array(data, bounds))
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(bounds, text_starts)
        ].astype(np.int64)

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        num_cached = len(self._fragments)
        dict_array = pa.concat_arrays([self._fragments, fragments]).dictionary_encode()
        id_arrays = [self._ids]
        for start in range(
            num_cached, len(dict_array.dictionary), _FRAGMENT_BATCH_SIZE
        ):
            cache_misses = dict_array.dictionary.slice(
                start, _FRAGMENT_BATCH_SIZE
            ).to_numpy(zero_copy_only=False)
            decoded = [fragment.decode(errors="replace") for fragment in cache_misses]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        ids = pa.concat_arrays(id_arrays)
        # Keep the earliest fragments in the cache, since they tend to be the most frequent.
        max_entries, max_bytes = self._limits
        cache_size = min(
            max_entries,
            int(
                np.searchsorted(
                    get_bytes_and_offsets(dict_array.dictionary)[1], max_bytes, "right"
                )
            )
            - 1,
        )
        self._fragments, self._ids = (
            dict_array.dictionary[:cache_size],
            ids[:cache_size],
        )
        return ids.take(dict_array.indices[num_cached:])


def _cuts_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
    )
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config.get("added_tokens", [])
    )
    return bool(is_plain_byte_level) and not (
        may_cross_boundary or config.get("normalizer") or config["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the text can safely be split.

    Boundaries fall before a space that precedes a letter, between a letter and a period or comma, and between a
    letter, period or comma and a following space or newline.
    """
    is_alpha = is_letter(data)
    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_whitespace = is_space | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_alpha[:-1] & (is_punct | is_whitespace)[1:]
        | is_punct[:-1] & is_whitespace[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_alpha[1:]
    return is_boundary
