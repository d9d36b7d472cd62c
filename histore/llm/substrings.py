"""Exact substring deduplication: remove every long word sequence that occurs more than once, using suffix automata.

The corpus is matched against itself in shards of bounded size. Broadcasting every shard to every document would be
quadratic in the corpus size, so each shard is compared only with text that can match it:

- Passages that repeat even within a small sample form one shard. Its automaton is broadcast and matched map-side
  against all documents. This handles heavily duplicated text and common boilerplate without a shuffle.
- Every other window gets an anchor, the minimum hash of its n-grams (Schleimer et al., "Winnowing", 2003). Equal
  windows have equal anchors. A repeated anchor is assigned to the shard of one of its occurrences, and the excerpts
  around all its occurrences are shuffled there. One task builds that shard's automaton and matches the excerpts.
- A skewed anchor, with too many occurrences for one shard, falls back to counting its windows individually.

The sample and the limits only determine which path processes a window; they never change the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.llm.frames import (
    left_join_columns,
    digest,
    unique_column_name,
    scratch_tables,
    stored,
)
from histore.llm.suffix_automaton import SuffixAutomaton, build_automaton
from histore.llm.tasks import (
    Columns,
    CachedBroadcast,
    map_small_groups,
    map_texts,
    with_text_columns,
)
from histore.llm.words import (
    Words,
    to_binary_array,
    to_list_array,
    concat_ranges,
    find_run_starts,
    hash_windows,
)
from histore.operators.joins import null_safe_join, union_all

_RUNS_SCHEMA = "key binary, first int, stop int"
# A shard owns the anchors of at most this many consecutive windows of one document.
_SHARD_WINDOWS = 512
_SAMPLED_TEXT_BYTES = 1 << 14


def remove_repeated_spans(
    docs: DataFrame,
    width: int = 50,
    *,
    sample_docs: int = 2000,
    popular_words: int = 100_000,
    crowd: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the maximal ``removed_spans`` (``first`` word, ``stop``) and ``kept_text``.

    A word is removed if it is part of a window of ``width`` words that also occurs elsewhere in the input, including
    in the same document. All occurrences are removed, so a duplicate row loses all its words. Whitespace is preserved,
    except for the whitespace following a removed word. Texts shorter than ``width`` words are unchanged, and a null
    text stays null with a word count of zero. IDs may be null or duplicated.

    At most ``popular_words`` words are broadcast, and a shard receives at most ``crowd`` occurrences of one anchor.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    key = digest(doc_id, text)
    runs_col = unique_column_name(docs, "runs")
    texts = docs.select(key.alias("key"), F.col(text).cast("binary").alias("text"))
    frequent_passages = _find_frequent_passages(
        texts, width, sample_docs, popular_words
    )
    with scratch_tables(docs.sparkSession, "substrings") as store:
        spans = store(_match_frequent_passages(texts, frequent_passages, width))
        excerpts = store(
            _extract_excerpts(
                texts,
                store(_route_spans_to_shards(spans.filter("NOT matched"), crowd)),
                width,
            )
        )
        runs = union_all(
            [
                spans.filter("matched").select("key", "first", "stop"),
                _find_repeats_in_shards(excerpts.filter("shard IS NOT NULL"), width),
                _find_repeated_windows(excerpts.filter("shard IS NULL"), width),
            ]
        )
        repeats = stored(
            runs.groupBy("key").agg(
                F.collect_set(F.struct("first", "stop")).alias(runs_col)
            ),
            "repeats",
        )
    return with_text_columns(
        left_join_columns(docs, key, repeats),
        lambda chunk: _remove_spans(chunk, width),
        "n_words long, n_removed long, removed_spans array<struct<first: long, stop: long>>, kept_text string",
        text=F.col(text),
        runs=F.col(runs_col),
    ).drop(runs_col)


def _enumerate_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and the document index of every window."""
    counts = np.maximum(words.counts - width + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _compute_anchors(
    words: Words, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor (its minimum n-gram hash) and whether the window starts with that n-gram."""
    ngram_size = width // 3 + 1
    min_hashes = hashes = hash_windows(words.hashes(), ngram_size)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    anchors = min_hashes[starts]
    return anchors.view(np.int64), anchors == hashes[starts]


def _find_true_runs(
    mask: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values within each document."""
    bounds = np.append(find_run_starts(mask, doc_idx), len(mask))
    is_true_run = mask[bounds[:-1]]
    return bounds[:-1][is_true_run], bounds[1:][is_true_run]


def _find_frequent_passages(
    texts: DataFrame, width: int, sample_docs: int, word_budget: int
) -> list[bytes]:
    """Return passages that repeat in a bounded sample, most frequent first, up to ``word_budget`` words in total."""
    is_sampled = F.pmod(F.xxhash64("key"), F.lit(max(texts.count(), 1))) < sample_docs
    sample = (
        texts.filter(is_sampled & (F.length("text") <= _SAMPLED_TEXT_BYTES))
        .select("text")
        .limit(2 * sample_docs)
    )
    words = Words(sample.toArrow()["text"].combine_chunks())
    starts, doc_idx = _enumerate_windows(words, width)
    _, first_idx, counts = np.unique(
        hash_windows(words.hashes(), width)[starts],
        return_index=True,
        return_counts=True,
    )
    freqs = np.zeros(len(starts), np.int64)
    freqs[first_idx] = counts
    passages = []
    for first, stop in sorted(
        zip(*_find_true_runs(freqs > 1, doc_idx)),
        key=lambda run: -freqs[run[0] : run[1]].mean(),
    ):
        if stop - first + width - 1 <= word_budget:
            word_budget -= stop - first + width - 1
            passages.append(words.between(starts[first], starts[stop - 1] + width))
    return passages


def _match_frequent_passages(
    texts: DataFrame, passages: list[bytes], width: int
) -> DataFrame:
    """Group each text's windows into spans that either ``matched`` the passages or share one anchor occurrence."""
    spark = texts.sparkSession
    reference = Words(pa.array(passages, pa.binary()))
    automaton = CachedBroadcast(
        spark,
        SuffixAutomaton,
        *build_automaton((passage.split(), 2) for passage in passages),
    )
    passage_anchors = CachedBroadcast(
        spark,
        np.unique,
        _compute_anchors(reference, _enumerate_windows(reference, width)[0], width)[0],
    )

    def match_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        starts, doc_idx = _enumerate_windows(words, width)
        anchors, is_leading = _compute_anchors(words, starts, width)
        anchor_bounds = np.append(find_run_starts(anchors), len(anchors))
        may_match = np.repeat(
            np.isin(anchors[anchor_bounds[:-1]], passage_anchors.get()),
            np.diff(anchor_bounds),
        )
        matched = np.zeros(len(starts), bool)
        for first, stop in zip(*_find_true_runs(may_match, doc_idx)):
            excerpt = words.between(starts[first], starts[stop - 1] + width)
            for begin, end in automaton.get().repeated_windows(excerpt.split(), width):
                matched[first + begin : first + end] = True
        # A span ends when its anchor slides out of the window, so two equal windows never share a span.
        anchors[matched], is_leading[matched] = 0, False
        bounds = np.append(
            find_run_starts(
                doc_idx, matched, anchors, np.cumsum(is_leading) - is_leading
            ),
            len(starts),
        )
        span_starts = bounds[:-1]
        first = starts[span_starts] - words.bounds[doc_idx[span_starts]]
        return (
            chunk["key"].take(doc_idx[span_starts]),
            first,
            first + np.diff(bounds),
            anchors[span_starts],
            matched[span_starts],
        )

    return map_texts(
        texts, match_chunk, f"{_RUNS_SCHEMA}, anchor long, matched boolean"
    )


def _route_spans_to_shards(spans: DataFrame, crowd: int) -> DataFrame:
    """Assign a shard to each span with a repeated anchor and group by document. Skewed anchors get a null shard."""
    anchors = spans.groupBy("anchor").agg(
        F.expr("count(*) AS places"),
        F.expr(f"min(xxhash64(key, first div {_SHARD_WINDOWS})) AS home"),
    )
    shards = anchors.filter("places > 1").selectExpr(
        "anchor", f"IF(places <= {crowd}, home, NULL) AS shard"
    )
    routed = null_safe_join(spans, shards, ["anchor"])
    return routed.groupBy("key").agg(
        F.expr("sort_array(collect_set(struct(first, stop, shard))) AS route")
    )


def _extract_excerpts(texts: DataFrame, routes: DataFrame, width: int) -> DataFrame:
    """Extract the text of the routed spans, merging adjacent spans with the same shard into one excerpt."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        doc_idx = chunk["route"].value_parent_indices().to_numpy()
        starts, stops, shards = chunk["route"].flatten().flatten()
        starts = starts.to_numpy()
        stops = stops.to_numpy()
        island_ids = np.cumsum(starts != np.roll(stops, 1))
        first_idx = find_run_starts(doc_idx, island_ids, shards.fill_null(0).to_numpy())
        doc_offsets = words.bounds[doc_idx[first_idx]]
        last_idx = np.append(first_idx[1:], len(doc_idx)) - 1
        excerpts = list(
            map(
                words.between,
                doc_offsets + starts[first_idx],
                doc_offsets + stops[last_idx] + width - 1,
            )
        )
        return (
            chunk["key"].take(doc_idx[first_idx]),
            starts[first_idx],
            excerpts,
            shards.take(first_idx),
        )

    return map_texts(
        texts.join(routes, "key"),
        extract_from_chunk,
        "key binary, first int, text binary, shard long",
    )


def _find_repeats_in_shards(excerpts: DataFrame, width: int) -> DataFrame:
    def match_shard(shard: list[tuple]) -> Iterator[tuple]:
        counts = Counter(excerpt for _, _, excerpt in shard)
        words = {excerpt: excerpt.split() for excerpt in counts}
        automaton = build_automaton(zip(words.values(), counts.values()))
        runs = {
            excerpt: automaton.repeated_windows(words[excerpt], width)
            for excerpt in counts
        }
        return (
            (key, first + begin, first + end)
            for key, first, excerpt in shard
            for begin, end in runs[excerpt]
        )

    return map_small_groups(
        excerpts.select("shard", "key", "first", "text"),
        ["shard"],
        match_shard,
        _RUNS_SCHEMA,
    )


def _find_repeated_windows(excerpts: DataFrame, width: int) -> DataFrame:
    def fingerprint_windows(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        (starts, excerpt_idx), hashes = _enumerate_windows(words, width), words.hashes()
        first = (
            starts - words.bounds[excerpt_idx] + chunk["first"].to_numpy()[excerpt_idx]
        )
        hash_halves = [
            hash_windows(hashes, width, lane)[starts].view(np.int64)
            for lane in range(2)
        ]
        return chunk["key"].take(excerpt_idx), first, *hash_halves

    windows = map_texts(
        excerpts, fingerprint_windows, "key binary, first int, high long, low long"
    )
    duplicates = windows.groupBy("high", "low").count().filter("count > 1")
    return null_safe_join(windows, duplicates, ["high", "low"], "semi").selectExpr(
        "key", "first", "first + 1 AS stop"
    )


def _remove_spans(chunk: pa.RecordBatch, width: int) -> Columns:
    words = Words(chunk["text"])
    doc_offsets = words.bounds[chunk["runs"].value_parent_indices().to_numpy()]
    starts, stops = (
        doc_offsets + positions.to_numpy()
        for positions in chunk["runs"].flatten().flatten()
    )
    num_bins = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=num_bins)
        - np.bincount(stops + width - 1, minlength=num_bins)
    )
    doc_idx = words.owners()
    starts, stops = _find_true_runs(coverage[:-1] > 0, doc_idx)
    doc_idx, doc_offsets = doc_idx[starts], words.bounds[doc_idx[starts]]

    text_ends = words.text_starts[1:] - 1
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(np.append(words.starts, len(words.data))[stops], text_ends[doc_idx])
        - byte_starts
    )
    keep_mask[concat_ranges(byte_starts, byte_lengths)] = False
    removed_bytes = np.bincount(doc_idx, byte_lengths, len(chunk)).astype(np.int64) + 1
    kept_text = to_binary_array(
        words.data[keep_mask],
        words.text_starts - np.append(0, np.cumsum(removed_bytes)),
    ).view(pa.string())
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, stops - doc_offsets], ["first", "stop"]
    )
    return (
        words.counts,
        np.bincount(doc_idx, stops - starts, len(chunk)).astype(np.int64),
        to_list_array(spans, np.searchsorted(doc_idx, np.arange(len(chunk) + 1))),
        pc.if_else(chunk["text"].is_valid(), kept_text, None),
    )
