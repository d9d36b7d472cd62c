"""Near-duplicate detection using MinHash LSH with tensored banding.

See Andoni and Indyk, "Efficient algorithms for substring near neighbor problem" (2006). A half-key combines a few
minhashes, and each pair of a document's m half-keys is its key in one LSH table. This gives m(m-1)/2 tables from only
m half-keys, roughly the square root of what standard banding computes. Table keys match only if both halves do, so
half-keys are counted first and most documents are filtered out before any table key is generated.

Every edge is verified against the full shingle sets, and buckets are never expanded into all pairs. Identical sets
are deduplicated into one node. Each node is first compared with a single pivot from its buckets. Buckets that still
span multiple components are then resolved exactly by prefix filtering (see `histore.llm.prefix_filter`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.llm.frames import (
    Store,
    left_join_columns,
    digest,
    unique_column_name,
    scratch_tables,
    stored,
)
from histore.llm.prefix_filter import (
    find_cross_component_candidates,
    build_prefix_index,
)
from histore.llm.tasks import Batches, Columns, map_batches, map_small_groups, map_texts
from histore.llm.words import (
    Words,
    counts_to_bounds,
    distinct_per_run,
    to_list_array,
    matrix_rows,
    mix,
    concat_ranges,
    hash_windows,
)
from histore.operators.components import connected_components
from histore.operators.joins import null_safe_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. Each half-key combines ``half_size`` minhashes. ``miss`` is the maximum probability that a pair exactly
    at the threshold shares no bucket (the false negative rate).
    """

    percent: int = 80
    shingle_words: int = 5
    half_size: int = 3
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.half_size > 0
            and self.miss > 0
        ):
            raise ValueError(
                "percent must lie in 1 to 100, and the other settings must be positive"
            )

    def halves(self) -> int:
        """Return the minimum number of half-keys that keeps the false negative rate within ``miss``."""
        p_match = (self.percent / 100) ** self.half_size
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1) <= self.miss
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_links: int = 200_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (true for that document).

    Matching is case-insensitive for ASCII letters. A text shorter than the shingle width forms a single shingle. A
    null or blank text has no shingles and forms its own component. Rows are matched on text only, so rows with the
    same id may be in different components. ``component_id`` is null only if every id in the component is null.
    Duplicate rows get the same result. ``block_links`` is the approximate maximum number of edges merged per task.
    """
    components = _find_duplicate_components(docs, similarity, block_links, doc_id, text)
    return left_join_columns(
        docs,
        digest(doc_id, text),
        components.select("key", "n_shingles", "component_id", "kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_links: int = 200_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one row per `find_near_duplicates` component, even if its smallest id is duplicated or null."""
    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, digest(doc_id, text))
    canonical = (
        _find_duplicate_components(docs, similarity, block_links, doc_id, text)
        .filter("chosen")
        .withColumnRenamed("key", key_col)
    )
    deduplicated = keyed.join(canonical.filter("repeats = 1"), key_col, "semi")
    duplicate_keys = canonical.filter("repeats > 1")
    if not duplicate_keys.isEmpty():
        # Group only the rows known to have duplicates. Each task deduplicates map-side before the shuffle.
        deduplicated = deduplicated.union(
            keyed.join(duplicate_keys, key_col, "semi").dropDuplicates([doc_id, text])
        )
    return deduplicated.drop(key_col)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the texts' offsets into it."""
    words = Words(texts, lower=True)
    # Zero-pad between texts so that a short text still fills one shingle.
    offsets = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.starts) + len(texts) * width, np.uint64)
    padded[concat_ranges(offsets, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_windows(padded, width)[concat_ranges(offsets, counts)].view(
        np.int64
    )
    return distinct_per_run(shingles, counts_to_bounds(counts))[:2]


def compute_half_keys(
    shingles: np.ndarray, bounds: np.ndarray, n_half_keys: int, half_size: int
) -> np.ndarray:
    """Return a matrix with one row of half-keys per shingle set."""
    multipliers = mix(
        np.arange(1, n_half_keys * half_size + 1, dtype=np.uint64)
    ) | np.uint64(1)
    keys = np.zeros((len(bounds) - 1, n_half_keys), np.uint64)
    nonempty = np.flatnonzero(np.diff(bounds))
    minhashes = [
        np.minimum.reduceat(shingles.view(np.uint64) * multiplier, bounds[nonempty])
        for multiplier in multipliers
    ]
    for part in np.split(np.stack(minhashes, axis=1), half_size, axis=1):
        keys[nonempty] = mix(keys[nonempty] + part)
    return keys.view(np.int64)


def _find_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_links: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    texts = docs.select(
        digest(doc_id, text).alias("key"),
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
    )
    with scratch_tables(docs.sparkSession, "minhash") as store:
        signatures = store(_compute_signatures(texts, similarity))
        distinct_sets = signatures.groupBy("content").agg(
            F.expr("min(struct(key, halves, n_shingles)) AS one")
        )
        nodes = store(
            distinct_sets.select(
                "content", "one.*", F.monotonically_increasing_id().alias("node")
            )
        )
        roots = _cluster_similar_nodes(
            texts, nodes.filter("n_shingles > 0"), similarity, block_links, store
        )
        components = _with_component_ids(nodes, roots).select("content", "part")
        row_counts = signatures.groupBy("key", "doc_id", "content", "n_shingles").agg(
            F.expr("count(*) AS repeats")
        )
        members = store(null_safe_join(row_counts, components, ["content"]))
        canonical = members.groupBy("part").agg(
            F.expr("min(struct(isnull(doc_id), doc_id, key)) AS leader")
        )
        labelled = null_safe_join(members, canonical, ["part"]).selectExpr(
            "key",
            "n_shingles",
            "leader.doc_id AS component_id",
            "doc_id <=> leader.doc_id AS kept",
            "key = leader.key AS chosen",
            "repeats",
        )
        return stored(labelled, "components")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's half-keys and shingle set digest (``content``). Empty sets use the row key to stay distinct."""

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, bounds = compute_shingle_sets(chunk["text"], similarity.shingle_words)
        content_hashes = [
            xxhash.xxh3_128_digest(shingles[start:stop]) if stop > start else key
            for key, (start, stop) in zip(
                chunk["key"].to_pylist(), pairwise(bounds.tolist())
            )
        ]
        half_keys = compute_half_keys(
            shingles, bounds, similarity.halves(), similarity.half_size
        )
        return (
            chunk["key"],
            chunk["doc_id"],
            content_hashes,
            np.diff(bounds),
            matrix_rows(half_keys),
        )

    id_schema = f"key binary, doc_id {dict(texts.dtypes)['doc_id']}"
    return map_texts(
        texts,
        hash_chunk,
        f"{id_schema}, content binary, n_shingles long, halves array<long>",
    )


def _cluster_similar_nodes(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_links: int,
    store: Store,
) -> DataFrame:
    """Map each ``node`` that has a near duplicate to the ``root`` of its connected component."""
    buckets = store(
        _with_pivots(_assign_lsh_buckets(store(_find_shared_half_keys(nodes))))
    )
    shingle_sets = store(
        _build_full_shingle_sets(
            texts,
            nodes.join(buckets.select("node").distinct(), "node"),
            similarity.shingle_words,
        )
    )

    def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = store(_verify_candidate_pairs(pairs, shingle_sets, similarity.percent))
        return (
            roots
            if edges.isEmpty()
            else _compute_components(edges.union(roots), block_links)
        )

    roots = merge_components(
        nodes.selectExpr("node", "node AS root").limit(0), _select_best_pivots(buckets)
    )
    bucket_status = (
        _with_component_ids(buckets, roots)
        .groupBy("bucket")
        .agg(F.expr("min(part) < max(part) AS open"))
    )
    unresolved_nodes = store(
        null_safe_join(buckets, bucket_status.filter("open"), ["bucket"], "semi")
        .select("node")
        .distinct()
    )
    if unresolved_nodes.isEmpty():
        return roots
    prefixes = build_prefix_index(
        shingle_sets.join(unresolved_nodes, "node"), similarity.percent, store
    )
    # Exact counts identify each group's most representative member. Trying it first leaves few pairs for the last step.
    prefix_pivots = _with_pivots(
        prefixes.selectExpr("node", "shingle AS bucket", "rest / size AS merit")
    )
    roots = merge_components(
        roots, _filter_cross_component_pairs(_select_best_pivots(prefix_pivots), roots)
    )
    return merge_components(
        roots,
        find_cross_component_candidates(
            _with_component_ids(prefixes, roots), similarity.percent, store
        ),
    )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Collect the half-keys each node shares with other nodes, keeping nodes that have at least two.

    The pivot score ``merit`` is the total frequency of those half-keys.
    """
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    shared = null_safe_join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), ["half"]
    )
    shared_by_node = shared.groupBy("node").agg(
        F.expr("sort_array(collect_list(half)) AS halves"),
        F.expr("sum(count) AS merit"),
    )
    return shared_by_node.filter("size(halves) > 1")


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    keys_expr = "flatten(transform(halves, (one, i) -> transform(slice(halves, 1, i), other -> xxhash64(one, other))))"
    return nodes.selectExpr("node", "merit", f"explode({keys_expr}) AS bucket")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``, the member with the highest ``merit``, and drop singleton buckets."""
    pivots = members.groupBy("bucket").agg(
        F.expr("max(struct(merit, node)).node AS pivot"), F.expr("count(*) AS n")
    )
    return null_safe_join(members, pivots.filter("n > 1"), ["bucket"]).select(
        "node", "bucket", "pivot"
    )


def _select_best_pivots(members: DataFrame) -> DataFrame:
    """Pair each node with the most frequent pivot across its buckets, excluding itself."""
    pair_counts = members.filter("node <> pivot").groupBy("node", "pivot").count()
    return pair_counts.groupBy("node").agg(
        F.expr("max(struct(count, pivot)).pivot AS other")
    )


def _build_full_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["node"], to_list_array(*compute_shingle_sets(chunk["text"], width))

    node_texts = texts.join(nodes.select("key", "node"), "key").dropDuplicates(["key"])
    return map_texts(
        node_texts.select("node", "text"),
        shingle_chunk,
        "node long, shingles array<long>",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        merged = np.sort(
            np.concatenate([left.values.to_numpy(), right.values.to_numpy()]),
            kind="stable",
        )
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= percent * (len(merged) - intersection_size)

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            is_match = np.fromiter(
                map(meets_threshold, batch["shingles"], batch["others"]), bool
            )
            yield batch.select(["node", "other"]).filter(is_match).columns

    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "others"), "other"
    )
    return map_batches(joined, verify_batches, "node long, root long")


def _compute_components(edges: DataFrame, block_links: int) -> DataFrame:
    """Compute connected components, running union-find per block first to avoid most distributed iterations."""

    def contract_edges(block: list[tuple]) -> list[tuple]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for edge in block:
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
        return [(node, find_root(node)) for node in parents]

    blocks = edges.withColumn(
        "block",
        F.pmod(F.xxhash64("node"), F.lit(math.ceil(edges.count() / block_links))),
    )
    return connected_components(
        map_small_groups(blocks, ["block"], contract_edges, "node long, root long"),
        "node",
        "root",
    )


def _with_component_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's current component id as ``part``, defaulting to the node's own id."""
    return (
        df.join(roots, "node", "left")
        .withColumn("part", F.coalesce("root", "node"))
        .drop("root")
    )


def _filter_cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = _with_component_ids(pairs, roots).join(
        roots.toDF("other", "root"), "other", "left"
    )
    return joined.filter("part <> coalesce(root, other)").select("node", "other")
