"""Remove boilerplate lines, including those with variable fields, using Drain log template mining.

See He et al., "Drain: an online log parsing approach with fixed depth tree" (2017). Tokens containing a digit are
masked. Each line is routed to a leaf by its token count and leading tokens. It then either matches the leaf's most
similar template, turning mismatched tokens into wildcards, or starts a new template. Lines whose template recurs
across documents are dropped.

Lines are shuffled as 32-bit token codes and deduplicated before parsing. To handle skew, each leaf's lines are sorted
and split into runs of bounded length that are parsed in parallel. The resulting templates and unmatched lines are
then merged by the same rule: a similarity join links them, and each connected component is parsed again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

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
from histore.llm.tasks import Columns, map_small_groups, map_texts, with_text_columns
from histore.llm.words import Words, to_binary_array, is_digit, mix
from histore.operators.components import connected_components
from histore.operators.joins import null_safe_join
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    sum_aggregator,
)

WILDCARD = "<*>"

_VARIABLE, _NUMBER = 0, 1


def drop_template_lines(
    docs: DataFrame,
    *,
    min_texts: int = 5,
    keep_first: bool = False,
    depth: int = 2,
    similarity: float = 0.7,
    run_lines: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_texts`` distinct texts.

    Adds ``kept_text``, ``n_lines``, ``n_dropped``, the zero-based ``dropped_lines`` and their ``templates``.

    With ``keep_first``, a template's lines are retained in the text with the smallest id. Lines sharing a template
    have the same token count and first ``depth`` tokens, and match on at least a ``similarity`` fraction of all
    tokens. Ties go to the first template. Identical texts and duplicate rows count as one text and get the same
    result, so they are left for document-level deduplication.

    Lines are split on line feeds. Blank lines are neither counted nor dropped, and all-numeric lines are not masked.
    A null text stays null and has no lines. Null ids are allowed and sort last.
    """
    key = digest(text)
    drops_col = unique_column_name(docs, "drops")
    texts = docs.select(
        key.alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")
    )
    schema = f"key binary, doc_id {dict(texts.dtypes)['doc_id']}, line int, leaf long, codes binary"
    lines = map_texts(texts, lambda chunk: _assign_leaves(chunk, depth), schema)
    with scratch_tables(docs.sparkSession, "lines") as store:
        frequent_leaves = store(
            lines.groupBy("leaf")
            .count()
            .filter(F.col("count") >= min_texts)
            .select("leaf")
        )
        candidates = lines.join(frequent_leaves, "leaf").groupBy(
            "key", "line", "leaf", "codes"
        )
        candidates = store(
            candidates.agg(F.min("doc_id").alias("doc_id")).withColumn(
                "shape", F.xxhash64("codes")
            )
        )
        templates = _mine_templates(
            candidates.select("leaf", "shape", "codes").distinct(),
            similarity,
            run_lines,
            store,
        )

        occurrences = candidates.drop("codes").join(templates, ["leaf", "shape"])
        template_stats = occurrences.groupBy("template").agg(
            F.expr("count(DISTINCT key) AS texts"),
            F.expr("min(struct(isnull(doc_id), doc_id, key)).key AS first_key"),
        )
        dropped = null_safe_join(
            occurrences,
            template_stats.filter(F.col("texts") >= min_texts),
            ["template"],
        )
        if keep_first:
            dropped = dropped.filter("key <> first_key")
        drops_by_text = dropped.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("line", "fields"))).alias(drops_col)
        )
        drops = stored(drops_by_text, "dropped-lines")
    return with_text_columns(
        left_join_columns(docs, key, drops),
        _drop_lines_from_chunk,
        "kept_text string, n_lines long, n_dropped long, dropped_lines array<int>, templates array<string>",
        text=F.col(text).cast("binary"),
        drops=F.col(drops_col),
    ).drop(drops_col)


def parse_leaf(lines: np.ndarray, similarity: float) -> np.ndarray:
    """Return the final template for each line in a leaf, given one row of token codes per line.

    An input row may itself be a template, in which case its wildcards never count as matches.
    """
    templates = np.empty_like(lines)
    assignments = []
    n_templates = 0
    min_matches = _min_matching_tokens(lines.shape[1], similarity)
    for line in lines:
        match_counts = np.count_nonzero(
            (templates[:n_templates] == line) & (line != _VARIABLE), axis=1
        )
        if n_templates and match_counts.max() >= min_matches:
            best_idx = match_counts.argmax()
            templates[best_idx, templates[best_idx] != line] = _VARIABLE
        else:
            best_idx, templates[n_templates], n_templates = (
                n_templates,
                line,
                n_templates + 1,
            )
        assignments.append(best_idx)
    return templates[assignments]


def _min_matching_tokens(n_tokens: int, similarity: float) -> int:
    return math.ceil(similarity * n_tokens - 1e-9)


def _assign_leaves(chunk: pa.RecordBatch, depth: int) -> Columns:
    """Return the text key, document id, line number, leaf and token codes of each non-blank line."""
    words = Words(chunk["text"])
    line_starts = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    bounds = np.searchsorted(words.starts, line_starts)
    nonblank_lines = np.flatnonzero(np.diff(bounds))
    token_offsets = bounds[nonblank_lines]
    token_counts = np.diff(bounds)[nonblank_lines]

    is_numeric = np.zeros(len(words.starts), bool)
    is_numeric[
        np.searchsorted(words.starts, np.flatnonzero(is_digit(words.data)), "right") - 1
    ] = True
    is_numeric &= ~np.repeat(
        np.logical_and.reduceat(is_numeric, token_offsets), token_counts
    )
    tokens = np.where(is_numeric, np.uint64(_NUMBER), words.hashes() | np.uint64(2))
    leaves = mix(token_counts.astype(np.uint64))
    for level in range(depth):
        leaves = mix(
            leaves + tokens[token_offsets + np.minimum(level, token_counts - 1)]
        )

    first_lines = np.searchsorted(line_starts, words.text_starts)
    doc_indices = np.searchsorted(first_lines, nonblank_lines, "right") - 1
    codes = to_binary_array(tokens.astype("<u4"), np.append(token_offsets, len(tokens)))
    id_columns = chunk["key"].take(doc_indices), chunk["doc_id"].take(doc_indices)
    return (
        *id_columns,
        nonblank_lines - first_lines[doc_indices],
        leaves.view(np.int64),
        codes,
    )


def _mine_templates(
    distinct_lines: DataFrame, similarity: float, run_lines: int, store: Store
) -> DataFrame:
    """Return each distinct line's ``template`` and the positions of its variable ``fields``."""

    def parse_run(run: list[tuple]) -> Iterator[tuple]:
        codes, leaves, line_hashes, run_numbers = zip(*sorted(run))
        lines = np.frombuffer(b"".join(codes), "<u4").reshape(len(run), -1)
        needs_merge = run_numbers[0] > 0 or len(run) == run_lines
        min_matches = _min_matching_tokens(lines.shape[1], similarity)
        seen = set()
        for leaf, line_hash, template in zip(
            leaves, line_hashes, parse_leaf(lines, similarity)
        ):
            template_id, fields = _summarise_template(leaf, template)
            # Only leaves with multiple runs need merging, and each template's tokens need to be emitted only once.
            yield leaf, line_hash, template_id, fields, min_matches, (
                template.tolist() if needs_merge and template_id not in seen else None
            )
            seen.add(template_id)

    sliced = partition_into_slices(distinct_lines, ["leaf"], ["codes"])
    ranked = aggregate_preceding(
        sliced, ["leaf"], ["codes"], {"before": sum_aggregator(F.lit(1))}
    )
    run_expr = f"coalesce(before, 0) div {run_lines}"
    runs = ranked.selectExpr(
        "leaf AS tree",
        f"{run_expr} AS run",
        "codes",
        "leaf",
        "shape",
        f"{run_expr} AS number",
    )
    schema = "leaf long, shape long, template binary, fields array<int>, needed int, tokens array<long>"
    parsed = store(map_small_groups(runs, ["tree", "run"], parse_run, schema))
    run_templates = parsed.filter("tokens IS NOT NULL").select(
        "template", "leaf", "needed", "tokens"
    )
    if run_templates.isEmpty():
        return parsed.drop("needed", "tokens")
    merged = store(
        _merge_similar_templates(store(run_templates.distinct()), similarity, store)
    )
    return null_safe_join(parsed, merged, ["template"], "left").selectExpr(
        "leaf",
        "shape",
        "coalesce(merged, template) AS template",
        "coalesce(merged_fields, fields) AS fields",
    )


def _summarise_template(leaf: int, template: np.ndarray) -> tuple[bytes, list[int]]:
    return (
        xxhash.xxh3_128_digest(template, seed=leaf % (1 << 64)),
        np.flatnonzero(template <= _NUMBER).tolist(),
    )


def _merge_similar_templates(
    templates: DataFrame, similarity: float, store: Store
) -> DataFrame:
    """Map each per-run ``template`` that is similar to another to its ``merged`` template and ``merged_fields``.

    A template can only join a cluster if it is similar to every member, so parsing each connected component
    separately gives the same result as parsing all of the leaf's templates together.
    """

    def parse_component(rows: list[tuple]) -> Iterator[tuple]:
        codes, leaves, template_ids = zip(
            *sorted(
                (np.array(tokens, "<u4").tobytes(), *rest) for tokens, *rest in rows
            )
        )
        lines = np.frombuffer(b"".join(codes), "<u4").reshape(len(rows), -1)
        for leaf, template_id, template in zip(
            leaves, template_ids, parse_leaf(lines, similarity)
        ):
            yield template_id, *_summarise_template(leaf, template)

    components = connected_components(
        _link_similar_templates(templates, store), "template", "other"
    )
    members = components.union(
        components.selectExpr("root AS node", "root").distinct()
    ).withColumnRenamed("node", "template")
    groups = templates.join(members, "template").select(
        "root", "tokens", "leaf", "template"
    )
    return map_small_groups(
        groups,
        ["root"],
        parse_component,
        "template binary, merged binary, merged_fields array<int>",
    )


def _link_similar_templates(templates: DataFrame, store: Store) -> DataFrame:
    """Return enough (``template``, ``other``) edges to put any two similar templates in the same component.

    Templates sharing a blocking key are first compared with a pivot, the one with the smallest id. Only those that
    do not match the pivot are compared with the rest of the block.
    """

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        # The number of differing 4-bit groups in the sketches is a lower bound on the number of mismatched tokens.
        diff_expr = " | ".join(
            f"shiftright(sketch ^ other_sketch, {bit})" for bit in range(4)
        )
        candidates = pairs.filter(
            f"bit_count(({diff_expr}) & {0x1111111111111111}) <= slack"
        ).select("template", "other")
        others = templates.selectExpr("template AS other", "tokens AS other_tokens")
        joined = null_safe_join(
            null_safe_join(candidates.distinct(), templates, ["template"]),
            others,
            ["other"],
        )
        matches_expr = f"zip_with(tokens, other_tokens, (one, two) -> one = two AND one <> {_VARIABLE})"
        return joined.filter(
            f"size(array_remove({matches_expr}, false)) >= needed"
        ).select("template", "other")

    blocking_keys = store(_build_blocking_keys(templates))
    pivot_expr = F.expr(
        "min(struct(template AS other, sketch AS other_sketch)) AS least"
    )
    pivots = blocking_keys.groupBy("clue").agg(pivot_expr).select("clue", "least.*")
    pivot_pairs = null_safe_join(blocking_keys, pivots, ["clue"]).filter(
        "template <> other"
    )
    pivot_matches = store(filter_similar_pairs(pivot_pairs))
    unmatched = pivot_pairs.join(pivot_matches, ["template", "other"], "anti").drop(
        "other", "other_sketch"
    )
    remaining_pairs = null_safe_join(
        unmatched,
        blocking_keys.selectExpr("clue", "template AS other", "sketch AS other_sketch"),
        ["clue"],
    )
    return pivot_matches.union(
        filter_similar_pairs(remaining_pairs.filter("template <> other"))
    )


def _build_blocking_keys(templates: DataFrame) -> DataFrame:
    """Return each template's rarest (position, token) hashes as blocking keys in the ``clue`` column.

    Enough keys are kept that any two similar templates share at least one. ``slack`` is the number of mismatched
    positions allowed. ``sketch`` hashes the tokens into 16 groups of 4 bits by position.
    """
    tokens = templates.selectExpr(
        "*", "size(tokens) - needed AS slack", "posexplode(tokens) AS (place, token)"
    )
    fixed_tokens = tokens.filter(f"token <> {_VARIABLE}").selectExpr(
        "template", "needed", "slack", "place", "xxhash64(leaf, place, token) AS clue"
    )
    with_counts = null_safe_join(
        fixed_tokens,
        fixed_tokens.groupBy("clue").agg(F.expr("count(*) AS holders")),
        ["clue"],
    )
    ranked = with_counts.groupBy("template", "needed", "slack").agg(
        F.expr("sort_array(collect_list(struct(holders, clue))) AS clues"),
        F.expr("bit_xor(shiftleft(clue & 15, place % 16 * 4)) AS sketch"),
    )
    rarest_keys = ranked.selectExpr(
        "template",
        "slack",
        "sketch",
        "inline(slice(clues, 1, size(clues) - needed + 1))",
    )
    return rarest_keys.filter("holders > 1").drop("holders")


def _drop_lines_from_chunk(chunk: pa.RecordBatch) -> Columns:
    return [
        list(column)
        for column in zip(
            *map(
                _drop_lines_from_text,
                chunk["text"].to_pylist(),
                chunk["drops"].to_pylist(),
            )
        )
    ]


def _drop_lines_from_text(text: bytes | None, drops: list[dict] | None) -> tuple:
    if text is None:
        return None, 0, 0, [], []
    lines = text.split(b"\n")
    fields_by_line = {drop["line"]: set(drop["fields"]) for drop in drops or []}
    kept_text = b"\n".join(
        line
        for line_number, line in enumerate(lines)
        if line_number not in fields_by_line
    )
    templates = [
        _render_template(lines[line_number], positions)
        for line_number, positions in fields_by_line.items()
    ]
    n_lines = sum(1 for line in lines if line.strip())
    return (
        kept_text.decode(errors="replace"),
        n_lines,
        len(fields_by_line),
        list(fields_by_line),
        templates,
    )


def _render_template(line: bytes, fields: set[int]) -> str:
    return " ".join(
        WILDCARD if pos in fields else token.decode(errors="replace")
        for pos, token in enumerate(line.split())
    )
