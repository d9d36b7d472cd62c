"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). A source whose target is 1.4 times its word
count contributes one guaranteed copy of every document, and the remaining 0.4 is sampled. Each document gets an
inclusion probability and is ranked by its random odds divided by its inclusion odds. Like the targets, the sample
size is measured in words: the sample is the prefix of the ranking whose word count is closest to the remainder.

Running totals are computed over range slices, so neither a large source nor a large number of sources ends up in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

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
from histore.llm.words import WORD_PATTERN
from histore.operators.joins import null_safe_join
from histore.operators.ranks import with_running_total
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    sum_aggregator,
)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: int = 2,
    priority: str | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute how many copies of each document are needed to match the source weights.

    Adds the document's word count (``size``), its source's ``source_size`` and ``target``, and ``copies``.

    A budget of ``volume`` times the total word count is allocated in proportion to ``weights`` (columns ``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources. Each source ends up within half a document of its target. Inclusion probabilities are
    proportional to the ``priority`` column, capped at 1. The default priority is the bit length of the word count,
    which slightly favours articles over fragments.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing. Null and
    empty texts have size 0 and, like documents without a positive priority, get only the guaranteed copies. Rows
    with the same id, source and text are sampled together as one larger document. The result is deterministic for
    the given rows and ``seed``.
    """
    if max_copies < 1 or volume < 0:
        raise ValueError(
            "max_copies must be at least 1, and volume must not be negative"
        )
    key = digest(doc_id, source, text, *([priority] if priority else []))
    doc_sizes = docs.select(
        key.alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        (F.col(priority) if priority else F.lit(None)).cast("double").alias("given"),
    )
    priority_expr = (
        "greatest(nanvl(given, 0D), 0D)"
        if priority
        else "double(IF(size > 0, length(bin(size)), 0))"
    )
    with scratch_tables(docs.sparkSession, "mixing") as store:
        sampling_units = store(
            doc_sizes.groupBy(
                "key", "source", "size", F.expr(f"{priority_expr} AS priority")
            ).agg(F.sum("size").alias("words"))
        )
        targets = store(
            _compute_source_targets(
                store(_compute_source_sizes(sampling_units, weights)),
                volume,
                max_copies,
            )
        )
        copies = stored(
            _sample_copies(
                store(_with_inclusion_probabilities(sampling_units, targets, store)),
                seed,
            ),
            "mix",
        )
    return left_join_columns(docs, key, copies)


def repeat_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, dropping rows where the count is null."""
    temp_col = unique_column_name(docs, "copy")
    return docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))
    ).drop(temp_col)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = (
        docs.groupBy(F.col(source).alias("source"))
        .count()
        .withColumn("unnamed", F.isnull("source"))
    )
    ranked = with_running_total(sources, ["unnamed", "source"], "count")
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _compute_source_sizes(sampling_units: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.expr("double(sum(weight)) AS weight")
    )
    return null_safe_join(sizes, source_weights, ["source"], "left").withColumn(
        "weight", F.expr("greatest(nanvl(weight, 0D), 0D)")
    )


def _compute_source_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``whole``) and remaining words (``missing``)."""
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    capacities = sources.withColumns(
        {
            "capacity": F.col("source_size") * max_copies,
            "budget": F.lit(volume * (total_words or 0)),
            "all_weight": F.lit(total_weight or 0.0),
        }
    )
    level = _solve_water_filling(capacities, [], "source").first().level or 0.0
    return (
        capacities.select(
            "source",
            "source_size",
            F.least("capacity", F.col("weight") * level).alias("target"),
        )
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("missing", F.expr("target - whole * source_size"))
    )


def _with_inclusion_probabilities(
    sampling_units: DataFrame, targets: DataFrame, store: Store
) -> DataFrame:
    """Scale priorities to inclusion probabilities so that each source's expected sample size equals ``missing``."""
    strata = sampling_units.groupBy("source", "priority").agg(
        F.sum("words").alias("capacity")
    )
    strata = strata.withColumn("weight", F.col("capacity") * F.col("priority"))
    totals = null_safe_join(
        strata.groupBy("source").agg(F.sum("weight").alias("all_weight")),
        targets,
        ["source"],
    )
    capacities = null_safe_join(
        strata,
        totals.selectExpr("source", "all_weight", "missing AS budget"),
        ["source"],
    )
    # Materialise first: Spark splits a skewed source only if both sides of the next join come directly from a shuffle.
    source_levels = store(
        null_safe_join(
            targets,
            _solve_water_filling(capacities, ["source"], "priority"),
            ["source"],
            "left",
        )
    )
    return null_safe_join(sampling_units, source_levels, ["source"]).withColumn(
        "inclusion", F.expr("least(1D, priority * coalesce(level, 0D))")
    )


def _solve_water_filling(
    capacities: DataFrame, key: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Find the ``level`` per key at which the allocations ``min(capacity, level * weight)`` sum to ``budget``.

    Rows saturate in order of capacity / weight. Each row gives a candidate level by assuming that exactly the
    preceding rows are saturated. No candidate exceeds the true level and one equals it, so the maximum is exact.
    """
    order_cols = ["brim", tiebreak_col]
    sliced = partition_into_slices(
        capacities.filter("weight > 0").withColumn("brim", F.expr("capacity / weight")),
        key,
        order_cols,
    )
    aggregators = {
        "held": sum_aggregator(F.col("capacity")),
        "full_weight": sum_aggregator(F.col("weight")),
    }
    level_expr = "(budget - coalesce(held, 0)) / greatest(all_weight - coalesce(full_weight, 0), weight)"
    return (
        aggregate_preceding(sliced, key, order_cols, aggregators)
        .groupBy(*key)
        .agg(F.expr(f"max({level_expr}) AS level"))
    )


def _sample_copies(sampling_units: DataFrame, seed: int) -> DataFrame:
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    inclusion = F.col("inclusion")
    rank = F.when(
        inclusion > 0, uniform / (1 - uniform) * (1 - inclusion) / inclusion
    ).otherwise(float("inf"))
    sliced = partition_into_slices(
        sampling_units.withColumn("rank", rank), ["source"], ["rank", "key"]
    )
    ranked = aggregate_preceding(
        sliced, ["source"], ["rank", "key"], {"before": sum_aggregator(F.col("words"))}
    )
    is_sampled = (
        "inclusion > 0 AND words > 0 AND coalesce(before, 0) + words / 2 <= missing"
    )
    return ranked.selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        f"int(whole + int({is_sampled})) AS copies",
    )
