"""Rule-based quality filtering in pure Spark SQL, with statistically calibrated cutoffs.

See Angelopoulos et al., "Learn then Test" (2021). A rule rejects documents whose metric exceeds a cutoff from a
fixed grid. For every stratum and rule, each cutoff is checked against the labelled clean documents with an exact
binomial test. A Bonferroni correction is applied across strata and rules. Within a rule, fixed-sequence testing
runs from lenient to strict and stops at the first failure, which needs no further correction. With probability
``1 - error``, every rule therefore has a false rejection rate of at most ``risk`` on the clean documents that pass
the base check, in every stratum.

Every certified cutoff satisfies this guarantee, so the one with the best trade-off between true and false
rejections is used. A rule is disabled if it cannot be certified or rejects no low-quality documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histore.llm.frames import left_join_columns, digest, stored
from histore.llm.words import WORD_PATTERN

GRID_STEPS = 50
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose ``value`` exceeds a cutoff between 0 and ``top``.

    ``value`` is a SQL expression over the columns from `compute_text_metrics`.
    """

    name: str
    value: str
    top: float = 1.0

    def step(self) -> Column:
        """Return the lowest grid step at which the document passes."""
        scaled = F.coalesce(F.expr(self.value), F.lit(0.0)) * GRID_STEPS / self.top
        return F.greatest(F.lit(0), F.least(F.ceil(scaled), F.lit(GRID_STEPS + 1)))


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)"),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)"),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)"),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", top=0.5),
    QualityRule("long_words", "try_divide(word_chars, n_words)", top=25.0),
)


@dataclass(frozen=True)
class CalibrationConfig:
    """The statistical guarantee that cutoffs must satisfy, and settings for choosing among valid cutoffs.

    Of the strata with at least ``min_clean`` clean labels, the ``max_strata`` with the most are calibrated
    separately. All others are pooled, and the guarantee applies to the pool as a whole. ``clean_worth`` is the cost
    of rejecting a clean document relative to keeping a low-quality one.
    """

    risk: float = 0.02
    error: float = 0.05
    min_clean: int = 400
    max_strata: int = 256
    clean_worth: float = 10.0


@dataclass(frozen=True)
class Cutoffs:
    """Grid steps by rule name: one per entry in ``strata``, then one for the pooled strata. None means disabled."""

    strata: Sequence[str | None]
    steps: Mapping[str, Sequence[int | None]]


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rules: Sequence[QualityRule] = RULES,
    guarantee: CalibrationConfig = CalibrationConfig(),
    stratum: str = "lang",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the `compute_text_metrics` columns, a ``failed_rules`` array of rule names, and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for clean, 0 for low quality) for a random sample of the documents.
    Labels are only used for calibration: labelled documents are evaluated like any other. Null labels and ids are
    ignored, and conflicting labels resolve to clean. Without labels, only the base check applies. Null is treated
    as a regular stratum. Duplicate rows count once during calibration and get the same result.
    """
    key = digest(doc_id, stratum, text)
    texts = docs.select(
        key.alias("key"),
        F.col(doc_id).alias("doc_id"),
        F.col(stratum).cast("string").alias("stratum"),
        F.col(text).alias("text"),
    )
    metrics = stored(compute_text_metrics(texts).distinct(), "quality")
    cutoffs = calibrate_cutoffs(metrics, labels, rules, guarantee)
    stratum_idx = _stratum_index(cutoffs.strata)
    failures = [
        F.when(
            rule.step()
            > F.get(
                F.lit(list(cutoffs.steps[rule.name])).cast("array<int>"), stratum_idx
            ),
            rule.name,
        )
        for rule in rules
    ]
    results = metrics.withColumn(
        "failed_rules", F.array_compact(F.array(*failures).cast("array<string>"))
    )
    results = results.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )
    return left_join_columns(docs, key, results.drop("doc_id", "stratum"))


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with count metrics and a ``base_failed`` flag.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated trigram. Trigrams are compared by 64-bit hash and matched by sorting, so very long texts
    take O(n log n). The base check fails below `MIN_WORDS` words or above `MAX_REPEAT_PERCENT` percent repeated
    words. Null or empty text has all-zero counts and fails.
    """
    # Compute each array in its own projection. If inlined into a lambda, it would be recomputed for every element.
    intermediate_cols = {
        "text": F.coalesce(F.col("text"), F.lit("")),
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "windows": F.expr(
            """sort_array(transform(
                 IF(size(words) < 3, array(), sequence(0, size(words) - 3)),
                 i -> named_struct('hash', xxhash64(words[i], words[i + 1], words[i + 2]), 'start', i)))"""
        ),
        "repeats": F.expr(
            """sort_array(filter(
                 windows, (w, i) -> w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash).start)"""
        ),
    }
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, '{SYMBOL_PATTERN}')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "aggregate(transform(repeats, (at, i) -> least(3, get(repeats, i + 1) - at)), 0, "
        "(total, covered) -> total + covered)",
    }
    passthrough_cols = [column for column in texts.columns if column != "text"]
    for name, expr in intermediate_cols.items():
        texts = texts.withColumn(name, expr)
    metrics = texts.select(
        *passthrough_cols,
        *(F.expr(sql).cast("long").alias(name) for name, sql in metric_exprs.items()),
    )
    return metrics.withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule],
    guarantee: CalibrationConfig,
) -> Cutoffs:
    """Calibrate cutoffs on all labelled documents, collecting only a histogram by stratum, rule and step."""
    resolved_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(quality) = 1 AS clean"))
    )
    calibration_set = metrics.filter("NOT base_failed").join(resolved_labels, "doc_id")
    stratum_counts = (
        calibration_set.filter("clean")
        .groupBy("stratum")
        .count()
        .filter(F.col("count") >= guarantee.min_clean)
    )
    strata = [
        row.stratum
        for row in stratum_counts.orderBy(F.desc("count"), "stratum").take(
            guarantee.max_strata
        )
    ]

    steps = F.array(*(rule.step() for rule in rules)).cast("array<int>")
    rule_steps = calibration_set.select(
        _stratum_index(strata).alias("place"), "clean", F.posexplode(steps)
    )
    histograms = defaultdict(Counter)
    for stratum_idx, is_clean, rule_idx, step, doc_count in (
        rule_steps.groupBy(*rule_steps.columns).count().collect()
    ):
        histograms[stratum_idx, rule_idx, is_clean][step] = doc_count

    stratum_indices = range(len(strata) + 1)
    alpha = guarantee.error / max(1, len(stratum_indices) * len(rules))
    selected_steps = {
        rule.name: [
            choose_step(
                histograms[stratum_idx, i, True],
                histograms[stratum_idx, i, False],
                guarantee,
                alpha,
            )
            for stratum_idx in stratum_indices
        ]
        for i, rule in enumerate(rules)
    }
    return Cutoffs(strata, selected_steps)


def choose_step(
    clean_counts: Counter,
    low_quality_counts: Counter,
    guarantee: CalibrationConfig,
    alpha: float,
) -> int | None:
    """Return the highest-gain step certified at significance level ``alpha``, given document counts per step.

    Ties resolve to the middle step. Return None if no certified step has a positive gain.
    """
    gains, false_rejects, true_rejects = {}, 0, 0
    for step in range(GRID_STEPS, -1, -1):
        false_rejects = false_rejects + clean_counts[step + 1]
        true_rejects = true_rejects + low_quality_counts[step + 1]
        if binomial_tail(false_rejects, clean_counts.total(), guarantee.risk) > alpha:
            break
        gains[step] = true_rejects - guarantee.clean_worth * false_rejects
    best_steps = [
        step for step, gain in gains.items() if gain == max(gains.values()) > 0
    ]
    return best_steps[(len(best_steps) - 1) // 2] if best_steps else None


def binomial_tail(k: int, n: int, p: float) -> float:
    """Return P(X <= k) for X ~ Binomial(n, p), summing terms until they fall below floating-point precision."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1.0 - binomial_tail(n - k - 1, n, 1 - p)
    log_coefficient = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    total = 0.0
    term = math.exp(log_coefficient + k * math.log(p) + (n - k) * math.log1p(-p))
    while total + term > total:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def _stratum_index(strata: Sequence[str | None]) -> Column:
    """Return the index of the row's stratum in ``strata``, or ``len(strata)`` for pooled strata."""
    strata_array = F.lit(list(strata)).cast("array<string>")
    index = F.nullif(F.array_position(strata_array, F.col("stratum")), F.lit(0)) - 1
    if None in strata:
        index = F.when(F.isnull("stratum"), strata.index(None)).otherwise(index)
    return F.coalesce(index, F.lit(len(strata))).cast("int")
