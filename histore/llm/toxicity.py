"""Scoring toxicity by weak supervision.

1. Voters are the given word lists and patterns, and lists of words and stems mined from labelled documents.
2. They vote on every document. A label model learns their accuracies and correlations from the patterns of votes.
3. Its posteriors, not the labels, train a logistic regression on every document. The features are the terms that go
   with high posteriors anywhere in the corpus, so the classifier also learns words that no voter knows.

Copies of a text count once throughout. Only the strongest features are broadcast for looking up; the rest is joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histore.llm.frames import (
    Store,
    left_join_columns,
    digest,
    unique_column_name,
    scratch_tables,
    stored,
)
from histore.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from histore.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    sum_by_key,
    iter_text_chunks,
    with_text_columns,
)
from histore.llm.voters import (
    LEXICONS,
    PATTERNS,
    TERM_KINDS,
    Terms,
    Voters,
    get_term_kinds,
    words_to_terms,
)
from histore.llm.words import to_list_array, mix
from histore.operators.joins import null_safe_join
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    sum_aggregator,
)

# Votes are counted by pattern, and 2 ** MAX_VOTERS bounds what is collected.
MAX_VOTERS = 20

_LEXICONS_PER_KIND = 2
_CHUNK_BYTES = 1 << 20
# The size of the bitmaps that spare most rows a shuffle. A crowded one lets more through, and changes no result.
_TERM_FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``terms``, and what the label model made of each voter.

    ``further`` holds the ``term`` and ``weight`` of the features beyond the broadcast ones, if there are any. It lasts
    as long as the application.
    """

    terms: np.ndarray
    weights: np.ndarray
    intercept: float
    voter_accuracies: Mapping[str, float]
    voter_dependencies: Mapping[str, str]
    further: DataFrame | None = None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic. Null and empty texts get the intercept's."""
        terms = self.terms
        weights = self.weights
        intercept = self.intercept

        def add_up(chunk: pa.RecordBatch) -> Columns:
            owners, places = Terms(chunk["text"]).found_in(terms)
            return [intercept + np.bincount(owners, weights[places], len(chunk))]

        head = unique_column_name(docs, "head")
        rest = unique_column_name(docs, "rest")
        scored = with_text_columns(docs, add_up, f"{head} double", text=F.col(text))
        log_odds = F.col(head)
        if self.further is not None:
            texts = docs.select(digest(text).alias("key"), F.col(text).alias("text"))
            scored = left_join_columns(
                scored,
                digest(text),
                _sum_feature_weights(texts, self.further).toDF("key", rest),
            )
            log_odds += F.coalesce(rest, F.lit(0.0))
        return scored.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop(head, rest)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labels: int = 500_000,
    max_terms: int = 8192,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn a model from all documents and from ``labels`` (``doc_id``, ``toxic`` as 0 or 1), which may be empty.

    A pseudo-random sample of at most ``max_labels`` labels is broadcast, and so are at most ``max_terms`` features
    besides the voters' terms. All other features are joined, so ``max_terms`` does not change the scores. Null ids and
    labels are ignored. Exact copies and repeated rows count as one text, and of its conflicting labels the toxic one
    counts. A null text is empty. Without documents, every score is the prior.
    """
    if len(lexicons) + len(patterns) + TERM_KINDS * _LEXICONS_PER_KIND > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS - TERM_KINDS * _LEXICONS_PER_KIND} lexicons and patterns can vote"
        )
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
            "doc_id"
        )
        sample = store(
            known.agg(F.expr("int(max(toxic)) AS label"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labels)
        )
        texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        texts = texts.join(F.broadcast(sample), "doc_id", "left").drop("doc_id")
        texts = _deduplicate_texts(texts.fillna({"label": UNKNOWN, "text": ""}), store)

        given = {name: words_to_terms(words) for name, words in lexicons.items()}
        voters = Voters(
            given | _mine_lexicons(texts.filter(f"label <> {UNKNOWN}"), store), patterns
        )
        votes, counts, their_labels = _count_vote_patterns(texts, voters)
        label_model = fit_label_model(votes, counts, their_labels)

        telling = _find_discriminative_terms(
            texts, lambda _, terms: label_model.posterior(voters.vote(terms)), store
        )
        features = telling.filter("share >= 0.5 AND beats_chance")
        vocabulary = np.union1d(
            _collect_top_terms(features, max_terms), voters.vocabulary()
        )
        further, size = _index_overflow_features(features, vocabulary, store)
        examples = store(
            _build_training_examples(
                texts, voters, label_model, vocabulary, further, store
            )
        )
        weights, intercept = _fit_classifier(
            examples, size, counts.sum(), label_model.prior
        )
        if further is not None:
            by_place = docs.sparkSession.createDataFrame(
                pa.table({"place": np.arange(size), "weight": weights})
            )
            further = stored(
                further.join(by_place, "place").select("term", "weight"),
                "toxicity-weights",
            )
    names = voters.names
    accuracies = dict(zip(names, label_model.accuracies(votes, counts).tolist()))
    dependencies = {
        name: names[parent]
        for name, parent in zip(names, label_model.parents)
        if parent >= 0
    }
    return ToxicityModel(
        vocabulary,
        weights[: len(vocabulary)],
        intercept,
        accuracies,
        dependencies,
        further,
    )


def _deduplicate_texts(texts: DataFrame, store: Store) -> DataFrame:
    """Each distinct ``text`` with its greatest ``label``. Only texts whose hash may repeat are shuffled."""
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    word = F.expr(f"pmod(hash, {_TERM_FILTER_BITS}) div 64")
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    repeated = hashed.groupBy("hash").count().filter("count > 1")
    bitmap = store(
        repeated.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    )
    marked = hashed.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    alone = F.coalesce("bits", F.lit(0)).bitwiseAND(bit) == 0
    others = store(
        marked.filter(~alone).groupBy("text").agg(F.max("label").alias("label"))
    )
    return marked.filter(alone).select("text", "label").union(others)


def _find_discriminative_terms(
    texts: DataFrame,
    belief: Callable[[pa.RecordBatch, Terms], np.ndarray],
    store: Store,
) -> DataFrame:
    """Terms whose documents have a higher toxic ``share`` than usual, with the log likelihood ratio as ``evidence``."""

    def tallies(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            terms = Terms(chunk["text"])
            owners, distinct = terms.distinct()
            yield distinct, belief(chunk, terms).astype(np.float64)[owners], np.ones(
                len(distinct), np.int64
            )

    partial = map_batches(
        texts,
        lambda batches: sum_by_key(tallies(batches)),
        "term long, toxic double, documents long",
    )
    counts = store(
        partial.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
        )
    )
    number, usual = counts.selectExpr(
        "count(*)", "coalesce((sum(toxic) + 1) / (sum(documents) + 2), 0.5D)"
    ).first()
    share = F.col("toxic") / F.col("documents")
    clean = F.col("documents") - F.col("toxic")
    evidence = F.col("toxic") * F.log(share / usual) + F.coalesce(
        clean * F.log((1 - share) / (1 - usual)), F.lit(0.0)
    )
    return counts.filter((share > usual) & (F.col("documents") > 1)).select(
        "term",
        share.alias("share"),
        evidence.alias("evidence"),
        (evidence > math.log1p(number)).alias("beats_chance"),
    )


def _collect_top_terms(terms: DataFrame, limit: int) -> np.ndarray:
    ranked = terms.orderBy(F.round("evidence", 6).desc(), "term").limit(limit)
    return np.array([row.term for row in ranked.select("term").collect()], np.int64)


def _mine_lexicons(labelled: DataFrame, store: Store) -> dict[str, np.ndarray]:
    """Let each toxic document name its most telling term of each kind, and keep the terms named twice.

    Harmless words that merely stand in near copies of one toxic document lose to the word that makes it toxic.
    """
    telling = _find_discriminative_terms(
        labelled, lambda chunk, _: chunk["label"].to_numpy(), store
    )

    def spell_out(chunk: pa.RecordBatch) -> Columns:
        owners, terms = Terms(chunk["text"]).distinct()
        return chunk["key"].take(owners), terms, get_term_kinds(terms)

    toxic = labelled.filter("label = 1").select(digest("text").alias("key"), "text")
    uses = map_texts(toxic, spell_out, "key binary, term long, kind long")
    candidates = telling.filter("share >= 0.8").selectExpr(
        "term", "-round(evidence, 6) AS rank"
    )
    best = (
        null_safe_join(uses, candidates, ["term"])
        .groupBy("key", "kind")
        .agg(F.expr("min(struct(rank, term)) AS best"))
    )
    named = best.groupBy("best").count().filter("count > 1").select("best.*").toArrow()
    terms = named.sort_by([("rank", "ascending"), ("term", "ascending")])[
        "term"
    ].to_numpy()
    return {
        f"mined_{kind}_{part}": terms[get_term_kinds(terms) == kind][
            part::_LEXICONS_PER_KIND
        ]
        for kind in range(TERM_KINDS)
        for part in range(_LEXICONS_PER_KIND)
    }


def _count_vote_patterns(
    texts: DataFrame, voters: Voters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of votes in the whole corpus, how often each occurs, and under which label."""
    bits = np.arange(len(voters.names))

    def vote(chunk: pa.RecordBatch) -> Columns:
        return voters.vote(Terms(chunk["text"])) @ (1 << bits), chunk["label"]

    tallies = (
        map_texts(texts, vote, "pattern long, label int", _CHUNK_BYTES)
        .groupBy("pattern", "label")
        .count()
    )
    table = tallies.toArrow().sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    pattern, labels, counts = (column.to_numpy() for column in table.columns)
    return pattern[:, None] >> bits & 1, counts, labels


def _index_overflow_features(
    features: DataFrame, vocabulary: np.ndarray, store: Store
) -> tuple[DataFrame | None, int]:
    """Each ``term`` outside the vocabulary with a ``place`` after it, if there is one, and the number of all places."""
    held = features.sparkSession.createDataFrame(pa.table({"term": vocabulary}))
    rest = features.select("term").join(F.broadcast(held), "term", "anti")
    if not (number := rest.count()):
        return None, len(vocabulary)
    sliced = partition_into_slices(
        rest.withColumn("start", F.lit(len(vocabulary))), ["start"], ["term"]
    )
    ranked = aggregate_preceding(
        sliced, ["start"], ["term"], {"before": sum_aggregator(F.lit(1))}
    )
    return (
        store(ranked.selectExpr("term", "int(start + coalesce(before, 0)) AS place")),
        len(vocabulary) + number,
    )


def _build_term_filter(
    features: DataFrame,
) -> Callable[[Terms], tuple[np.ndarray, np.ndarray]]:
    """A function like `Terms.distinct` that keeps every ``term`` of ``features``, and few others."""

    def slots(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = (mix(terms.view(np.uint64)) % np.uint64(_TERM_FILTER_BITS)).astype(
            np.int64
        )
        return bits >> 6, 1 << (bits & 63)

    marks = map_batches(
        features.select("term"),
        lambda batches: (slots(b["term"].to_numpy()) for b in batches),
        "word long, bit long",
    )
    marked = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(_TERM_FILTER_BITS // 64, np.int64)
    bitmap[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    shared = features.sparkSession.sparkContext.broadcast(bitmap)

    def sift(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        owners, distinct = terms.distinct()
        words, bits = slots(distinct)
        passed = shared.value[words] & bits != 0
        return owners[passed], distinct[passed]

    return sift


def _sum_feature_weights(texts: DataFrame, features: DataFrame) -> DataFrame:
    """Per ``key``, the summed ``weight`` of the features in its text."""
    sift = _build_term_filter(features)

    def spell_out(chunk: pa.RecordBatch) -> Columns:
        owners, terms = sift(Terms(chunk["text"]))
        return chunk["key"].take(owners), terms

    uses = map_texts(texts, spell_out, "key binary, term long").distinct()
    return (
        null_safe_join(uses, features, ["term"])
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )


def _build_training_examples(
    texts: DataFrame,
    voters: Voters,
    label_model: LabelModel,
    vocabulary: np.ndarray,
    further: DataFrame | None,
    store: Store,
) -> DataFrame:
    """Each distinct set of features under both labels, weighted by its documents' posteriors."""
    sift = (
        (lambda _: np.zeros((2, 0), np.int64))
        if further is None
        else _build_term_filter(further)
    )

    def describe(chunk: pa.RecordBatch) -> Columns:
        terms = Terms(chunk["text"])
        numbers = np.arange(len(chunk) + 1)
        (owners, places), (holders, sifted) = terms.found_in(vocabulary), sift(terms)
        features = to_list_array(
            places.astype(np.int32), np.searchsorted(owners, numbers)
        )
        return (
            features,
            to_list_array(sifted, np.searchsorted(holders, numbers)),
            label_model.posterior(voters.vote(terms)),
        )

    described = map_texts(
        texts,
        describe,
        "places array<int>, sifted array<long>, belief double",
        _CHUNK_BYTES,
    )
    sums = described.groupBy("places", "sifted").agg(
        F.expr("sum(belief) AS toxic"), F.expr("sum(1 - belief) AS clean")
    )
    if further is not None:
        sums = store(sums.withColumn("key", digest("places", "sifted")))
        found = null_safe_join(
            sums.selectExpr("key", "explode(sifted) AS term"), further, ["term"]
        )
        joined = found.groupBy("key").agg(
            F.expr("sort_array(collect_list(place)) AS joined")
        )
        sums = sums.join(joined, "key", "left").withColumn(
            "places", F.expr("places || coalesce(joined, array())")
        )
    return sums.selectExpr(
        "places", "stack(2, 1D, toxic, 0D, clean) AS (label, weight)"
    )


def _fit_classifier(
    examples: DataFrame, size: int, documents: int, prior: float
) -> tuple[np.ndarray, float]:
    if not size or not documents:
        return np.zeros(size), math.log(prior / (1 - prior))

    def as_sparse_vectors(batches: Batches) -> Batches:
        for batch in batches:
            places = batch["places"]
            bounds = batch["places"].offsets.to_numpy()
            ones = to_list_array(np.ones(bounds[-1]), bounds)
            fields = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), size, np.int32),
                places,
                ones,
            ]
            vectors = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
            yield pa.record_batch(
                [vectors, batch["label"], batch["weight"]],
                ["features", "label", "weight"],
            )

    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "double")
        .add("weight", "double")
    )
    # A fixed Gaussian prior on the weights, whatever the number of documents.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / documents,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    fitted = regression.fit(examples.mapInArrow(as_sparse_vectors, schema))
    return fitted.coefficients.toArray(), fitted.intercept
