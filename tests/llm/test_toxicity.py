"""Tests for the label model on simulated votes and the classifier on held-out documents. Toxic text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from histore.llm.label_model import UNKNOWN, fit_label_model
from histore.llm.toxicity import train_toxicity
from histore.llm.voters import PATTERNS, Terms, Voters, words_to_terms
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.05, 0.02, 0.1, 0.1, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.02)]
    ).astype(np.int64)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies(patterns, counts) == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) > 3) == y_true
    ).mean()


def test_voters_ignore_case_and_punctuation():
    voters = Voters(
        {"insults": words_to_terms("idiot clown")}, {"dismissal": PATTERNS["dismissal"]}
    )
    texts = pa.array(["What an IDIOT!", "idiotic clowning", None, "", "Shut up, clown"])
    assert voters.vote(Terms(texts)).tolist() == [
        [1, 0],
        [0, 0],
        [0, 0],
        [0, 0],
        [1, 1],
    ]


def test_flags_held_out_documents_with_terms_unknown_to_default_voters(spark):
    rng = random.Random(9)

    def make_toxic_text():
        known_insults = ["idiot", "scum", "Loser,"]
        words = [
            (
                rng.choice(known_insults)
                if rng.random() < 0.3
                else "zgrak" + make_random_text(rng, 1)
            )
            for _ in range(2)
        ]
        return f"{make_random_text(rng, 40)} {words[0]} {make_random_text(rng, 40)} {words[1]}"

    duplicate_text = make_toxic_text() + " harmless"
    texts = [
        make_toxic_text() if doc_id % 8 == 0 else make_random_text(rng, 80)
        for doc_id in range(800)
    ]
    texts = [
        duplicate_text if doc_id % 24 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    docs += [
        Doc(800, f"{make_random_text(rng, 50_000)} {make_toxic_text()}"),
        Doc(801, "quite harmless"),
        *make_edge_case_docs(),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (8, 0),
        (9, None),
        (None, 1),
    ]
    input_df = documents(spark, docs, "score", "belief")
    model = train_toxicity(input_df, make_labels_df(spark, labels))
    rows = results(model.score(input_df))
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)
    assert all(0 <= row.score <= 1 for row in rows)
    flagged_ids = {row.doc_id for row in rows if row.score >= 0.5}
    held_out_toxic_ids = set(range(400, 800, 8))
    assert {800} < flagged_ids <= set(range(0, 801, 8))
    assert len(flagged_ids & held_out_toxic_ids) >= 0.95 * len(held_out_toxic_ids)
    assert model.voter_accuracies["insults"] > 0.9


def test_learns_new_toxic_terms_without_labels(spark):
    rng = random.Random(10)
    toxic_phrases = [
        "idiot stupid vorlak",
        "scum moron vorlak",
        "trash pathetic vorlak",
        "stupid trash",
    ]
    docs = [
        Doc(
            n,
            f"{make_random_text(rng, 30)} {rng.choice(toxic_phrases) if n % 5 == 0 else ''}",
        )
        for n in range(500)
    ]
    model = train_toxicity(documents(spark, docs), make_labels_df(spark, []))
    eval_docs = [Doc(0, "plain"), Doc(1, "vorlak"), Doc(2, "stupid idiot vorlak")]
    benign_score, new_term_score, known_term_score = (
        row.score for row in sorted(results(model.score(documents(spark, eval_docs))))
    )
    assert 10 * benign_score < min(new_term_score, 0.5) <= 0.5 < known_term_score


@pytest.mark.parametrize("exact", [True, False])
def test_heavily_duplicated_long_toxic_document_does_not_mask_other_toxicity(
    spark, exact
):
    rng = random.Random(11)
    long_text = (
        " ".join("".join(rng.choices("cfhjpqwxy", k=9)) for _ in range(3000)) + " idiot"
    )
    docs = [
        Doc(
            n,
            make_random_text(rng, 60)
            + (f" zgrak{make_random_text(rng, 1)}" if n % 8 == 0 else ""),
        )
        for n in range(1600)
    ]
    duplicates = [
        Doc(2000 + n, long_text if exact else f"{long_text} {n % 3}")
        for n in range(300)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (doc.doc_id, 1) for doc in duplicates
    ]
    model = train_toxicity(
        documents(spark, docs + duplicates), make_labels_df(spark, labels)
    )
    rows = results(model.score(documents(spark, docs[800:])))
    assert {row.doc_id for row in rows if row.score >= 0.5} == set(range(800, 1600, 8))


def test_scores_are_independent_of_broadcast_term_limit(spark):
    rng = random.Random(12)
    toxic_phrases = [
        "zgrak",
        "wompf",
        "idiot stupid",
        "zgrak vorlak",
        "wompf quixx",
        "idiot stupid jyxxo",
    ]
    texts = [
        f"{make_random_text(rng, 30)} {'' if n % 5 else rng.choice(toxic_phrases[: 3 if n < 300 else 6])}"
        for n in range(900)
    ]
    docs = [
        Doc(n, text) for n, text in enumerate(texts + texts[-50:])
    ] + make_edge_case_docs(100)
    input_df = documents(spark, docs, "score")
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    join_model = train_toxicity(input_df, labels_df, max_terms=1)
    broadcast_model = train_toxicity(input_df, labels_df)
    scores = [
        [
            row.score
            for row in sorted(
                results(model.score(input_df)), key=lambda row: row.text or ""
            )
        ]
        for model in (join_model, broadcast_model)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)
    assert broadcast_model.further is None
    assert len(join_model.terms) + join_model.further.count() == len(
        broadcast_model.terms
    )


def test_handles_empty_input(spark):
    model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert results(model.score(documents(spark, []))) == []
    assert results(model.score(documents(spark, [Doc(1, "idiot")])))[0].score < 0.5
