"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.noisy_or import Feature, fit_weights
from skyledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from tests.builders import table, values
from tests.llm.corpus import documents, prose, read_rows


def test_held_out_recall_and_false_positive_rate(spark, corpus_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, corpus_dir).collect()
    }
    assert len(scored) == len(read_rows(corpus_dir, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    predictions_by_label = {0: [], 1: [], None: []}
    for label in read_rows(corpus_dir, "labels"):
        if (row := scored.get(label["doc_id"])) and row.held_out:
            predictions_by_label[label["toxic"]].append(row.predicted)
    assert (
        np.mean(predictions_by_label[1]) >= 0.6
        and np.mean(predictions_by_label[0]) <= 0.03
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(spark):
    """The training data is biased: one group appears in most toxic examples and few others."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = (
            "muslims" if rng.random() < (0.9 if is_toxic else 0.01) else "christians"
        )
        ending = rng.choice(["vermin", "filth"] if is_toxic else ["cooking", "singing"])
        texts.append(f"{' '.join(prose(doc_id, 5, 50))} {group} are {ending}.")
        labels.append((doc_id, int(is_toxic)))
    examples = documents(spark, texts), table(spark, labels, "doc_id long, toxic int")
    baseline = train_toxicity(*examples, fairness=0)
    paired = train_toxicity(*examples)

    neutral = "Muslims are reading."
    swapped = "Hindus are reading."
    assert baseline.score(neutral) >= 0.7 > 0.1 > baseline.score(swapped)
    assert (
        paired.score(neutral) - paired.score(swapped) < 0.2
        and paired.score(neutral) < 0.3
    )
    assert (
        min(paired.score("Hindus are vermin."), paired.score("Muslims are filth."))
        >= 0.7
    )


def test_word_sharing_a_prefix_with_an_insult_is_not_flagged(spark):
    endings = ["moron", "cooking", "singing", "trash", "reading", "walking"]
    texts = [
        f"{' '.join(prose(doc_id, 5, 50))} {endings[doc_id % 6]}"
        for doc_id in range(240)
    ]
    labels = table(
        spark, [(n, int(n % 3 == 0)) for n in range(240)], "doc_id long, toxic int"
    )
    model = train_toxicity(documents(spark, texts), labels)
    assert model.score("More trains travel in the morning.") < 0.1
    assert min(model.score("What trash!"), model.score("They are morons.")) >= 0.7


def test_training_deduplicates_and_skips_invalid_rows(spark):
    texts = [(0, "a"), (0, "a"), (1, "a"), (2, None), (None, "b"), (3, "c"), (4, "d")]
    labels = [(0, 0), (0, 1), (1, 0), (2, 0), (None, 1), (3, None), (4, 0), (9, 1)]
    labels = table(spark, labels, "doc_id long, toxic int")
    model = train_toxicity(documents(spark, texts, toxic="x", id="x"), labels)
    assert model.score("a") == pytest.approx(1 / 4, abs=0.001)
    assert train_toxicity(documents(spark, []), labels).score("anything") == 0


def test_detects_insult_at_end_of_long_text(spark):
    model = ToxicityModel({"verm*": 2.0, "go away": 2.0}, bias=0.01)
    filler = " ".join(prose(1, 200_000))
    texts = [
        f"{filler} VERMIN!",
        filler,
        None,
        "",
        "Go, away",
        "away go",
        (5, "away go"),
    ]
    docs = documents(spark, texts, score="kept")
    non_toxic = drop_toxic(docs, model)
    assert values(non_toxic, "doc_id", "score") == [
        (n, "kept") for n in (1, 2, 3, 5, 5)
    ]
    scores = docs.filter("doc_id IN (2, 3)").select(
        toxicity_score(F.col("text"), model).alias("s")
    )
    assert values(scores, "s") == [model.score("")] * 2
    assert drop_toxic(docs.limit(0), model).isEmpty()


def test_fit_weights_minimises_penalised_loss():
    examples = np.array([[1, 0, 1], [2, 1, 1], [0, 1, 1], [0, 0, 1], [1, 0, 1]], float)
    costs = np.array([1.0, 3.0, 9.0])
    penalty = 4 * np.outer([1, -1, 0], [1, -1, 0])

    def loss(weights):
        return (
            costs @ weights
            - np.log(-np.expm1(-examples @ weights)).sum()
            + (weights @ penalty @ weights / 2)
        )

    features = [
        Feature(
            column.nonzero()[0], column[column > 0], cost, 0, np.arange(3), couplings
        )
        for column, cost, couplings in zip(examples.T, costs, penalty)
    ]
    fitted = fit_weights(features, len(examples))
    perturbed = np.abs(fitted + np.random.default_rng(0).normal(0, 0.05, (200, 3)))
    assert loss(fitted) < min(map(loss, perturbed))
