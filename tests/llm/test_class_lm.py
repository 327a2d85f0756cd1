"""Test the class-based LM against pure Python, and exchange clustering on a synthetic grammar."""

import math
import random
import zlib
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pytest

from skyledger.llm import exchange, queries
from skyledger.llm.class_lm import score_texts, train_class_model
from skyledger.llm.exchange import log_likelihood, move_gains
from tests.builders import values
from tests.llm.corpus import documents, read_rows
from tests.tasks import measure_shuffle_write_bytes


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, corpus_dir
):
    texts = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in texts[doc_id]
    )
    total = counts.total()
    normalizer = total + 0.1 * (len(counts) + 1)

    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        freqs = [counts[token] for token in texts[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / normalizer) for c in freqs)
        )
        assert -math.inf < row.score < 0
    gain = sum(row.score - row.base_score for row in rows if row.held_out)
    assert 10 ** (gain / sum(len(texts[doc_id]) for doc_id in held_out)) > 1.5


def test_classes_recover_synthetic_grammar_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    categories = [
        [f"{prefix}{n}" for n in range(6)] for prefix in ("who", "does", "what")
    ]
    texts = [
        " ".join(rng.choice(category) for category in categories) for _ in range(400)
    ]
    texts += [f"who0 does0 rare{n}" for n in range(40)]
    model = train_class_model(
        documents(spark, texts), class_count=8, sweeps=6, broadcast_words=20
    )
    words = model.frequent["word"].to_pylist()
    assert len(words) == model.clustered == 19
    class_sets = [
        {model.classes[words.index(word)] for word in category}
        for category in categories
    ]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))

    counts = Counter(token for text in texts for token in tokenize(text))

    def get_class(token: bytes) -> int:
        if token.decode() in words:
            return model.classes[words.index(token.decode())]
        return model.classes[19 + int.from_bytes((b" " + token)[-2:], "little") % 509]

    def probability(previous: bytes, token: bytes) -> float:
        return (counts[token] + 0.1) * 10 ** model.log_steps[
            get_class(previous), get_class(token)
        ]

    oov_prob = (
        0.1 * (10 ** model.log_steps[get_class(b"does1"), model.classes[19:]]).sum()
    )
    assert oov_prob + sum(
        probability(b"does1", token) for token in counts
    ) == pytest.approx(1)

    eval_rows = [
        (None, "x"),
        (0, None),
        (1, " "),
        (2, "WHO1 does2\twhat3"),
        (3, "what3 does2 who1"),
    ]
    eval_rows += [(4, "rare1 never rare1 é"), (4, "who1")]
    docs = documents(
        spark, eval_rows + eval_rows[-2:], score="x", word="y", key="z", text_hash="w"
    )
    expected = [
        (
            doc_id,
            pytest.approx(sum(math.log10(probability(*bigram)) for bigram in bigrams)),
        )
        for doc_id, text in eval_rows
        for bigrams in [pairwise([b"", *tokenize(text)])]
    ]
    scores = values(score_texts(docs, model), "doc_id", "score")
    assert scores == expected
    assert dict(scores)[2] > dict(scores)[3] + 3


def test_clusters_large_vocabulary_by_context(spark):
    """All words share a suffix, so only their context distinguishes the two categories."""
    templates = ["the {} sleeps", "we {} it"]
    words = [f"w{n:05}zz" for n in range(20_000)] + ["n" * 70 + "zz", "v" * 70 + "zz"]
    texts = [
        " ".join([templates[n % 2].format(word)] * 10) for n, word in enumerate(words)
    ]
    model = train_class_model(documents(spark, texts), sweeps=4, broadcast_words=100)

    def compute_scores(shift: int) -> np.ndarray:
        eval_texts = [
            templates[(n + shift) % 2].format(word) for n, word in enumerate(words)
        ]
        return np.array(
            values(score_texts(documents(spark, eval_texts), model), "doc_id", "score")
        )

    assert ((compute_scores(0) - compute_scores(1))[:, 1] < 1).sum() == 0


def test_joined_and_broadcast_vocabularies_match_reference_model(spark):
    rng = random.Random(2)
    words = ["long" * 20, "é", *(f"w{n}" for n in range(200))]
    weights = [1 / (n + 3) for n in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=n % 30)) for n in range(200)]
    docs = documents(spark, texts)
    broadcast_model = train_class_model(docs, class_count=6, sweeps=2)
    joined_model = train_class_model(docs, class_count=6, sweeps=2, broadcast_words=5)
    labels = dict(values(joined_model.vocabulary, "word", "label"))
    assert labels == dict(values(broadcast_model.vocabulary, "word", "label"))
    counts = Counter(token for text in texts for token in tokenize(text))
    assert all(
        (labels[token.decode()] is None) == (count < 10)
        for token, count in counts.items()
    )

    suffix_classes = joined_model.classes[joined_model.clustered :]

    def get_class(token: bytes) -> int:
        label = labels[token.decode()]
        return (
            suffix_classes[int.from_bytes(token[-2:], "little") % 509]
            if label is None
            else label
        )

    doc_bigrams = [list(pairwise([b"", *tokenize(text)])) for text in texts]
    transitions = np.zeros((6, 6))
    for previous, token in chain(*doc_bigrams):
        transitions[get_class(previous), get_class(token)] += 1
    vocab_sizes = np.bincount([*map(get_class, counts), *suffix_classes], minlength=6)
    class_totals = transitions.sum(axis=0) + 0.1 * vocab_sizes
    smoothed = (
        transitions
        + (transitions > 0).sum(axis=1, keepdims=True)
        * class_totals
        / class_totals.sum()
    )

    def probability(previous: bytes, token: bytes) -> float:
        row = smoothed[get_class(previous)]
        label = get_class(token)
        return row[label] / row.sum() * (counts[token] + 0.1) / class_totals[label]

    expected = [
        sum(math.log10(probability(*bigram)) for bigram in bigrams)
        for bigrams in doc_bigrams
    ]
    for model in (broadcast_model, joined_model):
        scores = values(score_texts(docs, model), "doc_id", "score")
        assert [score for _, score in scores] == pytest.approx(expected, rel=1e-9)


def test_broadcast_sweeps_avoid_bigram_shuffle_and_match_shuffled_sweeps(
    spark, monkeypatch
):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(600)]
    docs = documents(spark, [" ".join(rng.choices(words, k=1000)) for _ in range(200)])
    monkeypatch.setattr(exchange, "_TILE_BIGRAMS", 30_000)
    models = []

    def train_and_measure(sweeps: int) -> int:
        return measure_shuffle_write_bytes(
            spark,
            lambda: models.append(
                train_class_model(docs, class_count=4, sweeps=sweeps)
            ),
        )

    baseline_bytes = train_and_measure(0)
    broadcast_mode_bytes = train_and_measure(2)
    assert broadcast_mode_bytes - baseline_bytes < 100_000
    monkeypatch.setattr(exchange, "_BROADCAST_SYMBOLS", 0)
    assert train_and_measure(2) - baseline_bytes > 1_000_000
    baseline, broadcast, shuffled = (
        values(model.vocabulary, "word", "label") for model in models
    )
    assert baseline != broadcast == shuffled
    assert (models[1].log_steps == models[2].log_steps).all()


def test_batched_move_gains_match_recomputed_likelihood():
    bigrams = np.random.default_rng(1).integers(0, 4, (7, 7)).astype(float)
    bigrams += bigrams.T + 5 * np.roll(np.eye(7), 1, axis=1)
    classes = np.array([0, 1, 1, 2, 2, 3, 1])
    off_diagonal = bigrams * (1 - np.eye(7))
    membership = np.eye(5)[classes]
    transitions = membership.T @ bigrams @ membership

    gains = move_gains(
        transitions,
        classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    for (symbol, target), gain in np.ndenumerate(gains):
        reassigned = np.eye(5)[np.where(np.arange(7) == symbol, target, classes)]
        expected = log_likelihood(reassigned.T @ bigrams @ reassigned) - log_likelihood(
            transitions
        )
        assert gain == pytest.approx(expected, abs=1e-9)


def test_move_gains_match_recomputed_likelihood():
    bigrams = np.random.default_rng(0).integers(0, 9, (7, 7)).astype(float)
    bigrams += bigrams.T
    classes = np.array([0, 1, 1, 2, 2, 3, 1])

    def count_transitions(assignment: np.ndarray) -> np.ndarray:
        membership = np.eye(4)[assignment]
        return membership.T @ bigrams @ membership

    masked_membership = np.eye(4)[classes] * (np.arange(7) != 2)[:, None]
    contexts = (
        bigrams[2] @ masked_membership,
        bigrams[:, 2] @ masked_membership,
        bigrams[2, 2],
    )
    candidates = [
        count_transitions(np.where(np.arange(7) == 2, target, classes))
        for target in range(4)
    ]
    expected = [
        log_likelihood(counts) - log_likelihood(count_transitions(classes))
        for counts in candidates
    ]
    assert move_gains(count_transitions(classes), 1, *contexts) == pytest.approx(
        expected
    )


def test_model_trained_on_empty_input_can_score_texts(spark):
    model = train_class_model(documents(spark, []), sweeps=1)
    assert (
        model.train_tokens == 0 and score_texts(documents(spark, []), model).isEmpty()
    )
    (row,) = score_texts(documents(spark, ["new words"]), model).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)
