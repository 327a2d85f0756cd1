"""A toxicity classifier with counterfactual pairing (Garg et al., 2019).

A text's features (cues) are its distinct words, their prefixes and its bigrams. They are combined
in a noisy-OR model, ``score = 1 - exp(-(bias + sum of cue weights))``. Weights are non-negative, so
no amount of benign text around an insult can dilute its score.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic.
To counter this, every labelled sentence with an identity term is paired with copies that name other
groups instead, and training penalizes the squared difference between their summed weights.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from functools import partial
from itertools import pairwise, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.llm.batches import iter_text_chunks, iter_text_values
from skyledger.llm.frames import deterministic_sample
from skyledger.llm.identity_terms import IDENTITY_TERMS
from skyledger.llm.noisy_or import Feature, fit_weights
from skyledger.runtime import broadcast_if_small, materialize_to_parquet

TOXICITY_THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"\w+")
# Text without punctuation is split into sentences of at most 100 words.
_SENTENCE_PATTERN = re.compile(r"(?:\w++[^\w.!?\n]*+){1,100}")
_PREFIX_LENGTHS = range(3, 9)
# Critical value of the G-test at p = 0.01.
_CHI_SQUARED_THRESHOLD = 6.63
# Credit, as a fraction of one example, deducted from each cue to discount chance occurrences.
_CHANCE_CREDIT = 0.25


class ToxicityModel:
    """A noisy-OR model with per-cue weights and a ``bias`` applied to every text."""

    def __init__(self, weights: Mapping[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._pairs = {tuple(cue.split()) for cue in weights if " " in cue}
        self._openings = {
            cue[: _PREFIX_LENGTHS.start] for cue in weights if " " not in cue
        }

    def score(self, text: str) -> float:
        """Return the probability that a text is toxic, from 0 to 1."""
        words = _tokenize(text)
        prefix_slice = slice(_PREFIX_LENGTHS.start)
        candidates = [
            word for word in set(words) if word[prefix_slice] in self._openings
        ]
        cues = _format_cues(candidates, self._pairs.intersection(pairwise(words)))
        return -math.expm1(
            -self.bias - math.fsum(map(self.weights.get, cues, repeat(0.0)))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    fairness: float = 50.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train a model on the labelled documents: 1 or true for toxic, 0 or false for clean.

    Training uses a deterministic sample of at most ``max_examples`` labelled ids and the
    ``max_cues`` cues most strongly associated with toxicity. ``fairness`` is the weight of the
    counterfactual penalty; 0 disables it.

    Rows with a null id or label are ignored, and null text is treated as empty. Duplicate ids and
    texts count once, as toxic if any of their labels is toxic. Without toxic examples, every text
    scores 0.
    """
    texts = docs.select(id_column, F.coalesce(text_column, F.lit(""))).toDF(
        "id", "text"
    )
    binary_labels = labels.select(id_column, F.col(label_column).cast("boolean")).toDF(
        "id", "toxic"
    )
    examples = materialize_to_parquet(
        _sample_training_examples(texts, binary_labels, max_examples)
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    cue_stats = _drop_redundant_prefixes(
        _select_significant_cues(examples, n_toxic, n_clean).limit(max_cues).collect()
    )
    cue_ids = {row.cue: cue_id for cue_id, row in enumerate(cue_stats)}
    swaps = {term: set(terms) - {term} for terms in identity_terms for term in terms}

    # Smooth each cue with a pseudocount of clean texts so that rare, spurious cues get no weight.
    pseudocount = max(1.0, math.sqrt(n_toxic + n_clean) / 16)
    features = _build_features(
        cue_stats, _collect_toxic_examples(examples, cue_ids), pseudocount
    )
    for cue_id, partners, couplings in _build_counterfactual_matrix(
        examples, cue_ids, swaps
    ):
        features[cue_id] = features[cue_id]._replace(
            partners=np.array(partners), couplings=fairness * np.array(couplings)
        )
    bias_feature = Feature(np.arange(n_toxic), np.ones(n_toxic), n_clean + pseudocount)
    *weights, bias = fit_weights([*features, bias_feature], n_toxic).tolist()
    return ToxicityModel(
        {cue: weight for cue, weight in zip(cue_ids, weights) if weight}, bias
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score each text in full, without truncation. Null text is treated as empty."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.score, iter_text_values(texts)), pa.float64())

    return score_texts(text.cast("string"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``, with columns unchanged."""
    return docs.filter(toxicity_score(F.col(text_column), model) < threshold)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_cues(words: list[str]) -> list[str]:
    return _format_cues(list(set(words)), set(pairwise(words)))


def _format_cues(words: list[str], bigrams: Set[tuple[str, str]]) -> list[str]:
    """Return word, prefix and bigram cues. A prefix is listed once per word that has it."""
    prefixes = [
        word[:n] + "*" for n in _PREFIX_LENGTHS for word in words if len(word) >= n
    ]
    return [*words, *prefixes, *map(" ".join, bigrams)]


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    is_toxic = F.max("toxic").alias("toxic")
    labels = labels.dropna().groupBy("id").agg(is_toxic).join(texts, "id", "left_semi")
    sample = broadcast_if_small(deterministic_sample(labels, F.col("id"), limit))
    deduplicated = (
        texts.join(sample, "id").groupBy("id", "toxic").agg(F.max("text").alias("text"))
    )
    return deduplicated.groupBy("text").agg(is_toxic)


def _select_significant_cues(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return significant cues at least twice as common in toxic texts, by descending G statistic."""
    counts = (
        examples.mapInArrow(
            _count_cues, "cue string, toxic long, clean long, clean_uses long"
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "clean_uses")))
    )

    def log_likelihood(*class_counts: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.ln(n / sum(class_counts))).otherwise(0)
            for n in class_counts
        )

    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(n_toxic - toxic_freq, n_clean - clean_freq)
        - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    return (
        counts.filter(
            (toxic_freq > 1) & (toxic_freq * n_clean >= 2 * clean_freq * n_toxic)
        )
        .withColumn("evidence", g_statistic)
        .filter(F.col("evidence") >= _CHI_SQUARED_THRESHOLD)
        .orderBy(F.desc("evidence"), "cue")
    )


def _drop_redundant_prefixes(cue_stats: list[Row]) -> list[Row]:
    """Drop prefixes that occur in no more toxic texts than a longer prefix does.

    For example, if "mor" only occurs in "moron", it should not penalize "more" and "morning".
    """
    prefixes = [row for row in cue_stats if row.cue.endswith("*")]
    redundant = {(row.cue[:-2] + "*", row.toxic) for row in prefixes}
    return [row for row in cue_stats if (row.cue, row.toxic) not in redundant]


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            texts = batch["text"].filter(batch["toxic"].to_numpy(False) == is_toxic)
            for chunk in iter_text_chunks(texts, 2 << 20):
                doc_counts, occurrences = Counter(), Counter()
                for text in iter_text_values(texts[chunk]):
                    occurrences.update(cues := _extract_cues(_tokenize(text)))
                    doc_counts.update(set(cues))
                doc_freqs = np.fromiter(map(doc_counts.get, occurrences), np.int64)
                yield pa.record_batch(
                    {
                        "cue": pa.array(list(occurrences), pa.string()),
                        "toxic": doc_freqs * is_toxic,
                        "clean": doc_freqs * (not is_toxic),
                        "clean_uses": np.fromiter(occurrences.values(), np.int64)
                        * (not is_toxic),
                    }
                )


def _encode_cues(words: list[str], numbers: Mapping[str, int]) -> list[int]:
    return sorted(numbers[cue] for cue in _extract_cues(words) if cue in numbers)


def _collect_toxic_examples(
    examples: DataFrame, numbers: Mapping[str, int]
) -> list[list[int]]:
    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        cue_ids = [
            _encode_cues(_tokenize(text), numbers) for text in iter_text_values(texts)
        ]
        return pa.array(cue_ids, pa.list_(pa.int32()))

    return sorted(
        cue_ids
        for (cue_ids,) in examples.filter("toxic")
        .select(encode_texts("text"))
        .collect()
    )


def _build_features(
    cue_stats: list[Row], toxic_examples: list[list[int]], pseudocount: float
) -> list[Feature]:
    """Build one feature per cue, augmented with single-cue examples.

    Insults tend to co-occur, so a plain fit would rely on a few and need several to flag a text.
    Each toxic text therefore also contributes one example per cue, weighted toward its most
    significant cues.
    """
    strength = np.array([row.evidence for row in cue_stats]) ** 2
    postings = defaultdict(list)
    credit = np.zeros(len(cue_stats))
    for example_id, encoded_cues in enumerate(toxic_examples):
        cue_ids, counts = np.unique(np.array(encoded_cues, int), return_counts=True)
        credit[cue_ids] += strength[cue_ids] / strength[cue_ids].sum()
        for cue_id, count in zip(cue_ids.tolist(), counts.tolist()):
            postings[cue_id].append((example_id, count))
    single_cue_credit = np.maximum(credit - _CHANCE_CREDIT, 0)
    return [
        Feature(
            *np.array(postings[cue_id]).T,
            row.clean_uses + pseudocount,
            single_cue_credit[cue_id],
        )
        for cue_id, row in enumerate(cue_stats)
    ]


def _build_counterfactual_matrix(
    examples: DataFrame, numbers: Mapping[str, int], swaps: Mapping[str, set[str]]
) -> list[Row]:
    """Sum the outer products of all cue count deltas into rows of (cue, other cues, values)."""
    products = examples.mapInArrow(
        partial(_sum_counterfactual_products, numbers=numbers, swaps=swaps),
        "cue int, other int, value double",
    )
    return (
        products.groupBy("cue", "other")
        .agg(F.round(F.sum("value"), 6).alias("value"))
        .groupBy("cue")
        .agg(F.sort_array(F.collect_list(F.struct("other", "value"))).alias("cells"))
        .select("cue", "cells.other", "cells.value")
        .collect()
    )


def _sum_counterfactual_products(
    batches: Iterable[pa.RecordBatch],
    numbers: Mapping[str, int],
    swaps: Mapping[str, set[str]],
) -> Iterator[pa.RecordBatch]:
    entry_type = pa.struct(
        {"cue": pa.int32(), "other": pa.int32(), "value": pa.float64()}
    )
    for batch in batches:
        products = Counter()
        for text in iter_text_values(batch["text"]):
            for weight, delta in _counterfactual_changes(text, numbers, swaps):
                for cue_id, other_id in product(delta, repeat=2):
                    products[cue_id, other_id] += (
                        weight * delta[cue_id] * delta[other_id]
                    )
        entries = [(*cell, value) for cell, value in products.items()]
        yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))


def _counterfactual_changes(
    text: str, numbers: Mapping[str, int], swaps: Mapping[str, set[str]]
) -> Iterator[tuple[float, dict[int, int]]]:
    """Yield (weight, cue count deltas) per sentence and swap. A term's swap weights sum to 1."""
    for words in map(_tokenize, _SENTENCE_PATTERN.findall(text)):
        for term in swaps.keys() & words:
            original_ids = _encode_cues(words, numbers)
            for replacement in swaps[term]:
                delta = Counter(
                    _encode_cues(
                        [replacement if w == term else w for w in words], numbers
                    )
                )
                delta.subtract(original_ids)
                yield 1 / len(swaps[term]), {
                    cue_id: count for cue_id, count in delta.items() if count
                }
