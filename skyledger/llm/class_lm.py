"""Perplexity under a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Text is split on ASCII whitespace, A-Z is lower-cased, and one end token is appended. Word counts
are exact, and classes are assigned by exchange clustering. Every word that meets a minimum count
is clustered individually, with no cap on vocabulary size. Less frequent words are clustered in
groups by suffix, which also gives out-of-vocabulary words a class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    ARROW_BATCH_BYTES_KEY,
    batched_by_size,
    pack_runs,
    iter_text_chunks,
    unpack_arrays,
)
from skyledger.llm.exchange import cluster_symbols
from skyledger.llm.frames import add_row_index
from skyledger.runtime import setting, without_working_tables, materialize_to_parquet

END_TOKEN = ""

# Words that are not clustered individually are hashed into this many groups by their last two bytes.
_NUM_SUFFIX_CLASSES = 509
_MAX_FREQUENT_WORD_BYTES = 64
# Bigram counts are aggregated in hash buckets, with one bucket per this many corpus tokens.
_TOKENS_PER_BUCKET = 1 << 20
# Packing this many bigrams per row reduces the row count while keeping Arrow batches small.
_PAIRS_PER_ROW = 32
# Slightly below the text chunk size, so a task holds only the data it is processing.
_TEXT_BATCH_BYTES = 7 << 20

_RARE_TOKEN_SCHEMA = "word string, next_word string, before long, own long, after long"
_RARE_TOKEN_ARRAY_TYPE = f"array<struct<{_RARE_TOKEN_SCHEMA}>>"


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds the ``count`` and class ``label`` of every ``word``. The label is null if
    the word uses the class of its suffix. ``frequent`` holds the end token followed by the most
    frequent words, with their counts. ``classes`` holds the classes of the first ``clustered`` of
    those, which are clustered individually, followed by the classes of the suffixes.
    ``log_steps[a, b]`` is log10(P(b | a) / smoothed size of class b).
    """

    vocabulary: DataFrame
    frequent: pa.Table
    clustered: int
    classes: np.ndarray
    log_steps: np.ndarray
    train_tokens: int
    train_types: int
    smoothing: float


def train_class_model(
    docs: DataFrame,
    text_column: str = "text",
    class_count: int = 64,
    sweeps: int = 10,
    smoothing: float = 0.1,
    min_clustered_count: int = 10,
    broadcast_words: int = 250_000,
) -> ClassModel:
    """Train a model on all rows, including duplicates. Null texts are treated as empty.

    Words that occur at least ``min_clustered_count`` times are clustered individually.
    ``smoothing`` is added to the count of each word, and of one unknown word per suffix. Up to
    ``broadcast_words`` words of at most 64 bytes are broadcast. The rest are looked up with a join,
    which gives the same result. On empty input, the probability mass is spread over the suffixes.
    """
    if class_count < 2 or smoothing <= 0:
        raise ValueError("a model needs two classes and some smoothing")
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    with setting(docs.sparkSession, ARROW_BATCH_BYTES_KEY, _TEXT_BATCH_BYTES):
        vocabulary = materialize_to_parquet(
            _sum_counts(texts.mapInArrow(_count_words, "word string, count long"))
        )
    frequent = _collect_frequent_words(vocabulary, broadcast_words)
    meets_min_count = frequent["count"].to_numpy()[1:] >= min_clustered_count
    clustered = 1 + int(meets_min_count.sum())
    has_own_symbol = (F.col("count") >= min_clustered_count) | (
        F.col("word") == END_TOKEN
    )
    own_words = _assign_symbols(vocabulary.filter(has_own_symbol))
    suffix_words = vocabulary.filter(~has_own_symbol)
    suffix_offset = max(own_words.count(), 1)
    symbol_count = suffix_offset + _NUM_SUFFIX_CLASSES

    broadcast_symbols = np.append(
        np.arange(clustered), np.arange(suffix_offset, symbol_count)
    )
    token_count, type_count = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    with setting(docs.sparkSession, ARROW_BATCH_BYTES_KEY, _TEXT_BATCH_BYTES):
        bigrams = _count_bigrams(
            texts, own_words, frequent, broadcast_symbols, symbol_count, token_count
        )
    labels, transitions = cluster_symbols(bigrams, symbol_count, class_count, sweeps)
    broadcast_labels = labels.filter(
        ~F.col("symbol").between(clustered, suffix_offset - 1)
    ).toArrow()
    classes = broadcast_labels.sort_by("symbol")["label"].to_numpy()

    # A word symbol counts as one word type. A suffix symbol counts as its known words plus one unknown.
    types_per_class = np.bincount(
        classes[clustered:], _count_types_per_suffix(suffix_words), class_count
    )
    for label, count in labels.groupBy("label").count().collect():
        types_per_class[label] += count
    log_steps = _transition_log_probs(
        transitions, transitions.sum(axis=0) + smoothing * types_per_class
    )
    totals = int(transitions.sum()), type_count
    labelled_words = materialize_to_parquet(
        own_words.join(labels, "symbol").drop("symbol")
    )
    vocabulary = labelled_words.unionByName(suffix_words, allowMissingColumns=True)
    return ClassModel(
        vocabulary, frequent, clustered, classes, log_steps, *totals, smoothing
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document, deduplicating by ID and text. Other input columns are ignored.

    The output columns are the ID, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability under an additively smoothed unigram baseline), ``score``
    (log10 probability under the model) and ``perplexity``. A null or blank text is scored as just
    the end token. Rows with a null ID are kept.
    """
    texts = docs.select(id_column, F.col(text_column).cast("string")).toDF("id", "text")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    model_params = (
        model.frequent,
        model.clustered,
        model.classes,
        model.log_steps,
        model.smoothing,
    )
    scored = texts.mapInArrow(
        partial(
            _score_frequent_tokens,
            model=docs.sparkSession.sparkContext.broadcast(model_params),
        ),
        f"id {dict(texts.dtypes)['id']}, text_hash long, n_tokens long, n_known long, "
        f"log_counts double, log_steps double, rare {_RARE_TOKEN_ARRAY_TYPE}",
    )
    with setting(docs.sparkSession, ARROW_BATCH_BYTES_KEY, _TEXT_BATCH_BYTES):
        scored, key = materialize_to_parquet(scored), F.struct("id", "text_hash").alias(
            "key"
        )
    rare_scores = _join_rare_labels(
        scored.select(key, F.inline("rare")), model.vocabulary
    ).select(
        "key",
        F.col("count").isNotNull().cast("long").alias("n_known"),
        F.log10(F.coalesce("count", F.lit(0)) + model.smoothing).alias("log_counts"),
        _rare_transition_log_probs(model.log_steps).alias("log_steps"),
    )
    metric_columns = ["n_tokens", "n_known", "log_counts", "log_steps"]
    copy_count = F.count("n_tokens")
    totals = (
        scored.select(key, *metric_columns)
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("key")
        .agg(*((F.sum(name) / copy_count).alias(name) for name in metric_columns))
    )
    unigram_mass = model.train_tokens + model.smoothing * (model.train_types + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(unigram_mass))
    score = F.col("log_counts") + F.col("log_steps")
    return totals.select(
        F.col("key.id").alias(id_column),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[0]).agg(F.sum("count").alias("count"))


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the end token followed by at most ``limit`` words in descending count order.

    The count cutoff comes from a histogram of a few hundred bins, to avoid sorting the vocabulary.
    """
    is_short = F.octet_length("word").between(1, _MAX_FREQUENT_WORD_BYTES)
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(
        vocabulary.filter(is_short).groupBy(count_bin).count().collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, side="right"
    )
    cutoff_bin = histogram[cutoff_index][0] if cutoff_index < len(histogram) else -1
    words = vocabulary.filter(is_short & (count_bin > cutoff_bin)).toArrow()
    end_row = vocabulary.filter(F.col("word") == END_TOKEN).first()
    end_row = pa.table(
        {"word": [END_TOKEN], "count": [end_row["count"] if end_row else 0]},
        words.schema,
    )
    sorted_words = words.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.concat_tables([end_row, sorted_words]).combine_chunks()


def _assign_symbols(words: DataFrame) -> DataFrame:
    """Assign each word a ``symbol``, equal to its index in ``_collect_frequent_words`` if it has one."""
    sort_key = F.struct(
        (F.col("word") != END_TOKEN).alias("is_word"),
        (F.octet_length("word") > _MAX_FREQUENT_WORD_BYTES).alias("is_long"),
        (-F.col("count")).alias("rarity"),
        "word",
    )
    return materialize_to_parquet(add_row_index(words, "symbol", sort_key))


@without_working_tables
def _count_bigrams(
    texts: DataFrame,
    own_words: DataFrame,
    frequent: pa.Table,
    sent_symbols: np.ndarray,
    symbol_count: int,
    token_count: int,
) -> DataFrame:
    """Count symbol bigrams, using a join to look up the symbols of rare words."""
    known = texts.sparkSession.sparkContext.broadcast(
        (frequent["word"].chunk(0), sent_symbols)
    )
    rare_tokens = materialize_to_parquet(
        texts.mapInArrow(partial(_iter_rare_tokens, known=known), _RARE_TOKEN_SCHEMA)
    )
    rare_tokens = _join_rare_labels(
        rare_tokens, own_words.selectExpr("word", "symbol AS label")
    )
    sizes = {
        "symbol_count": symbol_count,
        "buckets": 1 + token_count // _TOKENS_PER_BUCKET,
    }
    schema = "bucket long, pairs binary, counts binary"
    partial_counts = texts.mapInArrow(
        partial(_count_frequent_pairs, known=known, **sizes), schema
    ).union(
        rare_tokens["before", "own", "after"].mapInArrow(
            partial(_count_rare_pairs, **sizes), schema
        )
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, "pairs binary, counts binary"
    )


def _join_rare_labels(rare_tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Left join rare tokens to ``words``, whose non-null ``label`` overrides the suffix label."""
    rare_bigrams = (
        rare_tokens.filter(F.col("next_word").isNotNull())
        .join(
            words.selectExpr("word AS next_word", "label").dropna(), "next_word", "left"
        )
        .withColumn("after", F.coalesce("label", "after"))
    )
    return (
        rare_tokens.filter(F.col("next_word").isNull())
        .unionByName(rare_bigrams.drop("label"))
        .join(words, "word", "left")
        .withColumn("own", F.coalesce("label", "own"))
    )


def _count_types_per_suffix(words: DataFrame) -> np.ndarray:
    @F.arrow_udf("long")
    def hash_suffix(words: pa.Array) -> pa.Array:
        return pa.array(_words_to_symbols(words, np.zeros(len(words)), clustered=0))

    type_counts = np.zeros(_NUM_SUFFIX_CLASSES)
    for suffix, count in words.groupBy(hash_suffix("word")).count().collect():
        type_counts[suffix] = count
    return type_counts


def _rare_transition_log_probs(log_steps: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def score_transitions(
        prev_class: pa.Array, word_class: pa.Array, next_class: pa.Array
    ) -> pa.Array:
        incoming = log_steps[prev_class.fill_null(0).to_numpy(), word_class.to_numpy()]
        outgoing = log_steps[word_class.to_numpy(), next_class.to_numpy()]
        return pc.if_else(prev_class.is_valid(), incoming + outgoing, outgoing)

    return score_transitions("before", "own", "after")


def _transition_log_probs(
    transitions: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Compute ``log_steps`` using Witten-Bell interpolation of transitions with class frequencies."""
    class_sizes = np.maximum(class_sizes, 1e-100)
    distinct_successors = np.maximum((transitions > 0).sum(axis=1, keepdims=True), 1)
    smoothed = transitions + distinct_successors * class_sizes / class_sizes.sum()
    return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / class_sizes)


def _tokenize(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield chunks of rows with their tokens. Appending a space makes each text end in ``END_TOKEN``."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            texts = batch["text"][chunk].cast(pa.string()).fill_null("")
            padded = pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "")
            yield batch[chunk], pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(padded)
            )
    # The worker runs NumPy steps next, and they cannot reuse memory held by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def _lookup_ranks(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Return the index of each word in ``known``, or ``len(known)`` if it is missing."""
    return pc.index_in(words, known).fill_null(len(known)).to_numpy()


def _words_to_symbols(words: pa.Array, ranks: np.ndarray, clustered: int) -> np.ndarray:
    symbols = ranks.astype(np.int64)
    uses_suffix = ranks >= clustered
    if uses_suffix.any():
        padded = pc.binary_replace_slice(
            words.filter(uses_suffix).cast(pa.binary()), 0, 0, b" "
        )
        suffixes = pc.binary_slice(padded, -2).buffers()[2]
        symbols[uses_suffix] = (
            np.frombuffer(suffixes, "<u2", len(padded)) % _NUM_SUFFIX_CLASSES
        )
        symbols[uses_suffix] += clustered
    return symbols


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in _tokenize(batches):
        yield pa.record_batch(
            pc.value_counts(tokens.flatten()).flatten(), ["word", "count"]
        )


def _iter_symbol_sequences(
    batches: Iterable[pa.RecordBatch], known: Broadcast
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(words, symbols, is_rare)`` per chunk. Rare words get their suffix symbol as a placeholder."""
    frequent, symbol_lookup = known.value
    for _, tokens in _tokenize(batches):
        words = tokens.flatten()
        ranks = _lookup_ranks(words, frequent)
        symbols = symbol_lookup[
            _words_to_symbols(words, ranks, len(symbol_lookup) - _NUM_SUFFIX_CLASSES)
        ]
        yield words, symbols, ranks == len(frequent)


def _count_frequent_pairs(
    batches: Iterable[pa.RecordBatch], known: Broadcast, symbol_count: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for _, symbols, is_rare in _iter_symbol_sequences(batches, known):
        # Every text ends in END_TOKEN, so rolling puts END_TOKEN before the first word of each.
        pairs = (np.roll(symbols, 1) * symbol_count + symbols)[
            ~(np.roll(is_rare, 1) | is_rare)
        ]
        yield _count_by_bucket(pairs, buckets)


def _count_rare_pairs(
    batches: Iterable[pa.RecordBatch], symbol_count: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched_by_size(batches, lambda batch: batch.nbytes):
        columns = pa.Table.from_batches(batch_group).columns
        before, current, after = (column.fill_null(-1).to_numpy() for column in columns)
        pairs = np.append(
            (before * symbol_count + current)[before >= 0],
            current * symbol_count + after,
        )
        yield _count_by_bucket(pairs, buckets)


def _count_by_bucket(pairs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack distinct pairs and their counts into one row per hash bucket, which is cheaper than one per pair."""
    pairs, counts = np.unique(pairs, return_counts=True)
    hashes = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    pack_buckets = partial(
        pack_runs, starts=(np.cumsum(sizes) - sizes)[nonempty_buckets]
    )
    columns = [
        nonempty_buckets,
        pack_buckets(pairs[order]),
        pack_buckets(counts[order].astype(np.int32)),
    ]
    return pa.record_batch(columns, ["bucket", "pairs", "counts"])


def _merge_bucket_counts(pieces: pa.Table) -> pa.Table:
    pairs = unpack_arrays(pieces["pairs"], np.int64)
    counts = unpack_arrays(pieces["counts"], np.int32)
    order = np.argsort(pairs)
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    pack_rows = partial(pack_runs, starts=np.arange(0, len(totals), _PAIRS_PER_ROW))
    return pa.table(
        {"pairs": pack_rows(pairs[order[starts]]), "counts": pack_rows(totals)}
    )


def _iter_rare_tokens(
    batches: Iterable[pa.RecordBatch], known: Broadcast
) -> Iterator[pa.RecordBatch]:
    for words, symbols, is_rare in _iter_symbol_sequences(batches, known):
        yield pa.RecordBatch.from_struct_array(
            _extract_rare_tokens(words, symbols, is_rare)
        )


def _extract_rare_tokens(
    words: pa.Array, labels: np.ndarray, is_rare: np.ndarray
) -> pa.StructArray:
    """Return each rare (non-broadcast) token with its previous, current and next label.

    A transition between two rare tokens is attributed to the first, which has ``next_word`` set,
    while the second has a null ``before``. The end token is never rare, so transitions never cross
    text boundaries.
    """
    indices = np.flatnonzero(is_rare)
    fields = {
        "word": words.take(indices),
        "next_word": words.take(pa.array(indices + 1, mask=~is_rare[indices + 1])),
        "before": pa.array(labels[indices - 1], mask=is_rare[indices - 1]),
        "own": pa.array(labels[indices]),
        "after": pa.array(labels[indices + 1]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _score_frequent_tokens(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Score texts excluding rare tokens and their transitions, and emit those tokens for later scoring."""
    frequent, clustered, classes, log_steps, smoothing = model.value
    counts = frequent["count"].to_numpy()
    is_known = np.append(counts > 0, 0)
    log_counts = np.append(np.log10(counts + smoothing), 0)
    for batch, tokens in _tokenize(batches):
        words = tokens.flatten()
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        sum_per_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
        ranks = _lookup_ranks(words, frequent["word"].chunk(0))
        labels = classes[_words_to_symbols(words, ranks, clustered)]
        is_rare = ranks == len(counts)
        transition_scores = np.where(
            np.roll(is_rare, 1) | is_rare, 0, log_steps[np.roll(labels, 1), labels]
        )
        rare_offsets = np.append(0, np.cumsum(sum_per_text(is_rare, dtype=np.int64)))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_tokens": lengths,
                "n_known": sum_per_text(is_known[ranks]),
                "log_counts": sum_per_text(log_counts[ranks]),
                "log_steps": sum_per_text(transition_scores),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, _extract_rare_tokens(words, labels, is_rare)
                ),
            }
        )
