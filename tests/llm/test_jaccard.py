"""Tests for the parity-sketch similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import parity
from skyledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.builders import values
from tests.llm.corpus import documents, prose


def shingles(text: str, width: int = 5) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_similar_pairs(
    sets: list[set], threshold: Fraction
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate text clusters that straddle the similarity threshold and size-band boundaries."""
    rng, word_lists = random.Random(5), []
    for seed, length in enumerate([9, 20, 36, 68, 130, 260]):
        for _ in range(30):
            words = prose(seed, length)[: rng.randint(3 * length // 4, length)]
            for _ in range(rng.randint(0, 1 + length // 40)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            word_lists.append(words)
    word_lists += [prose(10, 200)[start : start + 60] for start in range(0, 100, 5)]
    word_lists += [
        prose(11, 80) + prose(100 + n, rng.randint(5, 25)) for n in range(60)
    ]
    word_lists += [prose(12, 84), prose(12, 104), prose(13, 83), prose(13, 104)]
    rng.shuffle(word_lists)
    return list(dict.fromkeys(" ".join(words) for words in word_lists))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([3, 6, 8, 10]),
)
def test_sketches_have_no_false_negatives(
    shared, only_left, only_right, threshold_tenths
):
    hashes = np.random.default_rng(shared).integers(2**64, size=400, dtype=np.uint64)
    left = np.sort(hashes[: only_left + shared])
    right = np.sort(hashes[only_left : only_left + shared + only_right])
    difference = only_left + only_right
    threshold = Fraction(threshold_tenths, 10)
    assert parity.hamming_distance(*map(parity.bit_sketch, (left, right))) <= difference

    def select_join_keys(shingle_hashes: np.ndarray) -> set[int]:
        bands = parity.build_join_keys(shingle_hashes, threshold)
        return {
            key
            for _, num_redundant, keys in bands
            for key in sorted(keys)[num_redundant:]
        }

    if shared >= threshold * (shared + difference):
        assert select_join_keys(left) & select_join_keys(right)


def test_groups_match_connected_components_of_similar_pairs(spark, texts):
    texts = texts + texts[:20]
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for pair in brute_force_similar_pairs(shingle_sets, Fraction(4, 5)):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        labels = [low if label == high else label for label in labels]
    groups = near_duplicate_groups(documents(spark, texts))
    actual = values(groups, "doc_id", "n_shingles", "component_id")
    assert actual == list(zip(range(len(texts)), map(len, shingle_sets), labels))
    assert 20 < len(set(labels)) < len(texts) - 100


def test_finds_all_pairs_with_small_tiles_and_custom_threshold(spark, texts):
    config = SimilarityConfig(threshold=0.7, width=3, joined_pairs=30, tile_size=25)
    pairs = similar_pairs(
        documents(spark, [*texts, texts[0].upper()]), config
    ).collect()
    expected = brute_force_similar_pairs(
        [shingles(text, 3) for text in texts], Fraction(7, 10)
    )
    assert len(pairs) == len(expected) + 1
    assert {(left, right): jaccard for left, right, jaccard in pairs} == expected | {
        (0, len(texts)): 1
    }


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = " ".join(prose(1, 50_000))
    short_text = " ".join(prose(2, 40))
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "a b"),
    ]
    expected += [(7, long_text), (9, short_text)]
    duplicates = [(5, "a b"), (6, "A\nB"), (8, long_text + " end"), (9, "z"), (10, "z")]
    docs = documents(
        spark, duplicates + expected, id="x", size="y", _id="z", component_id="w"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
