"""Tests for the word-level automaton against brute-force n-gram matching."""

import pickle
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.automaton import WindowAutomaton

PASSAGES = st.lists(
    st.none() | st.lists(st.sampled_from("abc"), max_size=8), max_size=6
)
TEXTS = st.lists(st.none() | st.lists(st.sampled_from("abcx"), max_size=90), max_size=6)


def to_arrow_word_lists(texts: list[list[str] | None]) -> pa.ListArray:
    return pa.array(texts, pa.list_(pa.string()))


def brute_force_matches(
    passages: list, text: list[str], window_size: int
) -> tuple[list, list]:
    spans, passage_ids = set(), set()
    for passage_id, passage in enumerate(passages):
        width = min(window_size, len(passage or []))
        for offset in range(len(passage) - width + 1 if width else 0):
            for start in range(len(text)):
                if text[start : start + width] == passage[offset : offset + width]:
                    spans.add((start, start + width))
                    passage_ids.add(passage_id)
    return sorted(spans), sorted(passage_ids)


@settings(max_examples=200, deadline=None, database=None)
@given(PASSAGES, TEXTS, st.integers(1, 5))
def test_finds_each_occurrence_exactly_once(passages, texts, window_size):
    automaton = WindowAutomaton(to_arrow_word_lists(passages), window_size)
    actual = {
        text_id: (
            sorted(zip(matches.starts, matches.stops)),
            list(automaton.passages_of(matches)),
        )
        for text_id, matches in automaton.scan(to_arrow_word_lists(texts))
    }
    for text_id, text in enumerate(texts):
        assert actual.get(text_id, ([], [])) == brute_force_matches(
            passages, text or [], window_size
        )


def test_matches_at_any_offset_but_not_across_texts():
    passage = list("abcdefghij")
    automaton = WindowAutomaton(to_arrow_word_lists([passage]), 10)
    ((_, matches),) = automaton.scan(to_arrow_word_lists([[*passage, "a"] * 300]))
    assert list(matches.starts) == list(range(0, 3300, 11))
    assert not list(automaton.scan(to_arrow_word_lists([passage[:5], passage[5:]])))


def test_serialized_size_is_under_30_bytes_per_character():
    rng = random.Random(1)
    words = [f"w{n:04}" for n in range(5000)]
    passages = [rng.choices(words, k=50) for _ in range(2000)]
    num_chars = sum(len(" ".join(passage)) for passage in passages)
    assert (
        len(pickle.dumps(WindowAutomaton(to_arrow_word_lists(passages), 10)))
        < 30 * num_chars
    )
