"""An automaton that matches many word n-grams in a single pass (Aho and Corasick, 1975).

Its alphabet consists of whole words, and its states are stored in flat arrays at 16 bytes each.
Overlapping ten-word windows therefore use about 25 bytes per character of prose, compared with
about 400 for a character trie with one object per node.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_ROOT_STATE = 0
# Text is split into lanes of this many words, and each vectorised step advances all lanes.
_LANE_WORDS = 128


class Matches(NamedTuple):
    """The start and stop word offsets and the final state of each match in one text."""

    starts: np.ndarray
    stops: np.ndarray
    states: np.ndarray


class WindowAutomaton:
    """Matches every ``window_size``-word n-gram of the passages, and shorter passages in full.

    Each n-gram of up to ``window_size`` words has a state. States are numbered breadth first, so
    their incoming edges are sorted. A state's failure link points to its n-gram without the first
    word. Its output link points to the nearest final state along the failure links, including
    the state itself.
    """

    def __init__(self, passages: pa.ListArray, window_size: int):
        words = passages.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        lengths = word_counts(passages)
        self._vocabulary = words.dictionary
        self._unknown = len(words.dictionary)
        passage_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        passage_ends = np.cumsum(lengths)
        widths = np.minimum(lengths, window_size)

        edges = [[-1]]
        failure_links = [np.int32([_ROOT_STATE])]
        finals_by_level = [np.zeros((2, 0), np.int32)]
        self._levels = [1]
        starts = np.arange(len(word_ids))
        state_by_start = np.zeros(len(word_ids) + 1, np.int32)
        for depth in range(1, widths.max(initial=1) + 1):
            starts = starts[starts + depth <= passage_ends[passage_ids[starts]]]
            edge_keys = self._edge(state_by_start[starts], word_ids[starts + depth - 1])
            new_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            failure_links.append(state_by_start[starts[first_indices] + 1])
            state_by_start[starts] = self._levels[-1] + inverse
            self._levels.append(self._levels[-1] + len(new_edges))
            complete_starts = starts[widths[passage_ids[starts]] == depth]
            finals = np.stack(
                [state_by_start[complete_starts], passage_ids[complete_starts]]
            )
            finals_by_level.append(finals[:, finals[0].argsort()])

        self._edges = np.concatenate(edges)
        self._fallbacks = np.concatenate(failure_links)
        self._final_states, self._final_passages = np.concatenate(
            finals_by_level, axis=1
        )
        self._outputs = self._link_outputs()

    def scan(self, texts: pa.ListArray) -> Iterator[tuple[int, Matches]]:
        """Yield ``(index, matches)`` for each tokenised text with at least one match."""
        text_ends = np.cumsum(word_counts(texts))
        word_ids = pc.index_in(texts.flatten(), self._vocabulary).fill_null(
            self._unknown
        )
        # An unknown word after each text resets to the root state, so no match spans two texts.
        outputs = self._outputs_along(
            np.insert(word_ids.to_numpy(), text_ends, self._unknown)
        )
        offsets = np.append(0, text_ends + np.arange(1, len(texts) + 1))
        for index in np.unique(
            offsets.searchsorted(np.flatnonzero(outputs), "right") - 1
        ):
            yield int(index), self._matches(
                outputs[offsets[index] : offsets[index + 1]]
            )

    def passages_of(self, matches: Matches) -> np.ndarray:
        """Return the indices of the passages that contain any of the matched windows."""
        states = np.unique(matches.states)
        bounds = (
            self._final_states.searchsorted(states, side) for side in ("left", "right")
        )
        return np.unique(
            np.concatenate([self._final_passages[span] for span in map(slice, *bounds)])
        )

    def _edge(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) << 32 | word_ids

    def _link_outputs(self) -> np.ndarray:
        outputs = np.zeros(len(self._edges), np.int32)
        outputs[self._final_states] = self._final_states
        for start, end in pairwise(self._levels):
            inherited = outputs[self._fallbacks[start:end]]
            outputs[start:end] = np.maximum(outputs[start:end], inherited)
        return outputs

    def _outputs_along(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the output at each position. Lanes overlap by one window to initialise their state."""
        overlap = len(self._levels) - 1
        padding = _LANE_WORDS - len(word_ids) % _LANE_WORDS
        padded = np.pad(word_ids, (overlap, padding), constant_values=self._unknown)
        steps = sliding_window_view(padded, overlap + _LANE_WORDS)[
            ::_LANE_WORDS
        ].T.copy()
        states = np.full(steps.shape[1], _ROOT_STATE)
        outputs = np.empty(steps.shape, np.int32)
        for step, next_word_ids in enumerate(steps):
            states = self._advance(states, next_word_ids)
            outputs[step] = self._outputs[states]
        return outputs[overlap:].T.ravel()

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        next_states = np.full(len(states), _ROOT_STATE)
        lanes = np.flatnonzero(word_ids != self._unknown)
        states = states[lanes]
        while len(lanes):
            edge_keys = self._edge(states, word_ids[lanes])
            targets = self._edges.searchsorted(edge_keys, "right") - 1
            has_edge = self._edges[targets] == edge_keys
            next_states[lanes[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT_STATE)
            lanes = lanes[needs_fallback]
            states = self._fallbacks[states[needs_fallback]]
        return next_states

    def _matches(self, outputs: np.ndarray) -> Matches:
        """Collect matches along output links, as a short passage can end where a longer window does."""
        last_positions = np.flatnonzero(outputs)
        states, matches = outputs[last_positions], []
        while len(last_positions):
            depths = np.searchsorted(self._levels, states, "right")
            matches.append((last_positions + 1 - depths, last_positions + 1, states))
            suffixes = self._outputs[self._fallbacks[states]]
            last_positions = last_positions[suffixes != _ROOT_STATE]
            states = suffixes[suffixes != _ROOT_STATE]
        return Matches(*map(np.concatenate, zip(*matches)))


def word_counts(texts: pa.ListArray) -> np.ndarray:
    """Return the number of words in each tokenised text, or 0 for nulls."""
    return texts.value_lengths().fill_null(0).to_numpy().astype(np.int64)
