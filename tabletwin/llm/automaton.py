"""A generalized suffix automaton over sequences of word IDs (Blumer et al., 1985).

The automaton accepts every n-gram of its input sequences and has at most two states per word. Streaming a text
through it gives the longest matching n-gram ending at each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT = 0
WORD_BITS = 32
LANE_WORDS = 64


class SuffixAutomaton(NamedTuple):
    """An array-backed suffix automaton.

    Each state represents the n-grams with the same set of end positions, all suffixes of its longest n-gram.

    Attributes:
        edges: Source state and word ID of each transition, packed into one integer.
        targets: Target state of each transition, followed by the root as a sentinel for missing transitions.
        links: Suffix link of each state, pointing to its longest suffix that belongs to another state.
        longest: Length in words of each state's longest n-gram.
    """

    edges: pd.Index
    targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word ID) pair, or the root if there is no transition."""
        return self.targets[
            self.edges.get_indexer(states.astype(np.int64) << WORD_BITS | word_ids)
        ]

    def shortened(self, states: np.ndarray, length: int) -> np.ndarray:
        """Return the state for the ``length``-word suffix of each state's longest n-gram."""
        ancestors = np.where(
            self.longest[self.links] >= length, self.links, np.arange(len(self.links))
        )
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors[states]

    def stream(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position of ``word_ids``.

        Out-of-vocabulary words have negative IDs, and texts start at ``text_offsets``. No match can contain a bigram
        that the automaton rejects, so the input splits into independent lanes that are processed in lockstep. Long
        lanes also get a starting point every ``LANE_WORDS`` words; a scan that reaches one from the left continues
        as long as it finds longer matches than those already recorded.
        """
        in_vocab = word_ids >= 0
        states = np.zeros(len(word_ids), np.int32)
        lengths = in_vocab.astype(np.int32)
        states[in_vocab] = self.step(states[in_vocab], word_ids[in_vocab])
        extends_match = np.zeros(len(word_ids) + 1, bool)
        bigram_ends = np.flatnonzero(in_vocab[:-1] & in_vocab[1:]) + 1
        extends_match[bigram_ends] = (
            self.step(states[bigram_ends - 1], word_ids[bigram_ends]) != ROOT
        )
        extends_match[text_offsets] = False
        positions = np.flatnonzero(extends_match)
        positions = positions[
            ~extends_match[positions - 1] | (positions % LANE_WORDS == 0)
        ]
        while len(positions):
            lane_states = states[positions - 1]
            lane_lengths = lengths[positions - 1]
            next_states = self.step(lane_states, word_ids[positions])
            while len(unmatched := np.flatnonzero(next_states == ROOT)):
                lane_states[unmatched] = self.links[lane_states[unmatched]]
                lane_lengths[unmatched] = self.longest[lane_states[unmatched]]
                next_states[unmatched] = self.step(
                    lane_states[unmatched], word_ids[positions[unmatched]]
                )
            is_longer = lane_lengths >= lengths[positions]
            positions = positions[is_longer]
            states[positions], lengths[positions] = (
                next_states[is_longer],
                lane_lengths[is_longer] + 1,
            )
            positions = positions[extends_match[positions + 1]] + 1
        return states, lengths


def build_automaton(
    sequences: Iterable[Sequence[int]],
) -> tuple[SuffixAutomaton, np.ndarray]:
    """Build the automaton for ``sequences`` and return it with the state of the prefix ending at each word."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    prefix_states = []

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word_id: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word_id``, cloning the target if needed."""
        target = transitions[state][word_id]
        if max_lengths[target] == max_lengths[state] + 1:
            return target
        suffix_links[target] = clone = add_state(
            max_lengths[state] + 1, suffix_links[target], dict(transitions[target])
        )
        while state >= 0 and transitions[state].get(word_id) == target:
            transitions[state][word_id], state = clone, suffix_links[state]
        return clone

    def extend(state: int, word_id: int) -> int:
        if word_id in transitions[state]:
            return get_or_clone_target(state, word_id)
        new_state = add_state(max_lengths[state] + 1, ROOT, {})
        while state >= 0 and word_id not in transitions[state]:
            transitions[state][word_id], state = new_state, suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = get_or_clone_target(state, word_id)
        return new_state

    for sequence in sequences:
        last_state = ROOT
        for word_id in sequence:
            prefix_states.append(last_state := extend(last_state, word_id))
    keys = np.fromiter(
        (
            state << WORD_BITS | word_id
            for state, outgoing in enumerate(transitions)
            for word_id in outgoing
        ),
        np.int64,
    )
    targets = np.array(
        [*(target for outgoing in transitions for target in outgoing.values()), ROOT],
        np.int32,
    )
    automaton = SuffixAutomaton(
        pd.Index(keys),
        targets,
        np.int32([ROOT, *suffix_links[1:]]),
        np.int32(max_lengths),
    )
    return automaton, np.array(prefix_states, np.int32)
