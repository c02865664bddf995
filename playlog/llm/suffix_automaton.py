"""A suffix automaton stored in flat arrays, with vectorized greedy parsing of a batch of texts."""

from typing import NamedTuple

import numpy as np

from playlog.llm.arrays import sizes_to_offsets


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts the substrings of a reference of `length` bytes.

    `symbols` maps bytes to symbol ids, with 0 for bytes not in the reference. A state is the offset
    of its row in a transition table with one cell per symbol. Each `index` entry covers 32 cells:
    its low half is a bitmap of those with a transition, and its high half is the offset of the
    first one in `targets`. `restarts` holds the state reached from the initial state by each symbol.
    """

    length: int
    symbols: np.ndarray
    index: np.ndarray
    targets: np.ndarray
    restarts: np.ndarray


def build_automaton(reference: bytes) -> SuffixAutomaton:
    """Build the suffix automaton for a non-empty reference."""
    alphabet = sorted(set(reference))
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    transitions = _build_transitions(reference.translate(symbols.tobytes()))
    width = len(alphabet) + 1

    edges = (
        (state * width + symbol, target * width)
        for state, row in enumerate(transitions)
        for symbol, target in sorted(row.items())
    )
    cells, targets = np.fromiter(edges, np.dtype((np.int64, 2))).T
    bitmap = np.zeros(len(transitions) * width // 32 + 1, np.int64)
    np.add.at(bitmap, cells >> 5, 1 << (cells & 31))
    index = bitmap | sizes_to_offsets(np.bitwise_count(bitmap))[:-1] << 32
    restarts = np.array(
        [transitions[0].get(symbol, 0) * width for symbol in range(width)]
    )
    return SuffixAutomaton(
        len(reference), symbols, index, targets.astype(np.uint32), restarts
    )


def count_phrases(automaton: SuffixAutomaton, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column of `byte_matrix`.

    A phrase ends when its match in the reference cannot be extended. A byte that is not in the
    reference counts as its own phrase.
    """
    state, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int64)
    for row in byte_matrix:
        symbol = automaton.symbols.take(row).astype(np.int64)
        cell = state + symbol
        entry = automaton.index.take(cell >> 5)
        bit = 1 << (cell & 31)
        starts_phrase = ((entry & bit) == 0) | (state == 0)
        target_offset = (entry >> 32) + np.bitwise_count(entry & (bit - 1))
        next_state = automaton.targets.take(target_offset, mode="clip")
        state = np.where(starts_phrase, automaton.restarts.take(symbol), next_state)
        phrase_counts += starts_phrase
    return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the transitions online (Blumer et al., 1985). State 0 is the empty string."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
