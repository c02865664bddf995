"""A suffix array over word ids, with vectorized binary search for many patterns at once.

Word ids start at 1. Id 0 is a separator that no match can cross, and it terminates every sequence.
"""

from collections.abc import Iterator

import numpy as np

from playlog.llm.arrays import run_start_mask


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the positions of all words, sorted by their suffix up to the next separator.

    Uses prefix doubling: suffixes are first sorted by as many words as fit in one integer, and
    each later pass sorts only those that are still tied, by the rank of their second half.
    """
    bits_per_word = max(1, int(text.max()).bit_length())
    prefix_length = 63 // bits_per_word
    padded = np.append(text, np.zeros(prefix_length, text.dtype))
    prefix = np.zeros(len(text), np.int64)
    in_sequence = np.ones(len(text), bool)
    for offset in range(prefix_length):
        word_ids = padded[offset : offset + len(text)]
        in_sequence &= word_ids != 0
        prefix <<= bits_per_word
        prefix |= word_ids * in_sequence

    suffixes = np.flatnonzero(text)
    tied = np.arange(len(suffixes))
    keys = prefix[suffixes]
    rank = np.zeros(len(text), np.int64)
    separators = np.flatnonzero(text == 0)
    next_separator = np.repeat(separators, np.diff(separators, prepend=-1))
    while len(tied):
        order = np.argsort(keys)
        positions = suffixes[tied] = suffixes[tied][order]
        is_run_start = run_start_mask(keys[order])
        rank[positions] = 1 + np.maximum.accumulate(tied * is_run_start)
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        is_unresolved = ~is_unique & (
            next_separator[positions] - positions >= prefix_length
        )
        tied = tied[is_unresolved]
        positions = positions[is_unresolved]
        keys = rank[positions] * len(text) + rank[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def search_suffixes(
    text: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Search `text` for every suffix of `patterns`, extending the matches by one word per step.

    Yields the match length, the start positions in `patterns` with a match of that length in
    `text`, and the start and exclusive end of each match's range in `suffixes`.
    """
    starts = np.flatnonzero(patterns)
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffixes))
    length = 0
    while len(starts):
        word_ids = patterns[starts + length]
        low = _bisect(text[length:], suffixes, word_ids, low, high)
        high = _bisect(text[length:], suffixes, word_ids + 1, low, high)
        has_match = (low < high) & (word_ids != 0)
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        length = length + 1
        yield length, starts, low, high


def _bisect(
    text: np.ndarray,
    suffixes: np.ndarray,
    word_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the lower bound of each word id in its `[low, high)` range of `suffixes`."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = text[suffixes[middle]] < word_ids[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
