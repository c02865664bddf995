"""Tokenize batches of texts into 64-bit word and shingle hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playlog.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_delimited_bytes,
    positions_within_runs,
    run_start_mask,
    splitmix64,
    slice_by_bytes,
)

# Lookup tables of the bytes that form words after lowercasing A-Z. All non-ASCII bytes qualify.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# Process text in chunks of this size so the working set fits in the CPU cache.
CACHE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts: text i has `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray


def word_hashes(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Hashes:
    """Hash the words of each text in order, after lowercasing A-Z. Null texts have no words."""
    hashes = [np.empty(0, np.uint64)]
    word_counts = [np.empty(0, np.int64)]
    for chunk in slice_by_bytes(texts, CACHE_BYTES):
        # Space padding separates texts and makes an 8-byte read safe from any offset in a word.
        data, offsets = to_delimited_bytes(texts[chunk], "", " " * 8)
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        hashes.append(_hash_spans(data.lower(), starts, ends - starts))
        word_counts.append(np.diff(np.searchsorted(starts, offsets)))
    return Hashes(np.concatenate(hashes), sizes_to_offsets(np.concatenate(word_counts)))


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words, offsets = word_hashes(texts)
    word_counts = np.diff(offsets)
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))

    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[: len(padded) - shift] += padded[shift:]
    starts = offsets[:-1] + width * np.arange(len(sizes))
    shingles = splitmix64(
        rolling_hashes[np.repeat(starts, sizes) + positions_within_runs(sizes)]
    )

    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return Hashes(
        shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64(block + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_blocks)
    offsets = 8 + 8 * positions_within_runs(extra_blocks)
    block_hashes = hash_block(starts[spans] + offsets, lengths[spans] - offsets)
    hashes[long_spans] += np.add.reduceat(
        block_hashes, sizes_to_offsets(extra_blocks)[:-1]
    )
    return hashes
