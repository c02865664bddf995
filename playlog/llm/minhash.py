"""MinHash signatures and Jaccard similarity checks for the shingle sets of texts."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, least, shiftright

from playlog.llm.arrays import (
    to_list_array,
    to_struct_array,
    splitmix64,
    slice_by_bytes,
)
from playlog.llm.words import CACHE_BYTES, Hashes, shingle_sets

# A tree label is a sequence of MinHash values. Its `head` hashes the first HEAD_DEPTH values, the
# minimum prefix that candidates must share, and its `tail` stores one byte per remaining value.
HEAD_DEPTH = 5
TAIL_DEPTH = 7

_PARITY_WORDS = 8
_SIGNATURE_SCHEMA = "n_shingles long, digest binary, parity array<long>, head array<long>, tail array<long>"


def required_num_trees(threshold: Fraction, miss_rate: float) -> int:
    """Return the tree count that caps the false negative rate at `threshold` to `miss_rate`."""
    tree_miss_rate = 1 - float(threshold) ** HEAD_DEPTH
    return (
        math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
        if tree_miss_rate
        else 1
    )


def minhash_signature(text: Column, width: int, trees: int) -> Column:
    """Compute the shingle count, 128-bit `digest`, `parity` bits and per-tree `head` and `tail`."""

    @arrow_udf(_SIGNATURE_SCHEMA)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, CACHE_BYTES)
        return pa.concat_arrays(
            [
                _compute_signatures(shingle_sets(texts[chunk], width), trees)
                for chunk in chunks
            ]
        )

    return compute_signatures(text)


def full_shingle_set(text: Column, width: int) -> Column:
    """Return a text's distinct `shingles` as 64-bit hashes, along with their `digest`."""

    @arrow_udf("digest binary, shingles array<long>")
    def list_shingles(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, CACHE_BYTES)
        return pa.concat_arrays(
            [_to_shingle_structs(shingle_sets(texts[chunk], width)) for chunk in chunks]
        )

    return list_shingles(text)


def meets_jaccard_threshold(
    threshold: Fraction, intersection_size: Column, size_a: Column, size_b: Column
) -> Column:
    """Check whether Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    union_size = size_a.cast("long") + size_b - intersection_size
    return (
        intersection_size.cast("long") * threshold.denominator
        >= union_size * threshold.numerator
    )


def intersection_upper_bound(
    size_a: Column, parity_a: Column, size_b: Column, parity_b: Column
) -> Column:
    """Return a guaranteed upper bound on the intersection size of two sets.

    Each differing parity bit implies at least one element that is in only one of the sets.
    """
    xor_words = (parity_a[i].bitwiseXOR(parity_b[i]) for i in range(_PARITY_WORDS))
    hamming_distance = sum(map(bit_count, xor_words))
    return least(size_a, size_b, shiftright(size_a + size_b - hamming_distance, 1))


def _compute_signatures(sets: Hashes, trees: int) -> pa.StructArray:
    sizes = np.diff(sets.bounds)
    min_hashes = _min_hashes(sets, (HEAD_DEPTH + TAIL_DEPTH) * trees).reshape(
        -1, trees, len(sizes)
    )
    head = splitmix64(np.arange(trees))[:, None]
    for level in min_hashes[:HEAD_DEPTH]:
        head = splitmix64(head + level)
    tail = np.zeros_like(head)
    for level in min_hashes[HEAD_DEPTH:]:
        tail = tail << np.uint64(8) | splitmix64(level) >> np.uint64(56)
    return to_struct_array(
        n_shingles=sizes,
        digest=_digests(sets),
        parity=_matrix_to_list_array(_parity_bits(sets)),
        head=_matrix_to_list_array(head.T),
        tail=_matrix_to_list_array(tail.T),
    )


def _min_hashes(sets: Hashes, num_hashes: int) -> np.ndarray:
    """Compute `num_hashes` MinHash values per set, using fixed odd multipliers as permutations."""
    non_empty = np.flatnonzero(np.diff(sets.bounds))
    starts = sets.bounds[non_empty]
    hashes = sets.values.astype(np.uint32) | np.uint32(1)
    multipliers = splitmix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.zeros((num_hashes, len(sets.bounds) - 1), np.uint64)
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(min_hashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return min_hashes


def _parity_bits(sets: Hashes) -> np.ndarray:
    """Bin each set's elements by hash and return one bit per bin, set if its count is odd."""
    num_bins = 64 * _PARITY_WORDS
    sizes = np.diff(sets.bounds)
    bin_ids = (sets.values >> np.uint64(32)).view(np.int64) & (num_bins - 1)
    bin_ids += np.repeat(num_bins * np.arange(len(sizes)), sizes)
    is_odd = np.bincount(bin_ids, minlength=num_bins * len(sizes)).astype(np.uint8) & 1
    return np.packbits(is_odd).view(np.uint64).reshape(len(sizes), _PARITY_WORDS)


def _digests(sets: Hashes) -> pa.Array:
    hashes_by_set = (
        sets.values[start:end] for start, end in pairwise(sets.bounds.tolist())
    )
    return pa.array(map(xxhash.xxh3_128_digest, hashes_by_set), pa.binary())


def _to_shingle_structs(sets: Hashes) -> pa.StructArray:
    shingles = to_list_array(sets.values.view(np.int64), sets.bounds)
    return to_struct_array(digest=_digests(sets), shingles=shingles)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(0, matrix.size + 1, matrix.shape[1])
    )
