"""Vectorized NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Fixed per-row overhead, so that a slice of empty texts is also bounded in size.
_ROW_BYTES = 128


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at the offsets in `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices that exceed `target_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_delimited_bytes(
    texts: pa.Array, prefix: str, suffix: str
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in `prefix` and `suffix`, and return the joined UTF-8 bytes and offsets.

    Nulls are treated as empty strings.
    """
    prefix, suffix, separator = (
        pa.scalar(text, pa.large_string()) for text in (prefix, suffix, "")
    )
    filled = texts.cast(pa.large_string()).fill_null("")
    delimited = pc.binary_join_element_wise(prefix, filled, suffix, separator)
    offsets = sizes_to_offsets(pc.binary_length(delimited).to_numpy())
    return (
        delimited.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets
