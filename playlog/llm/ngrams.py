"""Utilities for n-grams encoded as integer matrices.

Each column is an n-gram: row 0 is the predicted word, row 1 the preceding word, and so on.
Frequent words are encoded by their rank, and all other words by a negative hash.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from playlog.llm.arrays import splitmix64, slice_by_bytes
from playlog.llm.words import word_hashes

# End-of-text token, also used as padding before the first word.
END = -1

EMPTY_CONTEXT = 0

_SLICE_BYTES = 2**22
_NEGATIVE = np.uint64(2**63)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough for their n-grams to fit in memory."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return negative word hashes, with `END` after each text, and each text's token count."""
    hashes, offsets = word_hashes(texts)
    return (
        np.insert((hashes | _NEGATIVE).view(np.int64), offsets[1:], END),
        np.diff(offsets) + 1,
    )


def extract_ngrams(
    texts: pa.Array, frequent_words: pd.Index, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, and each text's token count."""
    tokens, lengths = tokenize(texts)
    ranks = frequent_words.get_indexer(tokens)
    grams = np.empty((order, len(tokens)), np.int64)
    grams[0] = np.where(ranks < 0, tokens, ranks)
    for lag in range(1, order):
        grams[lag] = np.roll(grams[lag - 1], 1)
        grams[lag, np.cumsum(lengths) - lengths] = grams[0, -1]
    return grams, lengths


def hash_ngrams(word_ids: np.ndarray) -> np.ndarray:
    """Hash each column of an n-gram matrix; with no rows, every hash is `EMPTY_CONTEXT`."""
    keys = np.full(word_ids.shape[1], EMPTY_CONTEXT, np.int64)
    for row in word_ids:
        keys = splitmix64(keys + row).view(np.int64)
    return keys


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """Assign each n-gram to the same shard as its backoff n-grams (Brants et al., EMNLP 2007).

    Counts of frequent words are broadcast, so n-grams ending in one are also partitioned by the
    preceding word. All other n-grams are partitioned by their last word alone.
    """
    secondary_key = np.where(grams[0] < 0, 0, grams[1])
    return (hash_ngrams(np.stack([grams[0], secondary_key])) >> 32) % shards


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group ID for each key, and the index of one occurrence of each unique key."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[group_ids] = np.arange(len(keys))
    return group_ids, unique_indices


def sum_ngram_counts(grams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Deduplicate n-gram columns and append their total counts as the last row."""
    group_ids, unique_indices = factorize_keys(hash_ngrams(grams))
    return np.vstack(
        [grams[:, unique_indices], np.bincount(group_ids, counts).astype(np.int64)]
    )
