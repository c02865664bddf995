"""Per-shard tasks for a Katz backoff model: merge counts, aggregate contexts and score tokens."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from playlog.llm.blocks import (
    COLUMNS_PER_BATCH,
    iter_matrices,
    matrices_in,
    serialize_block,
    deserialize_block,
)
from playlog.llm.ngrams import factorize_keys, hash_ngrams, sum_ngram_counts

# Scores are summed as fixed-point integers in this unit, so summation order cannot affect results.
SCORE_UNIT = 2.0**-32

# Metrics that each shard sums per document ID.
SUM_COLUMNS = ("n_tokens", "n_unknown", "base_score", "score")


class Unigrams(NamedTuple):
    """Frequent words, their counts and corpus totals, broadcast to every shard."""

    frequent: pd.Index
    counts: np.ndarray
    tokens: int
    distinct: int


class ModelWeights(NamedTuple):
    """Fitted model parameters, broadcast to every shard.

    `discounts[n - 1][c]` is the discount factor for an n-gram seen c times; the last entry is 1
    and applies to all higher counts. `scales` and `backoffs` align with the frequent `contexts`.
    """

    discounts: np.ndarray
    unigram_scale: float
    unknown_word: float
    contexts: pd.Index
    scales: np.ndarray
    backoffs: np.ndarray


class Shard:
    """Count lookup for one shard's n-grams and all their lower-order suffixes."""

    def __init__(self, count_table: np.ndarray, unigrams: Unigrams):
        self.grams = count_table[:-1]
        self.unigrams = unigrams
        self._levels = {}
        for order in range(1, len(count_table)):
            keys = hash_ngrams(self.grams[:order])
            group_ids, unique_indices = factorize_keys(keys)
            counts = np.append(np.bincount(group_ids, count_table[-1]), 0).astype(
                np.int64
            )
            self._levels[order] = pd.Index(keys[unique_indices]), counts, unique_indices

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of the given order (2 or higher) and their counts."""
        _, counts, unique_indices = self._levels[order]
        return self.grams[:order, unique_indices], counts[:-1]

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Look up the corpus counts of n-grams that belong to this shard."""
        keys, counts, _ = self._levels[len(grams)]
        ngram_counts = counts[keys.get_indexer(hash_ngrams(grams))]
        if len(grams) == 1:
            is_frequent = grams[0] >= 0
            ngram_counts[is_frequent] = self.unigrams.counts[grams[0, is_frequent]]
        return ngram_counts


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Scale counts by the discount factors for their n-gram order."""
    return counts * discounts.take(counts, mode="clip")


def merge_counts(
    batches: Iterator[pa.RecordBatch], order: int, highest_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield one merged block per shard, with its token total and counts of counts (orders 2+)."""
    for part, rows in groupby(_iter_rows(batches), itemgetter(0)):
        table = np.empty((order + 1, 0), np.int64)
        pending = []
        for matrix in iter_matrices(block for _, block in rows):
            pending.append(matrix)
            if len(pending) * COLUMNS_PER_BATCH > table.shape[1]:
                table, pending = _merged(table, *pending), []
        table = _merged(table, *pending) if pending else table

        counts_of_counts = []
        for ngram_order in range(2, order + 1):
            counts = np.minimum(
                sum_ngram_counts(table[:ngram_order], table[-1])[-1], highest_count + 1
            )
            counts_of_counts += np.bincount(counts, minlength=highest_count + 2)[
                :-1
            ].tolist()
        record = {
            "part": part,
            "block": serialize_block(table),
            "tokens": table[-1].sum(),
            "spectra": counts_of_counts,
        }
        yield pa.RecordBatch.from_pylist([record])


def context_masses(
    batches: Iterator[pa.RecordBatch], unigrams: Broadcast, discounts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate the counts of the words that follow each context within a shard.

    `total` is their raw count, `freed` is the count mass removed by discounting, and `in_parent`
    is the discounted count of the same words after the lower-order context `parent`.
    """
    for _, block in _iter_rows(batches):
        shard = Shard(deserialize_block(block), Unigrams(*unigrams.value))
        for order in range(2, len(discounts) + 1):
            grams, counts = shard.distinct(order)
            freed_mass = counts - apply_discounts(counts, discounts[order - 1])
            parent_mass = apply_discounts(shard.count(grams[:-1]), discounts[order - 2])
            group_ids, unique_indices = factorize_keys(hash_ngrams(grams[1:]))
            yield pa.record_batch(
                {
                    "context": hash_ngrams(grams[1:, unique_indices]),
                    "parent": hash_ngrams(grams[1:-1, unique_indices]),
                    "total": np.bincount(group_ids, counts).astype(np.int64),
                    "freed": np.bincount(group_ids, freed_mass),
                    "in_parent": np.bincount(group_ids, parent_mass),
                }
            )


def score_tokens(
    batches: Iterator[pa.RecordBatch],
    unigrams: Broadcast,
    weights: Broadcast,
    added_count: float,
) -> Iterator[pa.RecordBatch]:
    """Score each part's token blocks, which must follow its shard's count block, if there is one.

    Yields blocks tagged by `kind`: "sums" blocks hold `SUM_COLUMNS` per document, and "rare"
    blocks list the contexts whose weights still need to be added.
    """
    unigrams = Unigrams(*unigrams.value)
    weights = ModelWeights(*weights.value)
    for _, rows in groupby(_iter_rows(batches), itemgetter(0)):
        count_table = np.empty((len(weights.discounts) + 1, 0), np.int64)
        for is_text, block_rows in groupby(rows, itemgetter(2)):
            matrices = iter_matrices(block for _, block, _ in block_rows)
            if is_text.as_py():
                yield from _score_part(
                    Shard(count_table, unigrams), weights, matrices, added_count
                )
            else:
                count_table = next(matrices)


def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks of `SUM_COLUMNS` into rows, partially aggregated by document."""
    for matrix in matrices_in(batches):
        yield pa.record_batch(list(_sum_by_doc(*matrix)), ["doc_id", *SUM_COLUMNS])


def list_rare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks of rare contexts into rows."""
    for matrix in matrices_in(batches):
        yield pa.record_batch(list(matrix), ["doc_id", "context", "backs_off"])


def _score_part(
    shard: Shard,
    weights: ModelWeights,
    token_matrices: Iterable[np.ndarray],
    added_count: float,
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(kind: str, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"kind": [kind], "block": [serialize_block(matrix)]})

    partial_sums, smoothed_total = [], shard.unigrams.tokens + added_count * (
        shard.unigrams.distinct + 1
    )
    for matrix in token_matrices:
        grams = matrix[:-1]
        doc_ids = matrix[-1]
        rare_contexts = []
        score = _log_probability(shard, weights, grams, doc_ids, rare_contexts)
        yield to_record_batch("rare", np.hstack(rare_contexts))

        word_counts = shard.count(grams[:1])
        base_score = np.log10((word_counts + added_count) / smoothed_total)
        partial_sums.append(
            _sum_by_doc(
                doc_ids,
                np.ones_like(doc_ids),
                word_counts == 0,
                _to_score_units(base_score),
                score,
            )
        )
        if sum(sums.shape[1] for sums in partial_sums) > 2 * COLUMNS_PER_BATCH:
            yield to_record_batch("sums", _sum_by_doc(*np.hstack(partial_sums)))
            partial_sums = []
    if partial_sums:
        yield to_record_batch("sums", _sum_by_doc(*np.hstack(partial_sums)))


def _log_probability(
    shard: Shard,
    weights: ModelWeights,
    grams: np.ndarray,
    doc_ids: np.ndarray,
    rare_contexts: list[np.ndarray],
) -> np.ndarray:
    """Recursively compute Katz backoff log probabilities, in score units.

    Contexts without broadcast weights are appended to `rare_contexts` to be weighted later.
    """
    counts = shard.count(grams)
    is_unseen = counts == 0
    log_counts = np.log10(
        apply_discounts(counts, weights.discounts[len(grams) - 1]) + is_unseen
    )
    if len(grams) == 1:
        return _to_score_units(
            np.where(
                is_unseen, weights.unknown_word, log_counts + weights.unigram_scale
            )
        )

    contexts = hash_ngrams(grams[1:])
    indices = weights.contexts.get_indexer(contexts)
    rare_contexts.append(
        np.stack([column[indices < 0] for column in (doc_ids, contexts, is_unseen)])
    )
    score = _to_score_units(log_counts) + np.where(
        is_unseen, weights.backoffs[indices], weights.scales[indices]
    )
    score[is_unseen] += _log_probability(
        shard, weights, grams[:-1, is_unseen], doc_ids[is_unseen], rare_contexts
    )
    return score


def _to_score_units(values: np.ndarray) -> np.ndarray:
    return np.rint(values / SCORE_UNIT).astype(np.int64)


def _sum_by_doc(doc_ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    group_ids, unique_indices = factorize_keys(doc_ids)
    totals = np.zeros((1 + len(columns), len(unique_indices)), np.int64)
    totals[0] = doc_ids[unique_indices]
    for total, column in zip(totals[1:], columns):
        np.add.at(total, group_ids, column.astype(np.int64, copy=False))
    return totals


def _merged(*tables: np.ndarray) -> np.ndarray:
    combined = np.hstack(tables)
    return sum_ngram_counts(combined[:-1], combined[-1])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))
