"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every suffix of every benchmark item, so the corpus is never shuffled. The benchmark is
broadcast in blocks of about `block_bytes`, and the corpus is scanned once per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions
are zero-based word offsets. A null text has no words, and an item without words matches nothing.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from playlog.llm.arrays import (
    to_list_array,
    to_struct_array,
    positions_within_runs,
    run_start_mask,
    slice_by_bytes,
)
from playlog.llm.columns import limit_arrow_batches
from playlog.llm.suffix_array import search_suffixes, sort_suffixes
from playlog.llm.words import ALPHANUMERIC, Hashes, word_hashes
from playlog.operators.joins import union_all

BLOCK_BYTES = 2**24
_SHARD_BYTES = 2**22


class _EncodedTexts(NamedTuple):
    """Texts encoded as word IDs, each followed by a separator. Text i starts at `starts[i]`."""

    words: np.ndarray
    starts: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its offset within that text."""
        text_idx = np.searchsorted(self.starts, positions, side="right") - 1
        return text_idx, positions - self.starts[text_idx]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each `doc_id` with its `n_words` and verbatim `matches`, sorted by start position.

    Each match has a `start`, `length`, `item_id` (cast to string, null if missing) and
    `item_start`. Matches are maximal and span at least `window` words, or an entire shorter item.
    A match is only split into overlapping segments when the item repeats one of its own windows.
    Duplicate rows in either input count once, and other columns are ignored.
    """
    block_matches = union_all(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _match_block(col("text"), block, window).alias("found"),
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    matches = array_sort(flatten(collect_set("found.matches"))).alias("matches")
    by_text = block_matches.groupBy(
        "doc_id", "text_hash", col("found.n_words").alias("n_words")
    )
    return by_text.agg(matches).drop("text_hash")


def count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one of the `matches` from `find_benchmark_matches`."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        newly_covered = end - greatest(acc.end, match.start)
        return struct((acc.hit + newly_covered).alias("hit"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("hit"), zero.alias("end")), merge_match
    ).hit


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows with a match as defined by `find_benchmark_matches`, checking each independently."""
    for block in _broadcast_benchmark_blocks(benchmark, block_bytes):
        docs = docs.where(size(_match_block(col("text"), block, window).matches) == 0)
    return docs


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest corpus match for each `item_id`, with no minimum length.

    Each match has a `length` and `item_start`; `doc_id` and `start` identify one occurrence in
    the corpus. Items that share no words with the corpus are omitted.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "item_id string, length long, item_start long, doc_id long, start long"
    shard_matches = union_all(
        texts.mapInArrow(partial(_longest_per_shard, block=block), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    longest_match = F.max(struct("length", "item_start", "doc_id", "start")).alias(
        "best"
    )
    return (
        shard_matches.groupBy("item_id").agg(longest_match).select("item_id", "best.*")
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Deduplicate items and broadcast them as (item IDs, vocabulary, word IDs, offsets) blocks."""
    limit_arrow_batches(benchmark)
    items = benchmark.select(col("item_id").cast("string"), "text")
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_id in range(num_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        item_ids, texts = items.where(in_block).distinct().toArrow().columns
        words = word_hashes(texts.combine_chunks(), ALPHANUMERIC)
        vocabulary = pd.Index(np.unique(words.values))
        block = (
            item_ids.combine_chunks(),
            vocabulary,
            *_encode_words(words, vocabulary),
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block)


def _encode_words(words: Hashes, vocabulary: pd.Index) -> _EncodedTexts:
    """Map word hashes to IDs. Out-of-vocabulary words cannot match, so they become separators."""
    word_ids = (vocabulary.get_indexer(words.values) + 1).astype(np.int32)
    starts = words.bounds + np.arange(len(words.bounds))
    return _EncodedTexts(np.insert(word_ids, words.bounds[1:], 0), starts)


def _match_block(text: Column, block: Broadcast, window: int) -> Column:
    if window < 1:
        raise ValueError("window must be positive")
    match_schema = (
        "struct<start: long, length: long, item_id: string, item_start: long>"
    )

    @arrow_udf(f"n_words long, matches array<{match_schema}>")
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = slice_by_bytes(texts, _SHARD_BYTES)
        return pa.concat_arrays(
            [_search_shard(texts[rows], block.value, window) for rows in shards]
        )

    return search_shards(text)


def _search_shard(texts: pa.Array, block: tuple, window: int) -> pa.StructArray:
    item_ids, vocabulary, items = *block[:2], _EncodedTexts(*block[2:])
    shard = _encode_words(word_hashes(texts, ALPHANUMERIC), vocabulary)
    shard_pos, item_pos, lengths = _find_occurrences(shard, items, window)

    # Merge windows that are consecutive in both the item and the document into a single match.
    order = np.lexsort((shard_pos, shard_pos - item_pos))
    shard_pos = shard_pos[order]
    item_pos = item_pos[order]
    lengths = lengths[order]
    num_hits = order.size
    run_starts = np.flatnonzero(
        run_start_mask(shard_pos - item_pos, shard_pos - np.arange(num_hits))
    )
    lengths[run_starts] += np.diff(run_starts, append=num_hits) - 1

    run_starts = run_starts[np.argsort(shard_pos[run_starts], kind="stable")]
    (doc_idx, start), (item_idx, item_start) = shard.locate(
        shard_pos[run_starts]
    ), items.locate(item_pos[run_starts])
    matches = to_struct_array(
        start=start,
        length=lengths[run_starts],
        item_id=item_ids.take(item_idx),
        item_start=item_start,
    )
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    return to_struct_array(
        n_words=np.diff(shard.starts) - 1, matches=to_list_array(matches, offsets)
    )


def _find_occurrences(
    shard: _EncodedTexts, items: _EncodedTexts, window: int
) -> np.ndarray:
    """Return matching windows as a 3-row array of shard positions, item positions and lengths."""
    suffix_array = sort_suffixes(shard.words)
    item_sizes = np.diff(items.starts)
    item_by_pos = np.repeat(np.arange(len(item_sizes)), item_sizes)
    window_by_pos = np.minimum(item_sizes - 1, window)[item_by_pos]
    occurrences = [np.empty((3, 0), np.int64)]
    for length, item_pos, lo, hi in search_suffixes(
        shard.words, suffix_array, items.words
    ):
        full_matches = np.flatnonzero(window_by_pos[item_pos] == length)
        # Identical windows within an item share a suffix array range, so deduplicate them.
        dedup_keys = (
            lo[full_matches] * len(item_sizes) + item_by_pos[item_pos[full_matches]]
        )
        full_matches = full_matches[np.unique(dedup_keys, return_index=True)[1]]
        counts = hi[full_matches] - lo[full_matches]
        match_idx = np.repeat(full_matches, counts)
        shard_pos = suffix_array[lo[match_idx] + positions_within_runs(counts)]
        occurrences.append(
            np.stack([shard_pos, item_pos[match_idx], np.full(len(match_idx), length)])
        )
        if length == window:
            break
    return np.hstack(occurrences)


def _longest_per_shard(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    item_ids, vocabulary, items = *block.value[:2], _EncodedTexts(*block.value[2:])
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _SHARD_BYTES)
    ):
        shard = _encode_words(word_hashes(docs["text"], ALPHANUMERIC), vocabulary)
        suffix_array = sort_suffixes(shard.words)
        max_lengths, shard_pos = np.zeros((2, len(items.words)), np.int64)
        for length, item_pos, lo, _ in search_suffixes(
            shard.words, suffix_array, items.words
        ):
            max_lengths[item_pos], shard_pos[item_pos] = length, suffix_array[lo]

        # A match that is a suffix of the previous match cannot be the item's longest.
        item_pos = np.flatnonzero(
            (max_lengths > 0) & (max_lengths >= np.roll(max_lengths, 1))
        )
        (doc_idx, start), (item_idx, item_start) = shard.locate(
            shard_pos[item_pos]
        ), items.locate(item_pos)
        yield pa.record_batch(
            [
                item_ids.take(item_idx),
                max_lengths[item_pos],
                item_start,
                docs["doc_id"].take(doc_idx),
                start,
            ],
            ["item_id", "length", "item_start", "doc_id", "start"],
        )
