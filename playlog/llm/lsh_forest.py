"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is represented by sorting documents by their MinHash labels, so a bucket of documents
with a common prefix is a contiguous range of rows. Buckets are split on longer prefixes until they
hold at most `leaf_size` documents: small buckets use only the head, crowded ones also the tail.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
    xxhash64,
)

from playlog.llm.minhash import HEAD_DEPTH, TAIL_DEPTH
from playlog.operators.joins import Dimension, join_dimensions
from playlog.sources.scratch import materialize

_BYTE_STEPS = 256 ** np.arange(TAIL_DEPTH)


def build_forest(signatures: DataFrame, leaf_size: int) -> DataFrame:
    """Return the labels (`doc_id`, `head`, `tail`) in all trees that share a head with another.

    `count` is the number of documents with that head; `is_crowded` flags counts above `leaf_size`.
    """
    labels = signatures.select("doc_id", inline(arrays_zip("head", "tail")))
    shared_heads = materialize(labels.groupBy("head").count().where(col("count") > 1))
    is_crowded = (col("count") > leaf_size).alias("is_crowded")
    labels_with_counts = join_dimensions(labels, Dimension(shared_heads, ["head"]))
    return materialize(
        labels_with_counts.select("doc_id", "head", "tail", "count", is_crowded)
    )


def prefix_neighbours(forest: DataFrame, leaf_size: int) -> DataFrame:
    """Return pairs `a` < `b` that share a leaf, or are adjacent under the same head, in any tree.

    `agreement` is the sum of their common prefix lengths. Each document gets fewer than
    2 * `leaf_size` candidates per tree. A crowded bucket may be sorted across multiple
    partitions; any other stays in a single partition, so none of its pairs are missed.
    """
    tiebreaker = xxhash64("head", "doc_id")
    skew_keys = [when(col("is_crowded"), key) for key in (col("tail"), tiebreaker)]
    return (
        forest.repartitionByRange("head", *skew_keys)
        .sortWithinPartitions("head", "tail", tiebreaker)
        .select("head", "tail", "doc_id")
        .mapInArrow(
            partial(_scan_neighbour_pairs, leaf_size=leaf_size),
            "a long, b long, depth long",
        )
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("agreement"))
    )


def centre_pairs(forest: DataFrame) -> DataFrame:
    """Pair each document with the most central document in its crowded buckets, as `a` < `b`.

    Centrality is the total size of a document's crowded buckets across all trees. Variants of a
    text are often too dissimilar to match their neighbours, but still match the original.
    """
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    crowded = forest.where("is_crowded")
    scored = crowded.select("head", struct(centrality, "doc_id").alias("centre"))
    best_centre = F.max("centre").alias("centre")
    bucket_centres = Dimension(
        materialize(scored.groupBy("head").agg(best_centre)), ["head"]
    )
    doc_centres = (
        join_dimensions(crowded, bucket_centres).groupBy("doc_id").agg(best_centre)
    )
    id_cols = ("doc_id", "centre.doc_id")
    return doc_centres.select(
        least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
    ).where("a < b")


def _scan_neighbour_pairs(
    batches: Iterator[pa.RecordBatch], leaf_size: int
) -> Iterator[pa.RecordBatch]:
    overlap = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([overlap, [column.to_numpy() for column in batch.columns]])
        heads, tails, doc_ids = rows
        leaf_depths = _leaf_depths(heads, tails, leaf_size)
        for lag in range(1, leaf_size):
            prefix_lengths = _common_prefix_lengths(heads, tails, lag)
            right_indices = lag + np.flatnonzero(
                prefix_lengths >= (HEAD_DEPTH if lag == 1 else leaf_depths[lag:])
            )
            right_indices = right_indices[right_indices >= overlap.shape[1]]
            a, b = np.sort(
                [doc_ids[right_indices - lag], doc_ids[right_indices]], axis=0
            )
            yield pa.record_batch(
                {"a": a, "b": b, "depth": prefix_lengths[right_indices - lag]}
            )
        overlap = rows[:, -leaf_size:]


def _leaf_depths(heads: np.ndarray, tails: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return each row's leaf depth: 1 + the longest prefix shared with `leaf_size` other rows."""
    depths = np.full(len(heads), HEAD_DEPTH)
    prefix_lengths = _common_prefix_lengths(heads, tails, leaf_size)
    for offset in range(leaf_size + 1):
        depths_view = depths[offset : offset + len(prefix_lengths)]
        np.maximum(depths_view, prefix_lengths + 1, out=depths_view)
    return depths


def _common_prefix_lengths(
    heads: np.ndarray, tails: np.ndarray, lag: int
) -> np.ndarray:
    """Count the leading MinHash values shared by labels `lag` rows apart; 0 if heads differ."""
    suffix_lengths = np.searchsorted(
        _BYTE_STEPS, tails[lag:] ^ tails[:-lag], side="right"
    )
    return np.where(
        heads[lag:] == heads[:-lag], HEAD_DEPTH + TAIL_DEPTH - suffix_lengths, 0
    )
