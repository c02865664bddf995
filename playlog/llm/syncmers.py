"""Document fingerprints from closed syncmers (Edgar, 2021), using only DataFrame functions.

A k-mer is an anchor if its first or last s-mer has the smallest hash of all its s-mers. This
depends only on the k-mer, so a passage has the same anchors wherever it occurs, and any
2k - s - 1 consecutive tokens contain at least one anchor.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    conv,
    count,
    explode,
    get,
    ifnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from playlog.llm.columns import evaluate_once
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.sizing import broadcast_if_small
from playlog.sources.scratch import materialize

# Up to 16 non-whitespace characters, or a single character of a script written without spaces.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{10FFFF}]{1,16}|\S"
CHARACTER_PATTERN = r"(?s)."

_HASH_BITS = 32
_HASH_MASK = 2**_HASH_BITS - 1


class SyncmerScheme(NamedTuple):
    """The k-mer and s-mer lengths in tokens, where a token is a match of the `unit` regex."""

    k: int = 6
    s: int = 2
    unit: str = WORD_PATTERN


def extract_anchors(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Return a text's closed syncmers in order, each packed as `token_position << 32 | hash`.

    A text that is null or too short to contain one gets a single anchor for all its tokens.
    """
    k, s, token_pattern = scheme
    if not 0 < s < k:
        raise ValueError("need 0 < s < k")

    def hash_at(values: Column, pos: Column, offsets: list[int]) -> Column:
        return xxhash64(
            *(get(values, pos + offset if offset else pos) for offset in offsets)
        )

    def select_syncmers(smers: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            first, *inner, last = (smers[pos + offset] for offset in range(k - s + 1))
            return least(first, last) <= least(first, last, *inner)

        def pack_anchor(pos: Column) -> Column:
            kmer_hash = hash_at(smers, pos, [*range(0, k - s, s), k - s]).bitwiseAND(
                _HASH_MASK
            )
            return shiftleft(pos.cast("long"), _HASH_BITS).bitwiseOR(kmer_hash)

        return transform(
            F.filter(sequence(lit(0), size(smers) - k), is_closed), pack_anchor
        )

    def build_anchors(tokens: Column) -> Column:
        smers = transform(tokens, lambda _, pos: hash_at(tokens, pos, list(range(s))))
        fallback = array(xxhash64(tokens).bitwiseAND(_HASH_MASK))
        syncmers = when(size(tokens) >= k, evaluate_once(smers, select_syncmers))
        return evaluate_once(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    return evaluate_once(
        regexp_extract_all(ifnull(text, lit("")), lit(token_pattern), 0), build_anchors
    )


def fingerprint(anchors: Column) -> Column:
    """Serialize anchors as a string of comma-separated hexadecimal numbers."""
    return array_join(transform(anchors, lambda anchor: F.hex(anchor)), ",")


def decode_fingerprint(encoded: Column) -> Column:
    """Parse a `fingerprint` string back into an array of anchors."""
    return transform(
        split(encoded, ","), lambda anchor: conv(anchor, 16, 10).cast("long")
    )


def anchor_set(anchors: Column) -> Column:
    """Return the distinct anchor hashes, without their positions."""
    return array_distinct(
        transform(anchors, lambda anchor: anchor.bitwiseAND(_HASH_MASK))
    )


def jaccard_similarity(set_a: Column, set_b: Column) -> Column:
    """Return the Jaccard similarity of two `anchor_set`s, an estimate of their k-mer similarity.

    Given `extract_anchors` arrays instead, anchors match only if their positions match too.
    """
    total_size = size(set_a) + size(set_b)
    return evaluate_once(
        size(array_intersect(set_a, set_b)),
        lambda overlap: overlap / (total_size - overlap),
    )


def with_fingerprint(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Add or replace the `fingerprint` column, without a shuffle.

    Identical texts have identical fingerprints, and null is treated as an empty text.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(extract_anchors(col("text"), scheme))
    )


def find_shared_passages(
    fingerprints: DataFrame, pairs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Find the passages shared by the document `pairs` (`a`, `b`), using only their fingerprints.

    `fingerprints` has `doc_id` and `fingerprint`. A passage is a run of consecutive anchors in `a`
    that match `b` at a constant offset. It has `start_a`, `start_b` and `length` in tokens, and
    an `anchors` count. An anchor that repeats in `b` is matched to its first occurrence.
    Pairs are deduplicated, and pairs with no shared anchors produce no rows.
    """
    pairs = materialize(pairs.select("a", "b").distinct())
    doc_ids = materialize(
        pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    )
    lookup = fingerprints.select("doc_id", "fingerprint").join(
        broadcast_if_small(doc_ids), "doc_id"
    )
    lookup = materialize(
        lookup.groupBy("doc_id").agg(F.max("fingerprint").alias("fingerprint"))
    )
    joined = join_dimensions(
        pairs, *(Dimension(lookup.toDF(side, f"of_{side}"), [side]) for side in "ab")
    )

    def explode_anchors(side: str) -> DataFrame:
        exploded = joined.select(
            "a", "b", posexplode(decode_fingerprint(col(f"of_{side}")))
        )
        start = shiftright("col", _HASH_BITS).alias(f"start_{side}")
        anchor_hash = col("col").bitwiseAND(_HASH_MASK).alias("hash")
        return exploded.select("a", "b", "pos", anchor_hash, start)

    anchors_b = (
        explode_anchors("b")
        .groupBy("a", "b", "hash")
        .agg(F.min("start_b").alias("start_b"))
    )
    offset = col("start_b") - col("start_a")
    rank = row_number().over(Window.partitionBy("a", "b", offset).orderBy("pos"))
    return (
        explode_anchors("a")
        .join(anchors_b, ["a", "b", "hash"])
        .withColumns({"offset": offset, "chain": col("pos") - rank})
        .groupBy("a", "b", "offset", "chain")
        .agg(
            F.min("start_a").alias("start_a"),
            F.min("start_b").alias("start_b"),
            (F.max("start_a") - F.min("start_a") + scheme.k).alias("length"),
            count("*").alias("anchors"),
        )
        .drop("offset", "chain")
    )
