"""Exact similarity search for pairs the LSH forest missed when splitting oversized buckets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlog.llm.minhash import intersection_upper_bound, meets_jaccard_threshold
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.sizing import broadcast_if_small
from playlog.sources.scratch import materialize

# Each shingle's self-join is split into tiles of about this many postings per side.
_TILE = 1024


def cross_component_candidates(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return cross-component candidate pairs `a` < `b`, including all that meet `threshold`.

    `shingle_sets` is materialized, with `doc_id`, `component`, `n_shingles`, `parity` and `shingles`.
    Similar sets must share one of their rarest shingles (Xiao, Wang, Lin and Yu, WWW 2008), so
    prefix filtering excludes documents that merely quote the same passage. Pairs within a shingle's
    largest component are never generated, which avoids a join explosion on near-duplicates.
    """
    postings = _prefix_filter_shingles(shingle_sets, threshold)
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("probes"),
        count_if("is_indexed").alias("indexed"),
        F.min("n_shingles").alias("fewest"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("probes").alias("probes"),
        F.sum("indexed").alias("indexed"),
        F.max(struct("probes", "indexed", "component", "fewest")).alias("largest"),
    )
    shingle_stats = shingle_stats.where(col("probes") > col("largest.probes"))
    postings = join_dimensions(
        postings, Dimension(materialize(shingle_stats), ["shingle"])
    )

    # Each shingle has two indexes: its largest component and the rest. All postings probe the
    # second. Only postings from the rest probe the first, and only if they could match its smallest set.
    in_largest = col("component") == col("largest.component")
    of_largest = col("of_largest")
    indexed = postings.where("is_indexed").withColumn("of_largest", in_largest)
    probes = postings.withColumn("of_largest", explode(lit([False, True])))
    could_match = meets_jaccard_threshold(
        threshold, *map(col, ("remaining", "n_shingles", "largest.fewest"))
    )
    probes = probes.where(~of_largest | ~in_largest & could_match)
    n_probes = col("probes") - when(of_largest, col("largest.probes")).otherwise(0)
    n_indexed = when(of_largest, col("largest.indexed")).otherwise(
        col("indexed") - col("largest.indexed")
    )
    pairs = _replicate_to_tiles(probes, "x", n_probes, "y", n_indexed).join(
        _replicate_to_tiles(indexed, "y", n_indexed, "x", n_probes),
        ["shingle", "of_largest", "x_tile", "y_tile"],
    )

    x, y = col("x"), col("y")
    parity_bound = intersection_upper_bound(
        x.n_shingles, x.parity, y.n_shingles, y.parity
    )
    return pairs.where(
        (x.component != y.component)
        & (y.n_shingles <= x.n_shingles)
        & meets_jaccard_threshold(
            threshold, least(x.remaining, y.remaining), x.n_shingles, y.n_shingles
        )
        & meets_jaccard_threshold(threshold, parity_bound, x.n_shingles, y.n_shingles)
    ).select(
        least(x.doc_id, y.doc_id).alias("a"), greatest(x.doc_id, y.doc_id).alias("b")
    )


def _prefix_filter_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the shingles that could be the rarest one shared by two similar documents.

    `remaining` counts a shingle and all more frequent ones in its document, an upper bound on the
    overlap from that position. `is_indexed` flags those that qualify against an equal or larger set.
    """
    doc_shingles = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        doc_shingles.groupBy("shingle").count().where(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    remaining = col("remaining")
    size = col("n_shingles")
    return materialize(
        join_dimensions(doc_shingles, Dimension(shared_shingles, ["shingle"]))
        .select(
            "doc_id", "shingle", row_number().over(frequency_window).alias("remaining")
        )
        .join(
            broadcast_if_small(shingle_sets.drop("shingles"), bounded_by=shingle_sets),
            "doc_id",
        )
        .where(meets_jaccard_threshold(threshold, remaining, size, remaining))
        .withColumn(
            "is_indexed", meets_jaccard_threshold(threshold, remaining, size, size)
        )
    )


def _replicate_to_tiles(
    postings: DataFrame,
    side: str,
    side_count: Column,
    other_side: str,
    other_count: Column,
) -> DataFrame:
    """Hash each posting to one tile on its join side and replicate it across the other's tiles."""
    return postings.where(other_count > 0).select(
        "shingle",
        "of_largest",
        pmod(xxhash64("doc_id"), floor(side_count / _TILE) + 1).alias(f"{side}_tile"),
        explode(sequence(lit(0), floor(other_count / _TILE))).alias(
            f"{other_side}_tile"
        ),
        struct("doc_id", "component", "n_shingles", "remaining", "parity").alias(side),
    )
