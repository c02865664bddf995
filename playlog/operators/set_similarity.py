"""All-pairs set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Similar sets must share one of their rarest items, so overlap on popular items alone does not
produce a candidate pair. Identical sets are deduplicated to one representative before the search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playlog.operators.joins import Dimension, join_dimensions
from playlog.sources.scratch import materialize

_TILE_SIZE = 1000


def find_similar_sets(members: DataFrame, min_size: int, threshold: float) -> DataFrame:
    """Find all pairs `a` < `b` with Jaccard `similarity` >= `threshold`, and their `shared` count.

    `members` contains distinct (`owner`, `item`) rows. Whether a pair is returned depends only on
    its two sets.
    """
    members = materialize(members)
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in (-1, -2)))
    sets = members.groupBy("owner").agg(
        count("*").alias("size"), fingerprint.alias("content")
    )
    sets = materialize(sets.where(col("size") >= min_size))
    representatives = materialize(
        sets.groupBy("content").agg(F.min("owner").alias("original"))
    )
    owner_mapping = join_dimensions(
        sets, Dimension(representatives, ["content"])
    ).select("original", "owner")
    owner_mapping = materialize(owner_mapping)

    representative_lookup = Dimension(
        representatives.select(col("original").alias("owner")), ["owner"]
    )
    members = materialize(join_dimensions(members, representative_lookup))
    verified = materialize(
        _verify_candidate_pairs(
            _generate_candidate_pairs(members, threshold), members, threshold
        )
    )
    owner_lookups = (
        Dimension(owner_mapping.toDF(side, f"owner_{side}"), [side]) for side in "ab"
    )
    near_matches = join_dimensions(verified, *owner_lookups).select(
        least("owner_a", "owner_b"),
        greatest("owner_a", "owner_b"),
        "shared",
        "similarity",
    )
    exact_matches = _tiled_join(sets, sets, "content").where("a.owner < b.owner")
    exact_matches = exact_matches.select("a.owner", "b.owner", "a.size", lit(1.0))
    return near_matches.union(exact_matches).toDF("a", "b", "shared", "similarity")


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that would meet `threshold` if they matched from their rarest shared item on."""
    suffix_size = col("remaining")
    size = col("size")
    probe_prefixes = materialize(
        _with_suffix_sizes(members).where(suffix_size / size >= threshold)
    )
    index_prefixes = probe_prefixes.where(
        _jaccard(suffix_size, size, size) >= threshold
    )
    a, b = col("a"), col("b")
    return (
        _tiled_join(index_prefixes, probe_prefixes, "item")
        .where((a.size < b.size) | (a.size == b.size) & (a.owner < b.owner))
        .where(_jaccard(least(a.remaining, b.remaining), a.size, b.size) >= threshold)
        .select(a.owner, b.owner, a.size, b.size)
        .toDF("a", "b", "size_a", "size_b")
        .distinct()
    )


def _with_suffix_sizes(members: DataFrame) -> DataFrame:
    """Add the set `size` and `remaining`, the number of its items at least as frequent as each."""
    # Order items by frequency bucket and then by hash bucket, so each set has few values to rank.
    sort_key = floor(log2(count("*"))) * 256 + pmod(xxhash64("item"), lit(256))
    item_order = materialize(members.groupBy("item").agg(sort_key.alias("place")))
    bucketed = join_dimensions(members, Dimension(item_order, ["item"]))
    owner_window = Window.partitionBy("owner")
    totals = {
        "size": F.sum("count").over(owner_window),
        "remaining": F.sum("count").over(owner_window.orderBy(desc("place"))),
    }
    counts = bucketed.groupBy("owner", "place").count().withColumns(totals)
    return bucketed.join(counts, ["owner", "place"]).select(
        "item", "owner", "size", "remaining"
    )


def _tiled_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Join `left` (as struct `a`) to `right` (as struct `b`), splitting skewed keys into tiles."""
    skewed_keys = materialize(
        right.groupBy(join_key).count().where(col("count") > _TILE_SIZE)
    )
    num_salts = ifnull(ceil(col("count") / _TILE_SIZE), lit(1))
    salt = pmod(xxhash64("owner"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))

    def assign_tiles(df: DataFrame, *names: str) -> DataFrame:
        with_counts = join_dimensions(df, Dimension(skewed_keys, [join_key], "left"))
        return with_counts.select(join_key, struct(*df.columns), salt, all_salts).toDF(
            join_key, *names
        )

    sides = assign_tiles(left, "a", "row", "column"), assign_tiles(
        right, "b", "column", "row"
    )
    return sides[0].join(sides[1], [join_key, "row", "column"])


def _verify_candidate_pairs(
    pairs: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize(pairs)
    owners_b = materialize(pairs.select("b").distinct())
    members_a, members_b = (members.withColumnRenamed("owner", side) for side in "ab")
    return (
        join_dimensions(members_a, Dimension(pairs, ["a"]))
        .join(join_dimensions(members_b, Dimension(owners_b, ["b"])), ["b", "item"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .withColumn("similarity", _jaccard(*map(col, ("shared", "size_a", "size_b"))))
        .where(col("similarity") >= threshold)
    )


def _jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return overlap / (size_a + size_b - overlap)
