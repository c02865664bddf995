"""Near-duplicate document detection using word shingles and a MinHash LSH forest."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    max_by,
    posexplode,
    size,
    struct,
    xxhash64,
)

from playlog.llm.columns import limit_arrow_batches, quoted, row_hash
from playlog.llm.components import component_labels
from playlog.llm.crowds import cross_component_candidates
from playlog.llm.lsh_forest import centre_pairs, build_forest, prefix_neighbours
from playlog.llm.minhash import (
    full_shingle_set,
    intersection_upper_bound,
    meets_jaccard_threshold,
    minhash_signature,
    required_num_trees,
)
from playlog.operators.joins import Dimension, join_dimensions, union_all
from playlog.operators.sizing import (
    broadcast_if_small,
    small_broadcasts,
    repartition_if_small,
)
from playlog.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    leaf_size: int = 8,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles`, `component_id`, `kept` flag and `n_rows`.

    Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. Each connected component of matches keeps its smallest `doc_id`.

    Identical sets are deduplicated before building the forest. Candidate pairs are verified on
    the full sets: each document's best candidates first, then the rest only if they would merge
    two components. Crowded buckets are resolved by exact search, so `leaf_size` affects only
    performance. A match is missed only if the documents share no head in any tree, which happens
    with probability `miss_rate` at the threshold and far less often above it.

    A text with fewer than `width` words forms one shingle. Null or blank text has no shingles and
    never matches. Rows with a null `doc_id` are dropped. The `n_rows` rows sharing a `doc_id` are
    treated as one document, represented by their largest set. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and width > 0 and leaf_size > 1):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < miss_rate < 1, width > 0 and leaf_size > 1"
        )
    limit_arrow_batches(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")

    signature = minhash_signature(
        col("text"), width, required_num_trees(min_similarity, miss_rate)
    ).alias("signed")
    doc_signatures = materialize(
        repartition_if_small(texts)
        .select("doc_id", signature)
        .groupBy("doc_id")
        .agg(F.max("signed").alias("signed"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "signed.*")
    )
    first_doc = F.min(struct("doc_id", "n_shingles", "parity", "head", "tail")).alias(
        "first"
    )
    by_digest = doc_signatures.where(col("n_shingles") > 0).groupBy("digest")
    unique_signatures = materialize(
        by_digest.agg(first_doc).select("digest", "first.*")
    )

    with small_broadcasts():
        forest = build_forest(unique_signatures, leaf_size)
    # Keep the normal broadcast threshold for this join, since broadcasting avoids shuffling all texts.
    sets = _build_shingle_sets(texts, unique_signatures, forest, width)
    representatives = _find_representatives(forest, sets, min_similarity, leaf_size)

    representative_id = coalesce("leader", "doc_id")
    with small_broadcasts():
        digest_lookup = unique_signatures.join(
            broadcast_if_small(representatives), "doc_id", "left"
        )
        digest_lookup = materialize(
            digest_lookup.select("digest", representative_id.alias("leader"))
        )
        labelled_docs = join_dimensions(
            doc_signatures, Dimension(digest_lookup, ["digest"], "left")
        )
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        representative_id.alias("component_id"),
        (representative_id == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns.

    Rows with a null `doc_id` are dropped, and documents with no words are kept. If several rows
    share a kept `doc_id`, the row whose shingle set represented it is retained, with a hash of
    the whole row as the tiebreaker.
    """
    groups = near_duplicate_groups(docs, width, threshold)
    is_repeated = col("n_rows") > 1
    duplicate_ids = materialize(
        groups.where(~col("kept") | is_repeated).select("doc_id", "kept")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    single_row_docs = filter_by_ids(duplicate_ids, "left_anti").where(
        col("doc_id").isNotNull()
    )
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return single_row_docs
    shingle_set = full_shingle_set(col("text"), width)
    candidate_rows = filter_by_ids(repeated_ids, "left_semi").select(
        struct(*map(quoted, docs.columns)).alias("row"),
        struct(size(shingle_set.shingles), shingle_set.digest, row_hash(docs)).alias(
            "standing"
        ),
    )
    best_rows = candidate_rows.groupBy("row.doc_id").agg(
        max_by("row", "standing").alias("best")
    )
    return single_row_docs.union(best_rows.select("best.*"))


def _build_shingle_sets(
    texts: DataFrame, signatures: DataFrame, forest: DataFrame, width: int
) -> DataFrame:
    """Materialize shingles only for documents in the forest; most of a corpus never needs them."""
    candidate_docs = signatures.join(forest.select("doc_id").distinct(), "doc_id")
    candidate_docs = materialize(
        candidate_docs.select("doc_id", "digest", "n_shingles", "parity")
    )
    return materialize(
        texts.join(broadcast_if_small(candidate_docs), "doc_id")
        .withColumn("set", full_shingle_set(col("text"), width))
        .groupBy("doc_id", "n_shingles", "parity")
        .agg(
            max_by("set.shingles", col("set.digest") == col("digest")).alias("shingles")
        )
    )


@small_broadcasts()
def _find_representatives(
    forest: DataFrame, sets: DataFrame, similar: Fraction, leaf_size: int
) -> DataFrame:
    """Map each `doc_id` in `sets` to its `leader`, the smallest ID in its connected component."""
    a, b = col("of_a"), col("of_b")
    upper_bound = intersection_upper_bound(
        a.n_shingles, a.parity, b.n_shingles, b.parity
    )
    pairs = materialize(
        union_all([prefix_neighbours(forest, leaf_size), centre_pairs(forest)])
    )
    candidates = materialize(
        _join_pair_columns(pairs, sets, "n_shingles", "parity")
        .where(
            meets_jaccard_threshold(similar, upper_bound, a.n_shingles, b.n_shingles)
        )
        .select(
            "a",
            "b",
            (upper_bound / (a.n_shingles + b.n_shingles)).alias("bound"),
            "agreement",
        )
    )

    singletons = sets.select("doc_id", col("doc_id").alias("component"))
    members = _merged(
        singletons, _verify_pairs(_best_candidates(candidates), sets, similar)
    )

    remaining_pairs = (
        _join_pair_columns(candidates, members, "component")
        .where(a != b)
        .select("a", "b")
    )
    unresolved = _unresolved_members(forest, members)
    if not unresolved.isEmpty():
        unresolved_sets = materialize(
            sets.join(broadcast_if_small(unresolved), "doc_id")
        )
        remaining_pairs = remaining_pairs.union(
            cross_component_candidates(unresolved_sets, similar)
        )
    members = _merged(members, _verify_pairs(remaining_pairs, sets, similar))

    representatives = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("leader"))
    )
    labelled_docs = join_dimensions(members, Dimension(representatives, ["component"]))
    return materialize(labelled_docs.select("doc_id", "leader"))


def _join_pair_columns(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` of a materialized table to both sides of each pair, as `of_a` and `of_b`."""
    lookup = table.select("doc_id", struct(*columns))
    dimensions = (
        Dimension(lookup.toDF(side, f"of_{side}"), [side], bounded_by=table)
        for side in "ab"
    )
    return join_dimensions(pairs, *dimensions)


def _best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each document's best candidate with a smaller ID and its best with a larger ID."""
    sort_key = struct("bound", "agreement", xxhash64("a", "b"), "a", "b")
    endpoints = candidates.select(posexplode(array("a", "b")), sort_key.alias("pair"))
    return (
        endpoints.groupBy("pos", "col")
        .agg(F.max("pair").alias("pair"))
        .select("pair.a", "pair.b")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similar: Fraction) -> DataFrame:
    a = col("of_a.shingles")
    b = col("of_b.shingles")
    pairs_with_shingles = _join_pair_columns(
        materialize(pairs.distinct()), sets, "shingles"
    )
    is_match = meets_jaccard_threshold(
        similar, size(array_intersect(a, b)), size(a), size(b)
    )
    return materialize(
        pairs_with_shingles.select("a", "b", is_match.alias("is_link"))
    ).where("is_link")


def _merged(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return each `doc_id` with its `component`."""
    if edges.isEmpty():
        return members
    component_edges = _join_pair_columns(edges, members, "component").select(
        "of_a.component", "of_b.component"
    )
    labels = component_labels(component_edges.toDF("a", "b")).toDF(
        "component", "merged"
    )
    relabelled = join_dimensions(members, Dimension(labels, ["component"], "left"))
    merged_component = coalesce("merged", "component").alias("component")
    return materialize(relabelled.select("doc_id", merged_component))


def _unresolved_members(forest: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members of crowded buckets that still span multiple components."""
    crowded = forest.where("is_crowded").join(broadcast_if_small(members), "doc_id")
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = materialize(crowded.groupBy("head").agg(is_mixed).where("is_mixed"))
    unresolved = join_dimensions(crowded, Dimension(mixed_buckets, ["head"]))
    return materialize(unresolved.select("doc_id", "component").distinct())
