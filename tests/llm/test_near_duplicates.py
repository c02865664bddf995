"""Check near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, avg, broadcast, col, size

from playlog.definitions import load_definition
from playlog.llm import components, crowds
from playlog.llm.components import component_labels
from playlog.llm.lsh_forest import centre_pairs, prefix_neighbours
from playlog.llm.minhash import minhash_signature
from playlog.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from playlog.llm.queries import near_duplicates
from playlog.operators import sizing
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    make_stress_session,
    words_of,
)
from tests.support import assert_same_table, make_dataframe, collect_rows, run_sql


def brute_force_groups(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingles = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            set_a
            and b not in groups[a]
            and len(set_a & set_b) >= threshold * len(set_a | set_b)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (id_, len(shingles[id_]), min(groups[id_]), id_ == min(groups[id_]))
        for id_ in shingles
    )


def collect_duplicate_groups(docs_df, *args, **kwargs) -> list[tuple]:
    return sorted(
        collect_rows(near_duplicate_groups(docs_df, *args, **kwargs).drop("n_rows"))
    )


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_sql(load_definition("near_duplicates"), sample_tables)
    assert_same_table(near_duplicates(spark, sample_tables), expected)


def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_TILE", 64)
    rng = random.Random(1)
    original, omitted_original, passage, chain_text = (
        random_text(rng, 100) for _ in range(4)
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[original] * 200]
    texts += [mutate_text(rng, original, rng.randint(1, 5)) for _ in range(150)]
    texts += [mutate_text(rng, omitted_original, 2) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(100)]
    texts += [chain_text := mutate_text(rng, chain_text, 1) for _ in range(40)]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))

    expected = brute_force_groups(rows, 3, Fraction(85, 100))
    assert 100 < sum(is_canonical for *_, is_canonical in expected) < len(rows) - 400
    assert (
        collect_duplicate_groups(
            documents(make_stress_session(spark), rows), 3, 0.85, leaf_size=3
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(start: int, length: int) -> str:
        return " ".join(map(str, range(start, start + length)))

    rows = [
        (1, make_text(0, 104)),
        (2, make_text(0, 84)),
        (3, make_text(500, 104)),
        (4, make_text(500, 83)),
    ]
    assert collect_duplicate_groups(documents(spark, rows)) == [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 100, 3, True),
        (4, 79, 4, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(2), 50)
    rows = [
        (2, text),
        (2, text),
        (3, text.upper()),
        (None, "no id"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_rows(deduplicated_df.select("doc_id"))) == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_duplicate_ids_keep_the_compared_row_regardless_of_input_order(spark):
    text = random_text(random.Random(2), 50)
    rows = [(1, None), (1, text, "en"), (1, text, "fr"), (1, "a stub"), (2, text)]
    forward, backward = (
        collect_rows(
            drop_near_duplicates(documents(spark, input_rows)).select(
                "doc_id", "text", "lang"
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and [row[:2] for row in forward] == [(1, text)]


def test_empty_input_returns_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_signature_head_collision_rate_matches_independent_minhashes(spark):
    def make_text(start: int) -> str:
        return " ".join(map(str, range(start, start + 90)))

    pairs_df = make_dataframe(
        spark,
        [(make_text(200 * n), make_text(200 * n + 10)) for n in range(400)],
        "a",
        "b",
    )
    a, b = (
        minhash_signature(col(col_name), width=1, trees=30).head for col_name in "ab"
    )
    collisions_df = pairs_df.select(size(array_intersect(a, b)).alias("trees"))
    mean, variance = collisions_df.agg(avg("trees"), F.variance("trees")).first()
    collision_prob = 0.8**5
    assert (
        abs(mean - 30 * collision_prob) < 0.5
        and abs(variance - 30 * collision_prob * (1 - collision_prob)) < 1.5
    )


def test_dense_buckets_use_longer_prefixes_than_sparse_buckets(spark):
    sparse_rows = [(i, 1, i << 48, False) for i in range(3)]
    dense_rows = [(10 + n, 2, (n // 3) << 48 | n, True) for n in range(6)]
    forest_df = make_dataframe(
        spark, sparse_rows + dense_rows, "doc_id", "head", "tail", "is_crowded"
    )
    pairs = {
        (a, b) for a, b, _ in collect_rows(prefix_neighbours(forest_df, leaf_size=3))
    }
    leaves = [(0, 1, 2), (10, 11, 12), (13, 14, 15)]
    assert pairs == {pair for leaf in leaves for pair in combinations(leaf, 2)} | {
        (12, 13)
    }


def test_dense_bucket_members_are_paired_with_most_frequent_member(spark):
    buckets = {10: [1, 2, 5], 20: [5, 7, 8], 30: [3, 4]}
    rows = [
        (id_, head, len(ids), len(ids) > 2)
        for head, ids in buckets.items()
        for id_ in ids
    ]
    forest_df = make_dataframe(spark, rows, "doc_id", "head", "count", "is_crowded")
    assert sorted(collect_rows(centre_pairs(forest_df))) == [
        (1, 5),
        (2, 5),
        (5, 7),
        (5, 8),
    ]


def test_chain_and_star_components_are_merged_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 100)
    chain = random.Random(3).sample(range(3000), 3000)
    edges = [*zip(chain, chain[1:]), *((-1, -spoke) for spoke in range(1, 1001))]
    table = pa.table(list(zip(*edges)), ["a", "b"])
    labels = dict(
        collect_rows(
            component_labels(make_stress_session(spark).createDataFrame(table))
        )
    )
    assert sorted(Counter(labels.values()).values()) == [1000, 3000]
    assert len({labels[node] for node in chain}) == 1


def test_shingle_sets_near_the_broadcast_limit_are_shuffled(spark, monkeypatch):
    rng = random.Random(4)
    original_broadcast = broadcast
    broadcast_dfs = []
    originals = [random_text(rng, 500) for _ in range(10)]
    rows = list(
        enumerate(originals + [mutate_text(rng, text, 1) for text in originals])
    )
    # The shingle sets total about 80,000 bytes.
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100_000)
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )

    assert collect_duplicate_groups(
        documents(spark, rows), 5, 0.8
    ) == brute_force_groups(rows, 5, Fraction(4, 5))
    assert broadcast_dfs and not any(
        "<shingles:" in df.schema.simpleString() for df in broadcast_dfs
    )
    assert sizing.get_broadcast_limit(spark) == 100_000
