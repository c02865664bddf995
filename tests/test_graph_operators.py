"""Test iterative and similarity operators against brute force on hubs, chains and duplicates."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from playlog.operators import set_similarity
from playlog.operators.communities import item_communities
from playlog.operators.components import connected_components
from playlog.operators.kmeans import kmeans
from playlog.operators.pagerank import pagerank
from playlog.operators.set_similarity import find_similar_sets
from tests.support import exact_pagerank, make_dataframe, collect_rows

EDGE_COLUMNS = ("source", "target", "weight")


def test_connected_components_with_long_chain_and_hub(spark):
    chain = random.Random(1).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (5000, 5001),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(make_dataframe(spark, edges + edges, "a", "b"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(600)), list(range(1000, 1400)), [5000, 5001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_pagerank_with_chain_spider_trap_and_dangling_node(spark):
    edges = [(n, n + 1, 1) for n in range(20)] + [
        (20, 19, 500),
        (3, 99, 2),
        (50, 3, 1),
        (7, 7, 1),
    ]
    actual = {
        node: score
        for node, _, score in collect_rows(
            pagerank(make_dataframe(spark, edges, *EDGE_COLUMNS))
        )
    }
    assert actual == pytest.approx(exact_pagerank(edges), rel=0.01)


def test_detects_planted_communities_despite_hub_user(spark):
    rng = random.Random(2)
    edges = {(0, item) for item in range(60)}
    for user in range(1, 240):
        edges |= {(user, item) for item in rng.sample(range(user % 3, 60, 3), 8)}
        edges.add((user, rng.randrange(60)))
    weighted_edges = [(*edge, rng.randrange(9)) for edge in sorted(edges)]
    actual = collect_rows(
        item_communities(
            make_dataframe(spark, weighted_edges, "user", "item", "weight")
        )
    )
    assert len(actual) == 60
    assert (
        len({row[1] for row in actual})
        == len({(row[0] % 3, row[1]) for row in actual})
        == 3
    )


@pytest.mark.parametrize("alike", [60, 400])
def test_similar_sets_are_exact_regardless_of_near_duplicate_count(
    spark, monkeypatch, alike
):
    monkeypatch.setattr(set_similarity, "_TILE_SIZE", 50)
    rng = random.Random(3)
    sets = [
        set(range(20)) | set(rng.sample(range(20, 40), n % 6)) for n in range(alike)
    ]
    sets += [set(rng.sample(range(500), 12)) for _ in range(30)] + [{1, 2}, {1, 2}]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    exact = {
        (a, b, len(set_a & set_b), round(len(set_a & set_b) / len(set_a | set_b), 9))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets[:-2]), 2)
    }
    actual = collect_rows(
        find_similar_sets(make_dataframe(spark, members, "owner", "item"), 10, 0.8)
    )
    assert sorted(actual) == sorted(pair for pair in exact if pair[3] >= 0.8)


def test_kmeans_raises_when_not_converged(spark):
    points_df = make_dataframe(spark, [([float(n)],) for n in range(100)], "point")
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans(points_df, (col("point")[0] > 1).cast("int"), 2, max_passes=2)


@pytest.fixture(scope="module")
def cliques():
    return [
        (a, b, 1 + a % 3) for a, b in combinations(range(400), 2) if a // 10 == b // 10
    ]
