"""Bipartite community detection by modularity-based label propagation (Barber, Clark 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from playlog.operators.joins import Dimension, join_dimensions, join_aggregated
from playlog.session import run_concurrently
from playlog.sources.scratch import materialize, materialize_with_aggregates


def item_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign a `community` to each `item`, given distinct (`user`, `item`, `weight`) edges.

    Also returns each item's `degree` and its number of intra-community edges (`inside`).

    Users are initially grouped by their highest-weight item, because starting from singletons
    would stall in tiny communities on a large sparse graph. The two sides are then updated
    alternately: each node joins the community where its edge count most exceeds that expected by
    chance. Nodes on the same side are independent, so modularity never decreases, and no item
    pairs are generated. Iteration stops when the relative modularity gain is at most `tolerance`,
    which is guaranteed to happen because modularity cannot exceed 1.
    """
    edges, stats = materialize_with_aggregates(edges, links=count("*"))
    top_item = F.min(struct(-col("weight"), "item"))["item"].alias("community")
    users, items = run_concurrently(
        edges.sparkSession,
        lambda: materialize(
            edges.groupBy("user").agg(count("*").alias("degree"), top_item)
        ),
        lambda: materialize(edges.groupBy("item").agg(count("*").alias("degree"))),
    )
    degree_dims = (
        Dimension(nodes.select(side, col("degree").alias(f"{side}_degree")), [side])
        for side, nodes in (("user", users), ("item", items))
    )
    edges = materialize(join_dimensions(edges.drop("weight"), *degree_dims))
    num_edges = max(stats["links"], 1)

    items, modularity = _assign_best_communities(
        edges, num_edges, "item", users, "user"
    )
    while True:
        prev_modularity = modularity
        users, _ = _assign_best_communities(edges, num_edges, "user", items, "item")
        items, modularity = _assign_best_communities(
            edges, num_edges, "item", users, "user"
        )
        if modularity - prev_modularity <= tolerance * abs(prev_modularity):
            return items.select("item", "community", "degree", "inside")


def _assign_best_communities(
    edges: DataFrame, num_edges: int, side: str, other_nodes: DataFrame, other_side: str
) -> tuple[DataFrame, float]:
    """Return the best community for each node on one side, and the resulting modularity."""
    volumes = other_nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels = join_aggregated(
        other_nodes.select(other_side, "community"), volumes, "community"
    )
    expected_edges = col("degree") * (col("volume") / num_edges)
    shortfall = (expected_edges - col("inside")).alias("shortfall")
    best_communities = (
        join_dimensions(edges, Dimension(labels, [other_side], bounded_by=other_nodes))
        .groupBy(side, col(f"{side}_degree").alias("degree"), "community", "volume")
        .agg(count("*").alias("inside"))
        .groupBy(side)
        .agg(F.min(struct(shortfall, "community", "degree", "inside")).alias("best"))
        .select(side, "best.*")
    )
    assignments, stats = materialize_with_aggregates(
        best_communities, shortfall=F.sum("shortfall")
    )
    return assignments, -(stats["shortfall"] or 0) / num_edges
