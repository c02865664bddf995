"""Weighted PageRank with a guaranteed relative error bound for every node.

Up to a scale factor, the scores solve x = jump + damping * P x for any constant teleport term
`jump`. A residual r in the last iteration leaves an error of
r * (damping * P) + r * (damping * P)^2 + ... So if no score changed by more than
a * jump + b * score, every score, however small, has a relative error of at most a + b * horizon.
`horizon` is the number of steps after which walks from all nodes combined contribute less than
`jump` to any node.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from playlog.operators.joins import Dimension, choose_join_strategy, union_all
from playlog.sources.scratch import materialize, materialize_with_aggregates

_ITERATIONS_PER_CHECK = 4


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute `score` and `weight_in` per `node` from (`source`, `target`, `weight`) edges.

    A random walk follows an edge with probability `damping`. Otherwise, or at a dangling node, it
    teleports to a random node. Scores approximate the walk's stationary distribution within a
    relative error of `tolerance`.
    """
    edges = materialize(edges)
    score = col("score")
    zero = lit(0)
    score_sums = {
        "total": F.sum(score),
        "moving": F.sum(when(col("weight_out") > 0, score)),
    }
    scores, stats = materialize_with_aggregates(
        edges.select(
            col("source").alias("node"), col("weight").alias("out"), zero.alias("in")
        )
        .union(edges.select("target", zero, "weight"))
        .groupBy("node")
        .agg(F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in"))
        .withColumn("score", col("weight_in").cast("double")),
        nodes=count("*"),
        **score_sums,
    )
    if not stats["nodes"]:
        return scores.drop("weight_out")

    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = scores.select(col("node").alias("source"), col("node").alias("target"))
    all_edges = union_all([edges, self_loops.withColumn("weight", zero)])
    join = choose_join_strategy(edges, Dimension(scores, ["source"]))
    horizon = 2 + max(math.log((1 - damping) ** 2 / stats["nodes"], damping), 0)
    # Split the tolerance between the two error terms, then halve it again because normalizing by
    # the total may double the error.
    threshold = tolerance / (2 + tolerance) / 2 / (1 + tolerance)

    while True:
        jump = (stats["total"] - damping * stats["moving"]) / stats["nodes"]
        for _ in range(_ITERATIONS_PER_CHECK):
            sources = scores.select(col("node").alias("source"), "score", "weight_out")
            scores = _run_iteration(join(all_edges, sources), damping, jump)
        residual = F.max(F.abs(score - col("before")) / (jump + score / horizon))
        scores, stats = materialize_with_aggregates(
            scores, nodes=count("*"), change=residual, **score_sums
        )
        if stats["change"] <= threshold:
            return scores.select(
                "node", "weight_in", (score / stats["total"]).alias("score")
            )


def _run_iteration(scored_edges: DataFrame, damping: float, jump: float) -> DataFrame:
    is_self_loop = col("source") == col("target")
    contribution = col("score") * col("weight") / greatest("weight_out", lit(1))
    return scored_edges.groupBy(col("target").alias("node")).agg(
        F.max(when(is_self_loop, col("weight_out"))).alias("weight_out"),
        F.sum("weight").alias("weight_in"),
        F.max(when(is_self_loop, col("score"))).alias("before"),
        (jump + damping * F.sum(contribution)).alias("score"),
    )
