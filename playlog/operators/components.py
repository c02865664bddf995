"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from playlog.operators.joins import Dimension, join_dimensions
from playlog.sources.scratch import materialize, materialize_with_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`a`, `b`) edges with a representative node of its `component`.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbors. The graph shrinks by a constant factor, so even a long chain takes a logarithmic
    number of iterations, and high-degree nodes are only ever aggregated or joined. Nodes with
    only self-loops are excluded.
    """
    a, b, mappings = F.col("a"), F.col("b"), []
    while True:
        edges, stats = materialize_with_aggregates(
            edges.where(a != b).distinct(), links=count("*")
        )
        if not stats["links"]:
            break
        seed = lit(len(mappings))
        min_hash_node = when(xxhash64(seed, a) < xxhash64(seed, b), a).otherwise(b)
        mapping = materialize(
            edges.select(explode(array(a, b)).alias("node"), min_hash_node.alias("end"))
            .groupBy("node")
            .agg(min_by("end", xxhash64(seed, "end")).alias("component"))
        )
        mappings.append(mapping)
        endpoint_dims = (
            Dimension(mapping.toDF(col, f"new_{col}"), [col]) for col in "ab"
        )
        edges = join_dimensions(edges, *endpoint_dims).select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
