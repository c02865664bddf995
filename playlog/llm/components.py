"""Connected components by graph contraction, with each task merging its local edges."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from playlog.llm.arrays import splitmix64
from playlog.operators.joins import Dimension, join_dimensions
from playlog.sources.scratch import materialize, materialize_with_aggregates

# Target number of edges per task, and the approximate limit on edges merged at a time.
_LINKS_AT_ONCE = 2**20


def component_labels(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node as its `component`.

    In each iteration, a task finds its local components and proposes the node with the smallest
    hash as the label of each. A node takes its lowest-hash proposal, which is no higher than any
    neighbour's hash, so the graph shrinks by a constant factor per iteration, and much faster when
    neighbours are colocated. Edges are hash-partitioned on both endpoints to avoid skew from hubs.
    """
    a, b, label_maps = col("a"), col("b"), []
    while True:
        canonical_edges = links.where(a != b).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        links, stats = materialize_with_aggregates(
            canonical_edges.distinct(), links=count("*")
        )
        if not stats["links"]:
            break
        proposals = links.coalesce(
            math.ceil(stats["links"] / _LINKS_AT_ONCE)
        ).mapInArrow(
            partial(_propose_labels, seed=len(label_maps)),
            "node long, component long, rank long",
        )
        best_label = min_by("component", "rank").alias("component")
        label_maps.append(materialize(proposals.groupBy("node").agg(best_label)))
        endpoint_dims = (
            Dimension(label_maps[-1].toDF(end, f"new_{end}"), [end]) for end in "ab"
        )
        links = (
            join_dimensions(links, *endpoint_dims)
            .select("new_a", "new_b")
            .toDF("a", "b")
        )

    labels = label_maps.pop() if label_maps else links.toDF("node", "component")
    for label_map in reversed(label_maps):
        label_dim = Dimension(labels.toDF("component", "final"), ["component"], "left")
        final_label = coalesce("final", "component").alias("component")
        labels = materialize(
            join_dimensions(label_map, label_dim).select("node", final_label)
        )
    return labels


def _propose_labels(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= _LINKS_AT_ONCE:
            yield _merge_components(np.hstack(buffer), seed)
            buffer, num_edges = [], 0
    if num_edges:
        yield _merge_components(np.hstack(buffer), seed)


def _merge_components(links: np.ndarray, seed: int) -> pa.RecordBatch:
    endpoints = links.ravel()
    hashes = splitmix64(splitmix64(endpoints) + np.uint64(seed)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch(
        {"node": nodes, "component": nodes[parent], "rank": ranks[parent]}
    )
