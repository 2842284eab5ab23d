"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize, release_checkpoints, temporary_steps

# Number of Arrow batches a task searches for local components at a time, by default a million edges.
BATCHES_PER_BLOCK = 100
# The more edges a task processes together, the fewer iterations are needed.
MIN_EDGES_PER_TASK = 250_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (vertex, component_id), materialized, for every vertex with an edge to another vertex.

    `edge_list` has two bigint columns. A component's id is its smallest vertex. Randomized contraction
    runs until no edges remain (after Bögeholz, Brand and Todor, 2020), which shrinks even a long path
    by a constant fraction per iteration. The label mappings are then composed in reverse order.
    """
    with temporary_steps(edge_list.sparkSession) as keep:
        edges, label_mappings = _normalize_edges(edge_list.toDF("a", "b"), "a", "b"), []
        while num_edges := edges.count():
            coalesced = edges.coalesce(math.ceil(num_edges / MIN_EDGES_PER_TASK))
            labels = materialize(_contract_edges(coalesced, seed=len(label_mappings)))
            label_mappings.append(labels)
            relabeled = lookup_join(
                lookup_join(edges, labels.toDF("a", "new_a"), "a"),
                labels.toDF("b", "new_b"),
                "b",
            )
            edges, previous_edges = _normalize_edges(relabeled, "new_a", "new_b"), edges
            release_checkpoints(previous_edges)

        final_labels = (
            label_mappings.pop() if label_mappings else edges.toDF("vertex", "name")
        )
        for labels in reversed(label_mappings):
            joined = lookup_join(
                labels, final_labels.toDF("name", "final_name"), "name"
            )
            final_labels = materialize(
                joined.select("vertex", F.coalesce("final_name", "name").alias("name"))
            )
        component_ids = final_labels.groupBy("name").agg(
            F.min("vertex").alias("component_id")
        )
        return keep(lookup_join(final_labels, component_ids, "name").drop("name"))


def _normalize_edges(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = edge_list.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return materialize(edges.filter(F.col("a") != F.col("b")).distinct())


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return (vertex, name), labeling each vertex with the lowest-hash vertex reachable within a block of edges.

    Hashing a single 64-bit id is a permutation, so the hash identifies the vertex without collisions.
    """

    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(pa.concat_batches, batched(batches, BATCHES_PER_BLOCK)):
            hashes = np.append(block["hash_a"], block["hash_b"])
            _, first_idx, endpoints = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            vertices = np.append(block["a"], block["b"])[first_idx]
            parent = np.arange(len(first_idx))
            a, b = endpoints.reshape(2, -1)
            while (a != b).any():
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                a, b = parent[a], parent[b]
            yield pa.record_batch({"vertex": vertices, "name": vertices[parent]})

    hashed = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    local_labels = hashed.mapInArrow(
        label_local_components, "vertex bigint, name bigint"
    )
    return local_labels.groupBy("vertex").agg(
        F.min_by("name", F.xxhash64(F.lit(seed), "name")).alias("name")
    )
