"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.plans.sizing import disable_broadcast
from tonebridge.plans.workspace import materialize, scratch_path, prepare_for_skew_join
from tonebridge.sources.tables import write_table

# Equivalent to 4 MB of edges.
LINKS_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every node that ``edges`` (``a, b``) connects to another node.

    The component id is the smallest reachable node. Each iteration contracts every node into the node with the lowest
    hash among itself and its neighbours, which shrinks the graph by a constant factor (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). Once at most ``edges_per_task`` edges remain, a
    single task resolves the rest.
    """
    edges = materialize(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    leader_maps = []
    while edges.count() > edges_per_task:
        leader_maps.append(materialize(_elect_leaders(edges, seed=len(leader_maps))))
        # A checkpoint would inherit the optimizer's size estimate, which is cubed in every iteration.
        edges = write_table(
            _contract_edges(edges, leader_maps[-1]),
            scratch_path(edges.sparkSession, "links"),
        )

    roots = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, component long"
        )
    )
    if not leader_maps:
        return roots
    for leaders in reversed(leader_maps):
        joined = leaders.join(
            disable_broadcast(roots.withColumnRenamed("node", "leader")),
            "leader",
            "left",
        )
        roots = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    min_nodes = prepare_for_skew_join(
        roots.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return materialize(
        roots.join(min_nodes, "component").select(
            "node", F.col("smallest").alias("component")
        )
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def ranked(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("id"),
        )

    nodes = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(ranked("a"), ranked("b")).alias("first"),
    )
    return nodes.groupBy("node").agg(
        F.min_by("first.id", "first.priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            disable_broadcast(leaders.toDF(endpoint, f"new_{endpoint}")), endpoint
        )
    contracted = edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
