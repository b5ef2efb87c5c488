"""Connected components for graphs of any size and diameter.

Edges are partitioned into blocks of bounded size, at least one per core, and each task finds the
local components of its block. A node that appears in several blocks links its local components.
These links form a smaller graph, which is contracted recursively until no edges remain. Labelling
components by their lowest-hash node shrinks even a long chain by a constant factor in every
pass (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.models import kernels
from pointcount.operators import join_lookup
from pointcount.runtime.scratch import Workspace, materialize, scratch_space

EDGES_PER_TASK = 500_000


def _merge_within_blocks(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Return one row per ``node`` and block, with its local ``component`` and component ``rank``."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if block := list(batches):
            yield kernels.block_components(pd.concat(block), seed)

    # Range partitioning co-locates a node's neighbours but splits high-degree nodes across blocks.
    blocks = edges.union(edges.select("b", "a")).repartitionByRange(
        num_blocks, "a", "b"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return blocks.mapInPandas(
        label_partition, f"node {node_type}, component {node_type}, rank bigint"
    )


def _contract_graph(
    space: Workspace, edges: DataFrame, edges_per_task: int, seed: int
) -> DataFrame:
    """Contract the graph recursively and return its components, backed by tables in ``space``."""
    parallelism = space.spark.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(edges.count() / edges_per_task))
    # Window partitions stay small because a node has at most one row per block.
    rank_window = Window.partitionBy("node").orderBy("rank")
    local_components = _merge_within_blocks(edges, num_blocks, seed).select(
        "node",
        F.first("component").over(rank_window).alias("a"),
        F.col("component").alias("b"),
        (F.row_number().over(rank_window) == 1).alias("is_first"),
    )
    local_components = space.store(local_components, "groups")
    space.release(edges)
    assignments = local_components.where("is_first").select(
        "node", F.col("a").alias("component")
    )
    contracted_edges = space.store(
        local_components.where("a != b").select("a", "b").distinct(), "links"
    )
    if not contracted_edges.count():
        return assignments
    merged = _contract_graph(space, contracted_edges, edges_per_task, seed + 1).toDF(
        "component", "merged"
    )
    relabelled = join_lookup(assignments, merged, ["component"], "node", "left")
    return space.store(
        relabelled.select("node", F.coalesce("merged", "component").alias("component")),
        "merged",
    )


def connected_components(
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    space: Workspace | None = None,
) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its ``component``.

    Node IDs may be strings or numbers, and each component is labelled with an arbitrary member.
    Only the result table is retained: in ``space`` if given, otherwise until the application exits.
    """
    store_result = space.store if space else materialize
    with scratch_space(edges.sparkSession, "contraction") as temp_space:
        stored_edges = temp_space.store(edges.select("a", "b"), "edges")
        return store_result(
            _contract_graph(temp_space, stored_edges, edges_per_task, seed=0),
            "components",
        )
