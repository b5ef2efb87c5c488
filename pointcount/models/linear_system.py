"""Distributed solver for sparse symmetric linear systems too large for one machine.

The off-diagonal entries are partitioned into blocks of bounded size, at least one per core, and
each block is solved exactly in one task. The block solutions precondition conjugate gradients over
DataFrames (additive Schwarz), using the variant with one pass of inner products per iteration
(Chronopoulos and Gear, 1989). Only those inner products are collected to the driver.

The state has one row per node and block. As a result, iterations need no join, a high-degree node
never has more rows than there are blocks, and each iteration's table replaces the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.models import kernels
from pointcount.runtime.scratch import Workspace, materialize, scratch_space

LINKS_PER_TASK = 1_000_000
TOLERANCE = 1e-10
MAX_STEPS = 500


def _sum_over_blocks(state: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with its per-node sum across all blocks."""
    return state.withColumn(column, F.sum(column).over(Window.partitionBy("node")))


def _initial_state(unknowns: DataFrame, links: DataFrame) -> DataFrame:
    """Build the initial state. A node's squared scales sum to 1 so its blocks don't overcorrect."""
    endpoints = links.select(
        "block", "weight", F.explode(F.array("a", "b")).alias("node")
    )
    block_weights = endpoints.groupBy("node", "block").agg(
        F.sum("weight").alias("part")
    )
    with_totals = _sum_over_blocks(
        block_weights.withColumn("whole", F.col("part")), "whole"
    )
    return with_totals.join(unknowns, "node").selectExpr(
        "node",
        "block",
        "sqrt(part / whole) AS scale",
        "diagonal",
        "target AS residual",
        *(
            f"0D AS {name}"
            for name in ("value", "way", "way_image", "correction", "image")
        ),
    )


def _with_correction(state: DataFrame, links: DataFrame, num_blocks: int) -> DataFrame:
    """Compute the preconditioned residual (``correction``) and its matrix product (``image``)."""

    def apply_per_block(node_state: DataFrame, kernel: Callable) -> DataFrame:
        nodes, edges = (
            df.repartition(num_blocks, "block").groupBy("block")
            for df in (node_state, links)
        )
        return nodes.cogroup(edges).applyInArrow(kernel, state.schema.toNullable())

    corrected = _sum_over_blocks(
        apply_per_block(state, kernels.solve_block), "correction"
    )
    multiplied = _sum_over_blocks(
        apply_per_block(corrected, kernels.multiply_block), "image"
    )
    return multiplied.withColumn("image", F.expr("image + diagonal * correction"))


def _solve_conjugate_gradient(
    space: Workspace,
    unknowns: DataFrame,
    links: DataFrame,
    num_blocks: int,
    tolerance: float,
) -> DataFrame:
    state = checkpoint = space.store(_initial_state(unknowns, links), "solver")
    initial_error = None
    previous_error = math.inf
    alpha = 1.0
    for _ in range(MAX_STEPS):
        previous_checkpoint = checkpoint
        checkpoint = space.store(_with_correction(state, links, num_blocks), "solver")
        space.release(previous_checkpoint)
        inner_products = (
            f"sum(scale * scale * correction * {name})"
            for name in ("residual", "image")
        )
        error, curvature = checkpoint.selectExpr(*inner_products).first()
        initial_error = initial_error or error
        if not error or error <= initial_error * tolerance**2:
            return checkpoint.groupBy("node").agg(
                F.min_by("value", "block").alias("value")
            )
        beta = error / previous_error
        previous_error = error
        alpha = error / (curvature - beta * error / alpha)
        direction = F.col("correction") + beta * F.col("way")
        direction_product = F.col("image") + beta * F.col("way_image")
        state = checkpoint.withColumns(
            {
                "value": F.col("value") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_product,
                "way": direction,
                "way_image": direction_product,
            }
        )
    raise RuntimeError(f"The linear system did not converge in {MAX_STEPS} steps")


def solve(
    unknowns: DataFrame,
    links: DataFrame,
    links_per_task: int = LINKS_PER_TASK,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Solve ``diagonal * value + sum(weight * neighbour_value) = target`` for every ``node``.

    ``unknowns`` has the columns ``node, diagonal, target``. ``links`` has ``a, b, weight``, with one
    row per pair. Every node must have a link, weights must be positive, and the matrix must be
    strictly diagonally dominant. ``links`` is read several times, so it should be materialized.
    """
    spark = links.sparkSession
    num_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(links.count() / links_per_task)
    )
    with scratch_space(spark, "solver") as space:
        partitioned = links.select("a", "b", "weight").repartitionByRange(
            num_blocks, "a", "b"
        )
        block_links = space.store(
            partitioned.withColumn("block", F.spark_partition_id()), "links"
        )
        solution = _solve_conjugate_gradient(
            space, unknowns, block_links, num_blocks, tolerance
        )
        return materialize(solution, "solution")
