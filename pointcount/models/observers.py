"""Models that separate observer effects from plot species richness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.models import linear_system
from pointcount.models.components import EDGES_PER_TASK, connected_components
from pointcount.operators import drop_null_keys, salted_join
from pointcount.plans.effort import collect_species
from pointcount.runtime.scratch import materialize
from pointcount.schema import PLOT


def _node_id(subject: str, column: str) -> Column:
    """Build a ``<subject>:<name>`` node ID so that plots and observers can share one graph."""
    return F.concat(F.lit(f"{subject}:"), column)


def _with_subject_and_name(nodes: DataFrame) -> DataFrame:
    parts = F.split("node", ":", 2)
    return nodes.withColumns({"subject": parts[0], "name": parts[1]})


def observer_networks(
    observations: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each observer to a network: a connected component of the observer-plot graph.

    Observer skill is only comparable within a network. The graph is bipartite (observers link to
    plots, not to each other), so even a plot visited by everyone adds only one edge per observer.
    """
    visited = (
        drop_null_keys(observations, [PLOT, "observer"])
        .select(PLOT, "observer")
        .distinct()
    )
    edges = visited.select(
        _node_id("plot", PLOT).alias("a"), _node_id("observer", "observer").alias("b")
    )
    nodes = _with_subject_and_name(connected_components(edges, edges_per_task))
    is_observer = F.col("subject") == "observer"
    networks = nodes.groupBy("component").agg(
        F.min(F.when(is_observer, F.col("name"))).alias("network"),
        F.count_if(is_observer).alias("network_observers"),
        F.count_if(~is_observer).alias("network_plots"),
    )
    observers = nodes.filter(is_observer).select(
        "component", F.col("name").alias("observer")
    )
    return salted_join(observers, networks, ["component"], "observer").drop("component")


def observer_adjusted_richness(
    observations: DataFrame,
    penalty: float = 5,
    links_per_task: int = linear_system.LINKS_PER_TASK,
) -> DataFrame:
    """Estimate richness per plot for an average observer, and per observer for an average plot.

    The richness of a point count (one observer, plot and day) is modelled as the overall mean plus
    a plot effect plus an observer effect. ``penalty`` is the ridge (L2) weight on the effects:
    it makes the solution unique and shrinks estimates based on few counts towards the mean.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, got {penalty}")
    point_counts = (
        drop_null_keys(observations, [PLOT, "observer", "date"])
        .groupBy(PLOT, "observer", F.col("date").cast("date"))
        .agg(F.size(collect_species()).alias("richness"))
    )
    pairs = point_counts.groupBy(
        _node_id("plot", PLOT).alias("a"), _node_id("observer", "observer").alias("b")
    ).agg(F.count("*").alias("weight"), F.sum("richness").alias("richness"))
    pairs = materialize(pairs, "pairs")
    overall_mean = pairs.agg(F.sum("richness") / F.sum("weight")).first()[0] or 0.0

    # Build the normal equations: one per plot and one per observer, coupled by their shared counts.
    equations = (
        pairs.select(F.explode(F.array("a", "b")).alias("node"), "weight", "richness")
        .groupBy("node")
        .agg(F.sum("weight").alias("counts"), F.sum("richness").alias("richness"))
        .withColumns(
            {
                "diagonal": F.col("counts") + float(penalty),
                "target": F.col("richness") - overall_mean * F.col("counts"),
            }
        )
    )
    effects = linear_system.solve(equations, pairs, links_per_task)
    return _with_subject_and_name(equations.join(effects, "node")).select(
        "subject",
        "name",
        "counts",
        (F.col("richness") / F.col("counts")).alias("mean_richness"),
        (overall_mean + F.col("value")).alias("adjusted_richness"),
    )
