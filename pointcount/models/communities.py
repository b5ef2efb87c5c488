"""Grouping plots into bird communities by k-means over their species composition."""

from __future__ import annotations

from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pointcount.operators import count_by, enrich, number_rows
from pointcount.operators.aggregates import COUNT
from pointcount.operators.ranking import POSITION
from pointcount.runtime.scratch import materialize
from pointcount.runtime.session import run_concurrently
from pointcount.schema import HABITAT, PLOT, SCIENTIFIC_NAME

MAX_STEPS = 50

# No division is returned in which a larger share of the plots is nearer to another community.
MAX_MISPLACED = 0.05

# Centres count as settled once none of them moves further than this.
SETTLED = 1e-3

# Communities are rearranged only to save at least this share of the squared distances.
WORTHWHILE_GAIN = 0.05

# Below this squared distance, a profile differs from its centre by rounding only.
_SAME_PROFILE = 1e-15


class _Division(NamedTuple):
    plots: DataFrame
    sizes: list[int]
    means: np.ndarray
    movement: float


def _profiles(observations: DataFrame) -> DataFrame:
    """Per plot and habitat: its species' ``places`` and ``shares``, and both as ``features``."""
    counts = count_by(
        observations, [PLOT, HABITAT, SCIENTIFIC_NAME], keep_null_keys=False
    )
    species = number_rows(counts.select(SCIENTIFIC_NAME).distinct(), [SCIENTIFIC_NAME])
    entry = F.struct((F.col(POSITION) - 1).alias("place"), F.col(COUNT).alias("birds"))
    profiles = (
        enrich(counts, species, SCIENTIFIC_NAME)
        .groupBy(PLOT, HABITAT)
        .agg(
            F.sum(COUNT).alias(COUNT),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .withColumns(
            {
                "places": F.col("entries.place"),
                "shares": F.transform(
                    "entries.birds", lambda birds: birds / F.col(COUNT)
                ),
            }
        )
        .drop("entries")
    )
    # Stored in the layout of a sparse vector, a struct reads back as one without any Python.
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(species.count()).alias("size"),
        F.col("places").alias("indices"),
        F.col("shares").alias("values"),
    )
    schema = StructType([*profiles.schema, StructField("features", VectorUDT())])
    return materialize(
        profiles.withColumn("features", sparse), "profiles", read_as=schema
    )


def _fit(profiles: DataFrame, k: int, seed: int) -> tuple[float, np.ndarray]:
    model = KMeans(k=k, seed=seed, maxIter=MAX_STEPS, tol=SETTLED).fit(
        profiles.select("features")
    )
    return model.summary.trainingCost, np.array(model.clusterCenters())


def _squared_distances(centres: np.ndarray) -> Column:
    """From a profile to each centre, at a cost that follows the plot's own species only."""
    table = F.from_json(F.lit(str(centres.tolist())), "array<array<double>>")

    def to_centre(centre: Column, squared_length: Column) -> Column:
        terms = F.zip_with(
            "places", "shares", lambda at, share: share * (share - 2 * centre[at])
        )
        return F.aggregate(terms, squared_length, lambda total, term: total + term)

    return F.zip_with(table, F.lit((centres**2).sum(axis=1).tolist()), to_centre)


def _assign(profiles: DataFrame, centres: np.ndarray) -> _Division:
    """Put each profile with its nearest centre and measure it against that group's exact mean."""
    nearest = F.array_position("gaps", F.array_min("gaps")).cast("int") - 1
    assigned = profiles.withColumn("gaps", _squared_distances(centres)).withColumn(
        "near", nearest
    )
    groups = assigned.groupBy("near").agg(
        F.count("*"), Summarizer.mean(F.col("features"))
    )
    in_use, sizes, vectors = map(list, zip(*sorted(groups.collect()), strict=True))
    means = np.array([vector.toArray() for vector in vectors])
    community = F.array_position(F.lit(in_use), F.col("near")).cast("int") - 1
    gap = _squared_distances(means)[F.col("community")]
    plots = assigned.withColumn("community", community).withColumn("gap", gap)
    return _Division(
        plots, sizes, means, np.linalg.norm(means - centres[in_use], axis=1).max()
    )


def _with_room_for_one_more(division: _Division, k: int) -> tuple[float, np.ndarray]:
    """Fewer than ``k`` centres, and what merging two communities to get there adds to the cost."""
    sizes, means = division.sizes, division.means
    if len(means) < k:
        return 0.0, means
    cost, i, j = min(
        (
            sizes[i]
            * sizes[j]
            / (sizes[i] + sizes[j])
            * np.sum((means[i] - means[j]) ** 2),
            i,
            j,
        )
        for i, j in combinations(range(k), 2)
    )
    merged = np.average(means[[i, j]], axis=0, weights=[sizes[i], sizes[j]])
    return cost, np.vstack([np.delete(means, [i, j], axis=0), merged])


def _misplaced_share(division: _Division) -> float:
    nearest = F.array_min(_squared_distances(division.means))
    return division.plots.agg(F.avg((nearest < F.col("gap")).cast("int"))).first()[0]


def _settle(profiles: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """Improve a division until its means stand still and no single profile is badly served.

    k-means can leave a community empty, or spend two on one cloud of plots while an unusual plot
    has none. That plot then founds a community, if need be in place of the two most alike.
    """
    for _ in range(MAX_STEPS):
        division = _assign(profiles, centres)
        centres = division.means
        if division.movement > SETTLED or _misplaced_share(division) > MAX_MISPLACED:
            continue
        fit = division.plots.agg(
            F.sum("gap"), F.max("gap"), F.max_by("features", "gap")
        )
        total, worst_gap, worst_profile = fit.first()
        price, others = _with_room_for_one_more(division, k)
        worthwhile = WORTHWHILE_GAIN * total if len(centres) == k else 0.0
        if worst_gap - price <= worthwhile + _SAME_PROFILE:
            return division.plots
        centres = np.vstack([others, worst_profile.toArray()])
    if len(division.means) < k or _misplaced_share(division) > MAX_MISPLACED:
        raise RuntimeError(f"The communities did not settle in {MAX_STEPS} steps")
    return division.plots


def plot_communities(
    observations: DataFrame, k: int = 6, restarts: int = 3
) -> DataFrame:
    """Each plot's ``community``, from 0, and its ``distance`` from that community's mean profile.

    A profile is each species' share of the plot's records. The best of ``restarts`` k-means runs
    is kept; only their centres, one value per species, ever leave the executors.
    """
    profiles = _profiles(observations)
    if profiles.isEmpty():
        measured = profiles.withColumns({"community": F.lit(0), "gap": F.lit(0.0)})
    else:
        runs = [partial(_fit, profiles, k, seed) for seed in range(restarts)]
        _, centres = min(
            run_concurrently(profiles.sparkSession, runs), key=lambda run: run[0]
        )
        measured = _settle(profiles, centres, k)
    distance = F.when(F.col("gap") > _SAME_PROFILE, F.sqrt("gap")).otherwise(0.0)
    return measured.select(
        PLOT, HABITAT, COUNT, "community", distance.alias("distance")
    )
