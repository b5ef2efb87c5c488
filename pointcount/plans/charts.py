"""Build the ten tables behind the report's charts, independent of any plotting tool.

Rows with a null key are dropped because they have no label to plot. Crosstabs always have one
count column per habitat, even if that habitat has no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pointcount.functions import bin_right_closed, group_label
from pointcount.operators import (
    align_categories,
    count_by,
    crosstab,
    distinct_by,
    drop_null_keys,
    filter_in,
    most_frequent,
    number_rows,
)
from pointcount.operators.aggregates import COUNT
from pointcount.operators.ranking import POSITION
from pointcount.schema import COMMON_NAME, HABITAT, SCIENTIFIC_NAME, UNIT, WATCHLIST
from pointcount.vocabulary import (
    DISTANCE_BANDS,
    DISTURBANCE_LEVELS,
    HABITATS,
    SEASONS,
    TEMPERATURE_EDGES,
)


def _crosstab_by_habitat(observations: DataFrame, *row_keys: str) -> DataFrame:
    return crosstab(drop_null_keys(observations, row_keys), row_keys, HABITAT, HABITATS)


def _build_labelled_bars(observations: DataFrame, column: str) -> DataFrame:
    counts = count_by(observations, [column, HABITAT], keep_null_keys=False)
    ranked = number_rows(counts, [COUNT, column, HABITAT])
    label = group_label(column, HABITAT).alias("label")
    return ranked.select(POSITION, column, HABITAT, COUNT, label)


def habitat_overview(observations: DataFrame) -> DataFrame:
    """Count records and distinct species per habitat."""
    habitat_counts = distinct_by(
        observations, [HABITAT], {"unique_species": SCIENTIFIC_NAME}
    )
    return habitat_counts.orderBy(HABITAT)


def top_species_panels(observations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` species for forest and for grassland, most frequent last."""
    return most_frequent(
        filter_in(observations, HABITAT, HABITATS), COMMON_NAME, n, by=[HABITAT]
    )


def season_crosstab(observations: DataFrame) -> DataFrame:
    """Count records by season in calendar order, omitting seasons with no records."""
    counts = _crosstab_by_habitat(observations, "season")
    return align_categories(counts, "season", SEASONS, keep_absent=False)


def unit_ranking(observations: DataFrame) -> DataFrame:
    """Return labelled record counts per unit and habitat, ranked in ascending order."""
    return _build_labelled_bars(observations, UNIT)


def id_method_crosstab(observations: DataFrame) -> DataFrame:
    """Count records by identification method."""
    return _crosstab_by_habitat(observations, "id_method").orderBy("id_method")


def temperature_crosstab(
    observations: DataFrame, edges: Sequence[float] = TEMPERATURE_EDGES
) -> DataFrame:
    """Count records by temperature bin ``(bin_lo, bin_hi]``, excluding out-of-range readings."""
    binned = observations.withColumn("bin", bin_right_closed("temperature", edges))
    return (
        _crosstab_by_habitat(binned, "bin")
        .select("bin.*", "*")
        .drop("bin")
        .orderBy("bin_lo")
    )


def disturbance_crosstab(observations: DataFrame) -> DataFrame:
    """Count records by disturbance, mildest first; levels with no records have null counts."""
    counts = _crosstab_by_habitat(observations, "disturbance")
    return align_categories(counts, "disturbance", DISTURBANCE_LEVELS, keep_absent=True)


def watchlist_ranking(observations: DataFrame) -> DataFrame:
    """Return labelled counts per watchlist species and habitat, ranked in ascending order."""
    return _build_labelled_bars(observations.filter(WATCHLIST), COMMON_NAME)


def distance_crosstab(observations: DataFrame) -> DataFrame:
    """Count records by distance band, nearest first; bands with no records have null counts."""
    counts = _crosstab_by_habitat(observations, "distance")
    return align_categories(counts, "distance", DISTANCE_BANDS, keep_absent=True)


def observer_crosstab(observations: DataFrame) -> DataFrame:
    """Count records by observer."""
    return _crosstab_by_habitat(observations, "observer").orderBy("observer")
