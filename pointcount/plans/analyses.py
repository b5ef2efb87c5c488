"""The sixteen standard analyses of the cleaned observations table.

Each record is one bird, so abundance is a row count; richness counts distinct scientific names.
Unless stated otherwise, null keys form their own group so that counts sum to the table total.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.operators import (
    count_by,
    distinct_by,
    drop_null_keys,
    flag_counts,
    numeric_summary,
    top_k,
    top_n_per_group,
)
from pointcount.operators.aggregates import COUNT
from pointcount.operators.ranking import POSITION
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    PLOT,
    SCIENTIFIC_NAME,
    STEWARDSHIP,
    UNIT,
    WATCHLIST,
)

_VIEW_LOCK = threading.Lock()


def _count_by_habitat(observations: DataFrame, column: str) -> DataFrame:
    return count_by(observations, [HABITAT, column]).orderBy(
        HABITAT, F.desc(COUNT), column
    )


def diversity_by_habitat(observations: DataFrame) -> DataFrame:
    """Count records and distinct species, units and observers per habitat."""
    distinct_cols = {
        "unique_species": SCIENTIFIC_NAME,
        "admin_units": UNIT,
        "observers": "observer",
    }
    counts = distinct_by(observations, [HABITAT], distinct_cols)
    return counts.withColumnRenamed(COUNT, "total_observations")


def top_species_by_habitat(observations: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recorded common names per habitat, breaking ties by name."""
    counts = count_by(observations, [HABITAT, COMMON_NAME])
    top_species = top_n_per_group(counts, [HABITAT], [F.desc(COUNT), COMMON_NAME], n)
    return top_species.orderBy(HABITAT, POSITION).drop(POSITION)


def admin_unit_hotspots(observations: DataFrame) -> DataFrame:
    """Count records and species per unit and habitat, sorted by descending record count."""
    keys = [UNIT, "admin_unit_name", HABITAT]
    units = distinct_by(observations, keys, {"species_count": SCIENTIFIC_NAME})
    return units.orderBy(F.desc(COUNT), *keys)


def seasonal_trends(observations: DataFrame) -> DataFrame:
    """Count records per habitat, reported year and season; seasons are sorted alphabetically."""
    return count_by(observations, [HABITAT, "year", "season"]).orderBy(
        "year", "season", HABITAT
    )


def monthly_trends(observations: DataFrame) -> DataFrame:
    """Count records per habitat and calendar month across all years."""
    return count_by(observations, [HABITAT, "month_name", "month"]).orderBy(
        "month", HABITAT
    )


def id_method_patterns(observations: DataFrame) -> DataFrame:
    """Count records per habitat and identification method, excluding null methods."""
    return _count_by_habitat(drop_null_keys(observations, ["id_method"]), "id_method")


def sex_ratio(observations: DataFrame) -> DataFrame:
    """Return record counts (not ratios) per habitat and sex, including unsexed birds."""
    return _count_by_habitat(observations, "sex")


def env_conditions_summary(observations: DataFrame) -> DataFrame:
    """Summarise temperature and humidity per habitat, rounded to one decimal place.

    Averages are computed over records, not visits.
    """
    summary = numeric_summary(
        observations, [HABITAT], {"temp": "temperature", "humidity": "humidity"}
    )
    metrics = ("avg_temp", "avg_humidity", "min_temp", "max_temp")
    return summary.select(HABITAT, *(F.round(name, 1).alias(name) for name in metrics))


def disturbance_effect(observations: DataFrame) -> DataFrame:
    """Count records per habitat and disturbance level, excluding null levels."""
    return _count_by_habitat(
        drop_null_keys(observations, ["disturbance"]), "disturbance"
    )


def distance_distribution(observations: DataFrame) -> DataFrame:
    """Count records per habitat and distance from the observer."""
    return _count_by_habitat(observations, "distance")


def flyover_frequency(observations: DataFrame) -> DataFrame:
    """Count records per habitat and flyover flag (true, false or null)."""
    return count_by(observations, [HABITAT, "flyover_observed"])


def observer_activity(observations: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` observer-habitat pairs by record count, with their species counts."""
    keys = ["observer", HABITAT]
    pairs = distinct_by(observations, keys, {"species_seen": SCIENTIFIC_NAME})
    return top_k(pairs, [F.desc(COUNT), *keys], k)


def watchlist_species(observations: DataFrame) -> DataFrame:
    """Count the records made while a species was on the watchlist, per habitat and species."""
    keys = [HABITAT, COMMON_NAME, SCIENTIFIC_NAME]
    return count_by(observations.filter(WATCHLIST), keys).orderBy(F.desc(COUNT), *keys)


def conservation_summary(observations: DataFrame) -> DataFrame:
    """Count watchlist, stewardship and total records per habitat."""
    flags = {"watchlist_obs": WATCHLIST, "stewardship_obs": STEWARDSHIP}
    return flag_counts(observations, [HABITAT], flags).withColumnRenamed(
        COUNT, "total_obs"
    )


def visit_patterns(observations: DataFrame) -> DataFrame:
    """Count records and species per habitat and visit number; counts are not cumulative."""
    visits = distinct_by(
        observations, [HABITAT, "visit"], {"unique_species": SCIENTIFIC_NAME}
    )
    return visits.orderBy(HABITAT, "visit")


def plot_level_diversity(observations: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` plots by distinct species count."""
    plots = distinct_by(
        observations, [PLOT, HABITAT], {"unique_species": SCIENTIFIC_NAME}
    )
    return top_k(plots, [F.desc("unique_species"), PLOT, HABITAT], k)


def query(
    observations: DataFrame,
    statement: str,
    table_name: str = "observation_archive",
    parameters: dict | None = None,
) -> DataFrame:
    """Run an ad hoc Spark SQL ``statement`` with ``observations`` registered as ``table_name``.

    ``parameters`` are bound to the statement's ``:name`` markers. The temporary view stays
    registered in the session after the call.
    """
    with _VIEW_LOCK:
        observations.createOrReplaceTempView(table_name)
        return observations.sparkSession.sql(statement, args=parameters)
