"""Compute the dashboard's KPIs and its thirteen panels.

Each takes the ``selected`` records. Pass the output of ``select_observations`` for one selection.
The output of ``match_selections`` or :func:`preaggregate_for_panels` has a ``selection_id`` and
yields results for all selections at once. Null keys are dropped, and empty groups are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.functions import bin_left_closed, category_position, distinct_where
from pointcount.operators import (
    count_by,
    drop_null_keys,
    flag_rates,
    histogram,
    most_frequent,
    order_by_category,
    row_count,
    top_n_per_group,
)
from pointcount.operators.aggregates import COUNT
from pointcount.operators.ranking import POSITION
from pointcount.plans.selections import SELECTION, preaggregate_by_selection
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    PLOT,
    SCIENTIFIC_NAME,
    STEWARDSHIP,
    UNIT,
    WATCHLIST,
)
from pointcount.vocabulary import DISTURBANCE_LEVELS, SEASONS

TEMPERATURE_BIN_WIDTH = 1
HUMIDITY_BIN_WIDTH = 5

_BIN_WIDTH = "bin_width"


def bin_observations(
    observations: DataFrame,
    temperature_width: float = TEMPERATURE_BIN_WIDTH,
    humidity_width: float = HUMIDITY_BIN_WIDTH,
) -> DataFrame:
    """Truncate dates to days and map weather readings to bin midpoints to reduce cardinality.

    Panel results are unchanged at these bin widths. The widths are stored in column metadata, and
    the histograms reject any other width.
    """
    widths = {"temperature": temperature_width, "humidity": humidity_width}
    binned = observations.withColumn("date", F.col("date").cast("date"))
    for name, width in widths.items():
        midpoint = bin_left_closed(name, width) + width / 2
        binned = binned.withColumn(name, midpoint).withMetadata(
            name, {_BIN_WIDTH: width}
        )
    return binned


def preaggregate_for_panels(
    observations: DataFrame,
    selections: DataFrame,
    columns: Sequence[str],
    **widths: float,
) -> DataFrame:
    """Pre-aggregate each selection's records for the panels that need only ``columns``.

    ``widths`` are passed to :func:`bin_observations`.
    """
    return preaggregate_by_selection(
        bin_observations(observations, **widths), selections, columns
    )


def _selection_keys(selected: DataFrame) -> list[str]:
    return [SELECTION] if SELECTION in selected.columns else []


def _count_by_selection(selected: DataFrame, *keys: str) -> DataFrame:
    return count_by(selected, [*_selection_keys(selected), *keys], keep_null_keys=False)


def _ordered_counts(
    selected: DataFrame, column: str, order: Sequence[str], position_name: str
) -> DataFrame:
    selection_keys = _selection_keys(selected)
    position = category_position(column, order, unlisted_last=True).alias(position_name)
    counts = order_by_category(
        _count_by_selection(selected, column, HABITAT), column, order, by=selection_keys
    )
    return counts.select(*selection_keys, position, column, HABITAT, COUNT)


def _histogram(selected: DataFrame, column: str, width: float) -> DataFrame:
    stored_width = selected.schema[column].metadata.get(_BIN_WIDTH, width)
    if stored_width != width:
        raise ValueError(
            f"The {column} was tallied in bins of {stored_width}, not of {width}"
        )
    return histogram(selected, column, [*_selection_keys(selected), HABITAT], width)


def kpis(selected: DataFrame, selections: DataFrame | None = None) -> DataFrame:
    """Count records and distinct species, units and watchlist species (the last by common name).

    If ``selections`` is given, selections with no matching records are included with zero counts.
    """
    metrics = selected.groupBy(*_selection_keys(selected)).agg(
        row_count(selected).alias(COUNT),
        F.count_distinct(SCIENTIFIC_NAME).alias("unique_species"),
        F.count_distinct(UNIT).alias("admin_units"),
        distinct_where(COMMON_NAME, WATCHLIST).alias("watchlist_species"),
    )
    if selections is None:
        return metrics
    return selections.select(SELECTION).join(metrics, SELECTION, "left").fillna(0)


def top_species(selected: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` species across all habitats, most frequent last."""
    return most_frequent(selected, COMMON_NAME, k, by=_selection_keys(selected))


def sex_counts(selected: DataFrame) -> DataFrame:
    """Count records by habitat and sex."""
    return _count_by_selection(selected, HABITAT, "sex")


def id_method_counts(selected: DataFrame) -> DataFrame:
    """Count records by habitat and identification method."""
    return _count_by_selection(selected, HABITAT, "id_method")


def season_counts(selected: DataFrame) -> DataFrame:
    """Count records by season and habitat across all years, spring first."""
    return _ordered_counts(selected, "season", SEASONS, "season_position")


def monthly_counts(selected: DataFrame) -> DataFrame:
    """Count records by calendar month and habitat across all years."""
    return _count_by_selection(selected, "month", HABITAT)


def daily_volume(selected: DataFrame) -> DataFrame:
    """Count records per calendar day across all habitats."""
    return _count_by_selection(
        selected.withColumn("day", F.col("date").cast("date")), "day"
    )


def unit_counts(selected: DataFrame) -> DataFrame:
    """Count records by unit and habitat, excluding unit codes with no name in the lookup table."""
    return _count_by_selection(selected, UNIT, "admin_unit_name", HABITAT)


def top_plots(selected: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` plots, ranked by distinct species count in descending order."""
    selection_keys = _selection_keys(selected)
    plot_richness = (
        drop_null_keys(selected, [PLOT])
        .groupBy(*selection_keys, PLOT, HABITAT)
        .agg(F.count_distinct(SCIENTIFIC_NAME).alias("unique_species"))
    )
    ranked = top_n_per_group(
        plot_richness, selection_keys, [F.desc("unique_species"), PLOT, HABITAT], k
    )
    return ranked.select(*selection_keys, POSITION, PLOT, HABITAT, "unique_species")


def temperature_histogram(
    selected: DataFrame, width: float = TEMPERATURE_BIN_WIDTH
) -> DataFrame:
    """Count records by habitat and temperature bin."""
    return _histogram(selected, "temperature", width)


def humidity_histogram(
    selected: DataFrame, width: float = HUMIDITY_BIN_WIDTH
) -> DataFrame:
    """Count records by habitat and humidity bin."""
    return _histogram(selected, "humidity", width)


def disturbance_counts(selected: DataFrame) -> DataFrame:
    """Count records by disturbance and habitat, mildest first; free-text values sort last."""
    return _ordered_counts(
        selected, "disturbance", DISTURBANCE_LEVELS, "severity_position"
    )


def watchlist_counts(selected: DataFrame) -> DataFrame:
    """Count records by watchlist species and habitat."""
    return _count_by_selection(selected.filter(WATCHLIST), COMMON_NAME, HABITAT)


def conservation_rates(selected: DataFrame) -> DataFrame:
    """Compute watchlist and stewardship percentages per habitat, ignoring null flags."""
    flags = {"watchlist_pct": WATCHLIST, "stewardship_pct": STEWARDSHIP}
    return flag_rates(selected, [*_selection_keys(selected), HABITAT], flags)
