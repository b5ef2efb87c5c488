"""Jobs that compute the dashboard for all saved selections or for one ad hoc selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointcount.jobs.bundles import Result, build_manifest, save_bundle
from pointcount.operators import conform, merge_aliases, tally, union_sheets
from pointcount.plans import dashboard
from pointcount.plans.dashboard import HUMIDITY_BIN_WIDTH, TEMPERATURE_BIN_WIDTH
from pointcount.plans.selections import (
    SELECTION,
    facet_options,
    match_selections,
    select_observations,
)
from pointcount.runtime import storage
from pointcount.runtime.session import run_concurrently
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    SCIENTIFIC_NAME,
    STEWARDSHIP,
    UNIT,
    WATCHLIST,
)
from pointcount.sources.tables import read_observations, read_selections, write_table

FACET_OPTIONS = "facet_options"

# Grouping columns whose combined cardinality stays low regardless of record count.
_SPECIES_COLUMNS = (UNIT, "admin_unit_name", COMMON_NAME, SCIENTIFIC_NAME, WATCHLIST)
_CATEGORY_COLUMNS = ("sex", "id_method", "disturbance", WATCHLIST, STEWARDSHIP)
_CALENDAR_COLUMNS = ("season", "month", "date")
_WEATHER_COLUMNS = ("temperature", "humidity")

# Column mappings for unpivoting all panels into one long-format table.
_LABEL_COLUMNS = "common_name sex id_method season month day admin_unit_code plot_name disturbance".split()
_POSITION_COLUMNS = ("season_position", "severity_position")
_MEASURE_COLUMNS = (
    "observations unique_species admin_units watchlist_species watchlist_pct stewardship_pct"
).split()
_LONG_KEY_SCHEMA = (
    "panel string, location_type string, label string, admin_unit_name string,"
    " bin_lo double, bin_hi double, position int"
)


def _build_panels(
    selections: DataFrame | None, temperature_width: float, humidity_width: float
) -> dict[str, Result]:
    temperature_plan = partial(dashboard.temperature_histogram, width=temperature_width)
    humidity_plan = partial(dashboard.humidity_histogram, width=humidity_width)
    return {
        "selection_kpis": Result(
            partial(dashboard.kpis, selections=selections), _SPECIES_COLUMNS
        ),
        "selection_top_species": Result(dashboard.top_species, _SPECIES_COLUMNS),
        "selection_sex_counts": Result(dashboard.sex_counts, _CATEGORY_COLUMNS),
        "selection_id_method_counts": Result(
            dashboard.id_method_counts, _CATEGORY_COLUMNS
        ),
        "selection_season_counts": Result(dashboard.season_counts, _CALENDAR_COLUMNS),
        "selection_monthly_counts": Result(dashboard.monthly_counts, _CALENDAR_COLUMNS),
        "selection_daily_volume": Result(dashboard.daily_volume, _CALENDAR_COLUMNS),
        "selection_unit_counts": Result(dashboard.unit_counts, _SPECIES_COLUMNS),
        "selection_top_plots": Result(dashboard.top_plots, total=None),
        "selection_temperature_histogram": Result(temperature_plan, _WEATHER_COLUMNS),
        "selection_humidity_histogram": Result(humidity_plan, _WEATHER_COLUMNS),
        "selection_disturbance_counts": Result(
            dashboard.disturbance_counts, _CATEGORY_COLUMNS
        ),
        "selection_watchlist_counts": Result(
            dashboard.watchlist_counts, _SPECIES_COLUMNS
        ),
        "selection_conservation_rates": Result(
            dashboard.conservation_rates, _CATEGORY_COLUMNS, None
        ),
    }


def refresh_dashboard(
    spark: SparkSession,
    table: str,
    selections: str,
    output: str,
    temperature_width: float = TEMPERATURE_BIN_WIDTH,
    humidity_width: float = HUMIDITY_BIN_WIDTH,
) -> DataFrame:
    """Write the filter options and all panels to ``output`` and return a per-selection manifest.

    Each panel is one dataset with a ``selection_id`` column. Its files are sorted by that column,
    so a reader that filters on it skips the row groups of other selections.
    """
    observations = read_observations(spark, table)
    filters = read_selections(spark, selections)
    widths = {"temperature_width": temperature_width, "humidity_width": humidity_width}
    panels = _build_panels(filters, **widths)

    def aggregate_counts(columns: Sequence[str]) -> DataFrame:
        preaggregated = dashboard.preaggregate_for_panels(
            observations, filters, columns, **widths
        )
        return tally(preaggregated, [SELECTION, HABITAT, *columns])

    def save_panels() -> dict[str, DataFrame]:
        matched = match_selections(observations, filters)
        return save_bundle(
            matched, panels, output, sort_by=[SELECTION], make_tally=aggregate_counts
        )

    def save_facet_options() -> None:
        write_table(facet_options(observations), storage.join(output, FACET_OPTIONS))

    saved, _ = run_concurrently(spark, [save_panels, save_facet_options])
    return build_manifest(saved, panels, filters.select(SELECTION)).withColumnRenamed(
        "name", "panel"
    )


def _unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
    """Unpivot a panel to long format, with one row per measure value."""
    key_schema = StructType.fromDDL(_LONG_KEY_SCHEMA)
    renamed = merge_aliases(
        merge_aliases(panel, "label", _LABEL_COLUMNS), "position", _POSITION_COLUMNS
    )
    measures = [
        F.col(column).cast("double")
        for column in _MEASURE_COLUMNS
        if column in panel.columns
    ]
    wide_df = conform(renamed.withColumn("panel", F.lit(name)), key_schema).select(
        *key_schema.names, *measures
    )
    return wide_df.unpivot(key_schema.names, None, "measure", "value")


def explore_selection(
    spark: SparkSession,
    table: str,
    output: str,
    temperature_width: float = TEMPERATURE_BIN_WIDTH,
    humidity_width: float = HUMIDITY_BIN_WIDTH,
    **selection,
) -> DataFrame:
    """Write the KPIs and all dashboard panels for one selection to ``output``.

    Additional keyword arguments are the five filters of ``select_observations``. Returns the saved
    results as one long-format table, with one row per ``measure`` for each row of each ``panel``.
    """
    selected = select_observations(read_observations(spark, table), **selection)
    binned = dashboard.bin_observations(selected, temperature_width, humidity_width)
    panels = _build_panels(None, temperature_width, humidity_width)
    saved = save_bundle(
        binned, panels, output, make_tally=lambda keys: tally(binned, [HABITAT, *keys])
    )
    return union_sheets(_unpivot_panel(name, panel) for name, panel in saved.items())
