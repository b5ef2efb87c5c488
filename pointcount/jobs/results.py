"""Jobs that save the standard analyses, chart tables and diversity sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.functions import category_position
from pointcount.jobs.bundles import Result, build_manifest, save_bundle
from pointcount.plans import analyses, charts, sketches, species
from pointcount.runtime.session import default_settings
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    SCIENTIFIC_NAME,
    STEWARDSHIP,
    UNIT,
    WATCHLIST,
)
from pointcount.sources.tables import read_observations, write_table

# Grouping columns whose combined cardinality stays low regardless of row count.
_CATEGORY_COLUMNS = (
    HABITAT,
    "id_method",
    "sex",
    "disturbance",
    "distance",
    "flyover_observed",
)
_CALENDAR_COLUMNS = (HABITAT, "year", "season", "month", "month_name")
_SPECIES_COLUMNS = (HABITAT, COMMON_NAME, SCIENTIFIC_NAME, WATCHLIST)
_SPECIES_BY_VISIT_COLUMNS = (
    *_SPECIES_COLUMNS,
    STEWARDSHIP,
    "visit",
    UNIT,
    "admin_unit_name",
)
_CHART_AXES = (HABITAT, UNIT, "season", "id_method", "disturbance", "distance")

_BOTH_HABITATS = "forest + grassland"

ANALYSES = {
    "diversity_by_habitat": Result(
        analyses.diversity_by_habitat, total="total_observations"
    ),
    "top_species_by_habitat": Result(
        analyses.top_species_by_habitat, _SPECIES_BY_VISIT_COLUMNS
    ),
    "admin_unit_hotspots": Result(
        analyses.admin_unit_hotspots, _SPECIES_BY_VISIT_COLUMNS
    ),
    "seasonal_trends": Result(analyses.seasonal_trends, _CALENDAR_COLUMNS),
    "monthly_trends": Result(analyses.monthly_trends, _CALENDAR_COLUMNS),
    "id_method_patterns": Result(analyses.id_method_patterns, _CATEGORY_COLUMNS),
    "sex_ratio": Result(analyses.sex_ratio, _CATEGORY_COLUMNS),
    "env_conditions_summary": Result(analyses.env_conditions_summary, total=None),
    "disturbance_effect": Result(analyses.disturbance_effect, _CATEGORY_COLUMNS),
    "distance_distribution": Result(analyses.distance_distribution, _CATEGORY_COLUMNS),
    "flyover_frequency": Result(analyses.flyover_frequency, _CATEGORY_COLUMNS),
    "observer_activity": Result(analyses.observer_activity),
    "watchlist_species": Result(analyses.watchlist_species, _SPECIES_BY_VISIT_COLUMNS),
    "conservation_summary": Result(
        analyses.conservation_summary, _SPECIES_BY_VISIT_COLUMNS, "total_obs"
    ),
    "visit_patterns": Result(analyses.visit_patterns, _SPECIES_BY_VISIT_COLUMNS),
    "plot_level_diversity": Result(analyses.plot_level_diversity),
}

CHARTS = {
    "habitat_overview": Result(charts.habitat_overview, _SPECIES_COLUMNS),
    "top_species_panels": Result(charts.top_species_panels, _SPECIES_COLUMNS),
    "season_crosstab": Result(charts.season_crosstab, _CHART_AXES, _BOTH_HABITATS),
    "unit_ranking": Result(charts.unit_ranking, _CHART_AXES),
    "id_method_crosstab": Result(
        charts.id_method_crosstab, _CHART_AXES, _BOTH_HABITATS
    ),
    "temperature_crosstab": Result(charts.temperature_crosstab, total=_BOTH_HABITATS),
    "disturbance_crosstab": Result(
        charts.disturbance_crosstab, _CHART_AXES, _BOTH_HABITATS
    ),
    "watchlist_ranking": Result(charts.watchlist_ranking, _SPECIES_COLUMNS),
    "distance_crosstab": Result(charts.distance_crosstab, _CHART_AXES, _BOTH_HABITATS),
    "observer_crosstab": Result(charts.observer_crosstab, total=_BOTH_HABITATS),
}

# Avoid Spark's sort-based fallback above 128 sketches per task. This limit uses at most 512 MB.
_SKETCH_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


def run_analyses(
    spark: SparkSession, table: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Save the sixteen analyses of a clean table under ``output`` and return their manifest."""
    saved = save_bundle(read_observations(spark, table), ANALYSES, output, file_format)
    return build_manifest(saved, ANALYSES).withColumnRenamed("name", "result_name")


def build_chart_tables(
    spark: SparkSession, table: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Save the ten chart tables for a clean table under ``output`` and return their manifest."""
    saved = save_bundle(read_observations(spark, table), CHARTS, output, file_format)
    chart_number = category_position("name", list(CHARTS)).alias("chart_number")
    return (
        build_manifest(saved, CHARTS)
        .select(chart_number, "*")
        .withColumnRenamed("name", "chart_name")
    )


def build_diversity_rollup(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Save one sketch per habitat, unit and year, and estimate every rollup level from them."""
    with default_settings(spark, _SKETCH_SETTINGS):
        sketches_df = write_table(
            sketches.diversity_sketches(read_observations(spark, table)), output
        )
    return sketches.diversity_rollup(sketches_df)


def build_species_checklist(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write each species' current names, codes and conservation status to ``output``."""
    return write_table(species.checklist(read_observations(spark, table)), output)
