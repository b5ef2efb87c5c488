"""Query entry points that build each result table from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.operators import select_from_distinct
from pointcount.plans import (
    analyses,
    audits,
    charts,
    dashboard,
    effort,
    findings,
    intervals,
    merging,
    selections,
    species,
)
from pointcount.plans.cleaning import clean_observations, union_sources
from pointcount.plans.sketches import weather_quantiles
from pointcount.schema import COMMON_NAME, SCIENTIFIC_NAME, STEWARDSHIP
from pointcount.sources import sheet_files, workbooks
from pointcount.sources.data_folder import DataFolder, read_archive
from pointcount.sources.tables import read_selections, read_sheets, read_units

# Example ad hoc query: detections by point count interval, excluding flyovers.
DETECTION_TIMING_STATEMENT = """
    SELECT location_type,
           interval_length,
           count(*) AS observations,
           count(DISTINCT scientific_name) AS unique_species,
           count_if(initial_three_min_cnt) AS early_obs,
           avg(observation_duration_min) AS avg_duration_min
    FROM observation_archive
    WHERE flyover_observed IS NOT TRUE
    GROUP BY location_type, interval_length
"""


def _read_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sources(read_sheets(spark, DataFolder(data_dir).sheets))


def _read_saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_selections(spark, DataFolder(data_dir).selections)


def _read_matched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match selections without pre-aggregating, for high-cardinality keys such as plot or day."""
    return selections.match_selections(
        read_archive(spark, data_dir), _read_saved_selections(spark, data_dir)
    )


def _read_preaggregated_observations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return dashboard.preaggregate_for_panels(
        read_archive(spark, data_dir), _read_saved_selections(spark, data_dir), columns
    )


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets in each delivered workbook and flag corrupt files."""
    files = workbooks.scan_workbook_deliveries(spark, DataFolder(data_dir).workbooks)
    return workbooks.workbook_inventory(files)


def validate_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unknown columns in each delivered CSV sheet."""
    files = sheet_files.read_sheet_deliveries(spark, DataFolder(data_dir).sheet_files)
    return sheet_files.validate_sheet_headers(files)


def duplicates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates in each habitat's sheets."""
    return audits.duplicates_by_source(_read_raw_observations(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column in the deduplicated sheets."""
    return audits.missing_profile(_read_raw_observations(spark, data_dir))


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range weather readings in the sheets."""
    return audits.out_of_range_readings(_read_raw_observations(spark, data_dir))


def date_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable dates and times per sheet."""
    return audits.date_time_audit(_read_raw_observations(spark, data_dir))


def unit_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and mismatched unit codes in the sheets."""
    units = read_units(spark, DataFolder(data_dir).units)
    return audits.unit_code_audit(_read_raw_observations(spark, data_dir), units)


def lookalike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential duplicates among the cleaned sheet rows, per habitat and unit."""
    units = read_units(spark, DataFolder(data_dir).units)
    return audits.lookalike_rows(
        clean_observations(_read_raw_observations(spark, data_dir), units)
    )


def reentered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived visits that merging the sheets would replace."""
    incoming = select_from_distinct(
        _read_raw_observations(spark, data_dir), merging.VISIT_KEY
    )
    return merging.reentered_visits(read_archive(spark, data_dir), incoming)


def species_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common and scientific names that do not map one-to-one."""
    return audits.species_name_conflicts(read_archive(spark, data_dir))


def diversity_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, species, units and observers per habitat."""
    return analyses.diversity_by_habitat(read_archive(spark, data_dir))


def top_species_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 species by record count in each habitat."""
    return analyses.top_species_by_habitat(read_archive(spark, data_dir))


def admin_unit_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and species per unit and habitat."""
    return analyses.admin_unit_hotspots(read_archive(spark, data_dir))


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per habitat, year and season."""
    return analyses.seasonal_trends(read_archive(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per habitat and calendar month."""
    return analyses.monthly_trends(read_archive(spark, data_dir))


def id_method_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize identification methods in each habitat."""
    return analyses.id_method_patterns(read_archive(spark, data_dir))


def sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by sex in each habitat."""
    return analyses.sex_ratio(read_archive(spark, data_dir))


def env_conditions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature and humidity in each habitat."""
    return analyses.env_conditions_summary(read_archive(spark, data_dir))


def disturbance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by disturbance level in each habitat."""
    return analyses.disturbance_effect(read_archive(spark, data_dir))


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by distance in each habitat."""
    return analyses.distance_distribution(read_archive(spark, data_dir))


def flyover_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flyover and non-flyover records in each habitat."""
    return analyses.flyover_frequency(read_archive(spark, data_dir))


def observer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most active observer-habitat pairs."""
    return analyses.observer_activity(read_archive(spark, data_dir))


def watchlist_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist species in each habitat."""
    return analyses.watchlist_species(read_archive(spark, data_dir))


def conservation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize watchlist and stewardship records per habitat."""
    return analyses.conservation_summary(read_archive(spark, data_dir))


def visit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and species per habitat and visit number."""
    return analyses.visit_patterns(read_archive(spark, data_dir))


def plot_level_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 plots by species count."""
    return analyses.plot_level_diversity(read_archive(spark, data_dir))


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = DETECTION_TIMING_STATEMENT
) -> DataFrame:
    """The result of a SQL statement over the table ``observation_archive``."""
    return analyses.query(read_archive(spark, data_dir), statement)


def habitat_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for record and species counts by habitat."""
    return charts.habitat_overview(read_archive(spark, data_dir))


def top_species_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top 10 species in each habitat."""
    return charts.top_species_panels(read_archive(spark, data_dir))


def season_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data as a crosstab of season by habitat."""
    return charts.season_crosstab(read_archive(spark, data_dir))


def unit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for record counts per unit and habitat."""
    return charts.unit_ranking(read_archive(spark, data_dir))


def id_method_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data as a crosstab of identification method by habitat."""
    return charts.id_method_crosstab(read_archive(spark, data_dir))


def temperature_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data as a crosstab of temperature range by habitat."""
    return charts.temperature_crosstab(read_archive(spark, data_dir))


def disturbance_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data as a crosstab of disturbance level by habitat."""
    return charts.disturbance_crosstab(read_archive(spark, data_dir))


def watchlist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for record counts per watchlist species and habitat."""
    return charts.watchlist_ranking(read_archive(spark, data_dir))


def distance_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data as a crosstab of distance band by habitat."""
    return charts.distance_crosstab(read_archive(spark, data_dir))


def observer_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data as a crosstab of observer by habitat."""
    return charts.observer_crosstab(read_archive(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each dashboard filter."""
    return selections.facet_options(read_archive(spark, data_dir))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, species, units and watchlist species for each saved selection."""
    selected = _read_preaggregated_observations(
        spark, data_dir, COMMON_NAME, SCIENTIFIC_NAME
    )
    return dashboard.kpis(selected, _read_saved_selections(spark, data_dir))


def selection_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 species by record count for each saved selection."""
    return dashboard.top_species(
        _read_preaggregated_observations(spark, data_dir, COMMON_NAME)
    )


def selection_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by habitat and sex for each saved selection."""
    return dashboard.sex_counts(
        _read_preaggregated_observations(spark, data_dir, "sex")
    )


def selection_id_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by habitat and identification method for each saved selection."""
    return dashboard.id_method_counts(
        _read_preaggregated_observations(spark, data_dir, "id_method")
    )


def selection_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by season and habitat for each saved selection."""
    return dashboard.season_counts(_read_preaggregated_observations(spark, data_dir))


def selection_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by month and habitat for each saved selection."""
    return dashboard.monthly_counts(
        _read_preaggregated_observations(spark, data_dir, "month")
    )


def selection_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day for each saved selection."""
    return dashboard.daily_volume(_read_matched_observations(spark, data_dir))


def selection_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by unit name and habitat for each saved selection."""
    return dashboard.unit_counts(
        _read_preaggregated_observations(spark, data_dir, "admin_unit_name")
    )


def selection_top_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 plots by species count for each saved selection."""
    return dashboard.top_plots(_read_matched_observations(spark, data_dir))


def selection_temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temperature histogram for each saved selection."""
    return dashboard.temperature_histogram(
        _read_preaggregated_observations(spark, data_dir, "temperature")
    )


def selection_humidity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a humidity histogram for each saved selection."""
    return dashboard.humidity_histogram(
        _read_preaggregated_observations(spark, data_dir, "humidity")
    )


def selection_disturbance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by disturbance level and habitat for each saved selection."""
    return dashboard.disturbance_counts(
        _read_preaggregated_observations(spark, data_dir, "disturbance")
    )


def selection_watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlist species records by habitat for each saved selection."""
    return dashboard.watchlist_counts(
        _read_preaggregated_observations(spark, data_dir, COMMON_NAME)
    )


def selection_conservation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of watchlist and stewardship records for each saved selection."""
    return dashboard.conservation_rates(
        _read_preaggregated_observations(spark, data_dir, STEWARDSHIP)
    )


def survey_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by the records."""
    return findings.survey_window(read_archive(spark, data_dir))


def top_species_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which species rank in the top 10 of both habitats and which in only one."""
    return findings.top_species_overlap(read_archive(spark, data_dir))


def group_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top unit, observer and watchlist species in each habitat."""
    return findings.group_leaders(read_archive(spark, data_dir))


def top_units_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each habitat's records that come from its top two units."""
    return findings.top_units_share(read_archive(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identification method and disturbance level shares by habitat."""
    return findings.category_shares(read_archive(spark, data_dir))


def habitat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units and observers that cover both habitats or only one."""
    return findings.habitat_coverage(read_archive(spark, data_dir))


def paired_habitat_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest and grassland species within units that have both habitats."""
    return findings.paired_habitat_comparison(read_archive(spark, data_dir))


def watchlist_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two units by record count for each watchlist species."""
    return findings.watchlist_strongholds(read_archive(spark, data_dir))


def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations to one row per plot, habitat and day."""
    return effort.survey_table(read_archive(spark, data_dir))


def disturbance_per_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bird and species counts per survey at each disturbance level."""
    return effort.disturbance_per_survey(read_archive(spark, data_dir))


def species_habitat_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each species' affinity for forest or grassland."""
    return effort.species_habitat_affinity(read_archive(spark, data_dir))


def species_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which species are increasing or declining across years."""
    return effort.species_yearly_trends(read_archive(spark, data_dir))


def species_accumulation_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new species detected on each successive visit."""
    return effort.species_accumulation_by_visit(read_archive(spark, data_dir))


def plot_species_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report species gains and losses between years for each plot."""
    return effort.plot_species_turnover(read_archive(spark, data_dir))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate temperature and humidity percentiles per unit and habitat."""
    return weather_quantiles(read_archive(spark, data_dir))


def equal_effort_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected species richness per habitat and unit at equal sample sizes."""
    return species.equal_effort_richness(read_archive(spark, data_dir))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for species pairs recorded in the same survey."""
    return species.cooccurrence(read_archive(spark, data_dir))


def habitat_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences between grassland and forest surveys, with 95% confidence intervals."""
    return intervals.habitat_difference_intervals(read_archive(spark, data_dir))
