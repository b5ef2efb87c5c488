"""Compute metrics normalized by survey effort.

A habitat with more plots yields more records regardless of bird abundance, so comparisons are
made per *survey*: the records of one plot and habitat on one calendar day.

Records are partially aggregated into species sets before the shuffle. The size of each set is
bounded by the total number of species, regardless of the record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions import category_position, within_range
from pointcount.operators import drop_null_keys, filter_in
from pointcount.operators.aggregates import COUNT
from pointcount.plans.findings import value_for_habitat
from pointcount.schema import HABITAT, PLOT, SCIENTIFIC_NAME, WATCHLIST
from pointcount.vocabulary import DISTURBANCE_LEVELS, HABITATS, PLAUSIBLE_RANGES

SURVEY_KEY = (PLOT, HABITAT, "day")
PLOT_SEASON_KEY = (PLOT, HABITAT, "year")


def filter_survey_records(observations: DataFrame) -> DataFrame:
    """Keep records with a non-null plot, habitat and date, and add the survey ``day``."""
    valid_records = drop_null_keys(observations, [PLOT, HABITAT, "date"])
    return valid_records.withColumn("day", F.col("date").cast("date"))


def collect_species() -> Column:
    """Return an aggregate that collects the distinct non-null scientific names."""
    return F.collect_set(SCIENTIFIC_NAME)


def mean_in_range(measure: str) -> Column:
    """Return an aggregate that averages temperature or humidity readings in the plausible range."""
    return F.avg(within_range(measure, *PLAUSIBLE_RANGES[measure]))


def max_disturbance_level() -> Column:
    """Return an aggregate for the max disturbance level (1 = undisturbed, null if unrecorded)."""
    return F.max(category_position("disturbance", DISTURBANCE_LEVELS))


def collect_species_by_survey(observations: DataFrame) -> DataFrame:
    """Return one row per survey with its ``species`` array, which may be empty."""
    return (
        filter_survey_records(observations)
        .groupBy(*SURVEY_KEY)
        .agg(collect_species().alias("species"))
    )


def _count_surveys(survey_species: DataFrame, *group_keys: str) -> DataFrame:
    """Count ``surveys`` per group and species; the null-species row holds the group total."""
    exploded_species = F.explode(F.array_append("species", F.lit(None).cast("string")))
    return (
        survey_species.select(*group_keys, exploded_species.alias(SCIENTIFIC_NAME))
        .groupBy(*group_keys, SCIENTIFIC_NAME)
        .agg(F.count("*").alias("surveys"))
    )


def _get_survey_effort(counts: DataFrame) -> DataFrame:
    """Extract the group totals from the output of :func:`_count_surveys` as ``effort``."""
    totals = counts.filter(F.col(SCIENTIFIC_NAME).isNull())
    return totals.drop(SCIENTIFIC_NAME).withColumnRenamed("surveys", "effort")


def survey_table(observations: DataFrame) -> DataFrame:
    """Return one row per survey with record, species and observer counts, weather and duration."""
    return (
        filter_survey_records(observations)
        .groupBy(*SURVEY_KEY)
        .agg(
            F.count("*").alias(COUNT),
            F.size(collect_species()).cast("bigint").alias("unique_species"),
            F.size(F.collect_set("observer")).cast("bigint").alias("observers"),
            F.count_if(WATCHLIST).alias("watchlist_obs"),
            mean_in_range("temperature").alias("avg_temp"),
            mean_in_range("humidity").alias("avg_humidity"),
            F.max("observation_duration_min").alias("duration_min"),
        )
    )


def disturbance_per_survey(observations: DataFrame) -> DataFrame:
    """Average birds and species per survey by disturbance level, with undisturbed as baseline."""
    survey_stats = (
        filter_survey_records(observations)
        .groupBy(*SURVEY_KEY)
        .agg(
            max_disturbance_level().alias("level"),
            F.count("*").alias("birds"),
            F.size(collect_species()).alias("species"),
        )
    )
    disturbance = F.get(F.lit(list(DISTURBANCE_LEVELS)), F.col("level") - 1)
    level_stats = (
        drop_null_keys(survey_stats, ["level"])
        .groupBy(HABITAT, disturbance.alias("disturbance"))
        .agg(
            F.count("*").alias("surveys"),
            F.avg("birds").alias("mean_observations"),
            F.avg("species").alias("mean_species"),
        )
    )
    mean = F.col("mean_observations")
    undisturbed_mean = F.max(
        F.when(F.col("disturbance") == DISTURBANCE_LEVELS[0], mean)
    )
    return level_stats.withColumn(
        "ratio_to_undisturbed",
        mean / undisturbed_mean.over(Window.partitionBy(HABITAT)),
    )


def species_habitat_affinity(observations: DataFrame) -> DataFrame:
    """Compute each species' detection rate (share of surveys) per habitat and its forest affinity.

    ``forest_affinity`` ranges from 0 (grassland only) to 1 (forest only).
    """
    counts = _count_surveys(
        collect_species_by_survey(filter_in(observations, HABITAT, HABITATS)), HABITAT
    )
    rates = (
        drop_null_keys(counts, [SCIENTIFIC_NAME])
        .join(_get_survey_effort(counts), HABITAT)
        .withColumn("rate", F.col("surveys") / F.col("effort"))
    )
    agg_exprs = [
        F.coalesce(value_for_habitat(habitat, metric), F.lit(0)).alias(
            f"{habitat.lower()}_{metric}"
        )
        for metric in ("surveys", "rate")
        for habitat in HABITATS
    ]
    affinity = F.col("forest_rate") / (F.col("forest_rate") + F.col("grassland_rate"))
    return (
        rates.groupBy(SCIENTIFIC_NAME)
        .agg(*agg_exprs)
        .withColumn("forest_affinity", affinity)
    )


def species_yearly_trends(observations: DataFrame) -> DataFrame:
    """Compute the mean and linear trend of the yearly detection rate per habitat and species.

    A year with no detections has rate 0 and contributes nothing to either sum, so the
    least-squares slope needs no rows for those years.
    """
    survey_species = collect_species_by_survey(observations).withColumn(
        "year", F.year("day")
    )
    # Filter explicitly: the join would infer this for one side only, preventing scan reuse.
    counts = _count_surveys(drop_null_keys(survey_species, ["year"]), HABITAT, "year")
    habitat_window = Window.partitionBy(HABITAT)
    yearly_effort = (
        _get_survey_effort(counts)
        .withColumn("years_surveyed", F.count("*").over(habitat_window))
        .withColumn("offset", F.col("year") - F.avg("year").over(habitat_window))
        .withColumn("spread", F.sum(F.col("offset") ** 2).over(habitat_window))
    )
    rate = F.col("surveys") / F.col("effort")
    slope = F.try_divide(F.sum(F.col("offset") * rate), F.max("spread"))
    return (
        drop_null_keys(counts, [SCIENTIFIC_NAME])
        .join(yearly_effort, [HABITAT, "year"])
        .groupBy(HABITAT, SCIENTIFIC_NAME, "years_surveyed")
        .agg(
            F.count("*").alias("years_noted"),
            (F.sum(rate) / F.col("years_surveyed")).alias("mean_rate"),
            F.round(slope, 12).alias("slope_per_year"),
        )
    )


def species_accumulation_by_visit(observations: DataFrame) -> DataFrame:
    """Average new and cumulative species counts across plot seasons, by habitat and visit."""
    records = drop_null_keys(observations, [PLOT, "year", "visit"])
    visits = records.select(*PLOT_SEASON_KEY, "visit", F.lit(0).alias("new"))
    first_detections = (
        drop_null_keys(records, [SCIENTIFIC_NAME])
        .groupBy(*PLOT_SEASON_KEY, SCIENTIFIC_NAME)
        .agg(F.min("visit").alias("visit"), F.lit(1).alias("new"))
        .drop(SCIENTIFIC_NAME)
    )
    return (
        visits.unionByName(first_detections)
        .groupBy(*PLOT_SEASON_KEY, "visit")
        .agg(F.sum("new").alias("new"))
        .withColumn(
            "so_far",
            F.sum("new").over(Window.partitionBy(*PLOT_SEASON_KEY).orderBy("visit")),
        )
        .groupBy(HABITAT, "visit")
        .agg(
            F.count("*").alias("plot_seasons"),
            F.avg("new").alias("mean_new_species"),
            F.avg("so_far").alias("mean_cumulative_species"),
        )
    )


def plot_species_turnover(observations: DataFrame) -> DataFrame:
    """Count the species each plot retained, gained and lost since its previous survey year."""
    plot_window = Window.partitionBy(PLOT, HABITAT).orderBy("year")
    retained_count = F.size(F.array_intersect("species", "earlier")).cast("bigint")
    return (
        drop_null_keys(observations, [PLOT, "year", SCIENTIFIC_NAME])
        .groupBy(*PLOT_SEASON_KEY)
        .agg(collect_species().alias("species"))
        .withColumn("previous_year", F.lag("year").over(plot_window))
        .withColumn("earlier", F.lag("species").over(plot_window))
        .filter(F.col("previous_year").isNotNull())
        .select(
            *PLOT_SEASON_KEY,
            "previous_year",
            retained_count.alias("kept"),
            (F.size("species") - retained_count).alias("gained"),
            (F.size("earlier") - retained_count).alias("lost"),
        )
    )
