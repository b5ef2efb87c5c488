"""Joint estimation of species occupancy and detection probability.

A site is one plot and habitat in one calendar year. Repeat surveys of sites where a species was
detected give its detection probability, which is used to estimate how many sites without a
detection are also occupied (MacKenzie et al., "Estimating site occupancy rates when detection
probabilities are less than one", 2002).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.models import kernels
from pointcount.operators import drop_null_keys
from pointcount.plans.effort import filter_survey_records
from pointcount.runtime.scratch import materialize
from pointcount.schema import HABITAT, PLOT, SCIENTIFIC_NAME


def _site_counts(observations: DataFrame) -> DataFrame:
    """Count sites (``n``) and detections (``hits``) per habitat, species and number of ``surveys``.

    Species rows count only sites with a detection; rows with a null species count all sites. The
    set collected per site is bounded by one entry per species and day of the year. Sites with the
    same number of surveys are interchangeable, so they are aggregated together.
    """
    site_key = [PLOT, HABITAT, "year"]
    species_names = F.array_compact(F.col("noted")[SCIENTIFIC_NAME])
    species_or_null = F.explode(
        F.array_append(species_names, F.lit(None).cast("string"))
    )
    return (
        filter_survey_records(observations)
        .withColumn("year", F.year("day"))
        .groupBy(*site_key)
        .agg(F.collect_set(F.struct("day", SCIENTIFIC_NAME)).alias("noted"))
        .withColumn("surveys", F.size(F.array_distinct("noted.day")))
        .select(*site_key, "surveys", species_or_null.alias(SCIENTIFIC_NAME))
        .groupBy(*site_key, "surveys", SCIENTIFIC_NAME)
        .agg(F.count("*").alias("hits"))
        .groupBy(HABITAT, SCIENTIFIC_NAME, "surveys")
        .agg(F.count("*").alias("n"), F.sum("hits").alias("hits"))
    )


def species_occupancy(observations: DataFrame) -> DataFrame:
    """Estimate the occupancy rate and per-survey detection probability by habitat and species.

    A weak prior keeps estimates for rare species away from 0 and 1. Before fitting, Spark
    aggregates each species to at most 366 counts, one per possible number of surveys in a year.
    """
    counts = materialize(_site_counts(observations), "sites")
    effort = (
        counts.where(F.col(SCIENTIFIC_NAME).isNull())
        .groupBy(HABITAT)
        .agg(
            F.sum("n").alias("sites"),
            F.collect_list(F.struct("surveys", "n")).alias("surveyed"),
        )
    )
    species_stats = (
        drop_null_keys(counts, [SCIENTIFIC_NAME])
        .groupBy(HABITAT, SCIENTIFIC_NAME)
        .agg(
            F.sum("n").alias("sites_noted"),
            F.sum("hits").alias("hits"),
            F.sum(F.col("n") * F.col("surveys") - F.col("hits")).alias("misses"),
            F.collect_list(F.struct("surveys", (-F.col("n")).alias("n"))).alias(
                "less_noted"
            ),
        )
    )
    nondetection_sites = F.concat("surveyed", "less_noted")
    model_input = F.struct(
        "sites_noted",
        "hits",
        "misses",
        nondetection_sites["surveys"].alias("surveys"),
        nondetection_sites["n"].alias("silent_sites"),
    )
    fit_udf = F.pandas_udf(kernels.fit_occupancy, "occupancy double, detection double")
    fitted = species_stats.join(effort, HABITAT).withColumn("fit", fit_udf(model_input))
    return fitted.select(HABITAT, SCIENTIFIC_NAME, "sites", "sites_noted", "fit.*")
