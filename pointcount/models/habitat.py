"""Predict a survey's habitat from its species list to test whether the habitats differ.

The model is naive Bayes with equal priors, so class imbalance does not penalize the rarer habitat.
It is a table with one weight per species, trained in a single aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.operators import crosstab, enrich, filter_in
from pointcount.plans.effort import SURVEY_KEY, collect_species_by_survey
from pointcount.runtime.scratch import materialize
from pointcount.schema import HABITAT, SCIENTIFIC_NAME
from pointcount.vocabulary import FOREST, GRASSLAND, HABITATS

HOLD_OUT_FROM = dt.date(2021, 1, 1)


def _get_detections(observations: DataFrame) -> DataFrame:
    """Return one row per survey and detected species, keeping each survey in one partition."""
    return collect_species_by_survey(observations).select(
        *SURVEY_KEY, F.explode("species").alias(SCIENTIFIC_NAME)
    )


def learn_species_weights(observations: DataFrame) -> DataFrame:
    """Compute each species' grassland-to-forest log-likelihood ratio, with add-one smoothing."""
    detections = _get_detections(filter_in(observations, HABITAT, HABITATS))
    counts = materialize(
        crosstab(detections, [SCIENTIFIC_NAME], HABITAT, HABITATS), "species"
    )
    forest = F.col("forest") + 1
    grassland = F.col("grassland") + 1
    imbalance = counts.agg(F.sum(forest) / F.sum(grassland)).first()[0]
    # Decimal sums are exact, so identical species lists score the same in any summation order.
    weight = F.log(grassland / forest * imbalance).cast("decimal(16, 12)")
    return counts.select(SCIENTIFIC_NAME, weight.alias("weight"))


def predict_habitat(observations: DataFrame, weights: DataFrame) -> DataFrame:
    """Score every survey with at least one species. Species without a weight contribute zero."""
    log_odds = F.coalesce(F.sum("weight").cast("double"), F.lit(0.0))
    predicted = F.when(F.col("grassland_probability") > 0.5, GRASSLAND).otherwise(
        FOREST
    )
    return (
        enrich(_get_detections(observations), weights, SCIENTIFIC_NAME)
        .groupBy(*SURVEY_KEY)
        .agg(
            F.count("*").alias("unique_species"),
            (1 / (1 + F.exp(-log_odds))).alias("grassland_probability"),
        )
        .withColumn("predicted", predicted)
    )


def habitat_classifier(
    observations: DataFrame, hold_out_from: dt.date = HOLD_OUT_FROM
) -> DataFrame:
    """Train on surveys before ``hold_out_from`` and predict the habitat of those on or after it."""
    labelled = filter_in(observations, HABITAT, HABITATS)
    is_holdout = F.col("date") >= F.lit(hold_out_from.isoformat()).cast("timestamp_ntz")
    weights = learn_species_weights(labelled.filter(~is_holdout))
    return predict_habitat(labelled.filter(is_holdout), weights)
