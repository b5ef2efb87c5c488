"""Poisson regression of bird count per survey on habitat, weather and disturbance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.operators import drop_null_keys
from pointcount.plans.effort import (
    SURVEY_KEY,
    mean_in_range,
    filter_survey_records,
    max_disturbance_level,
)
from pointcount.runtime.scratch import materialize
from pointcount.runtime.session import create_literal_df
from pointcount.schema import HABITAT
from pointcount.vocabulary import GRASSLAND

TERMS = ("grassland", "temperature", "humidity", "slight", "moderate", "serious")

MAX_STEPS = 200

# Newton's method converges quadratically, so the remaining error is about this value squared.
_CONVERGENCE_TOLERANCE = 1e-6

# Cap the change in any coefficient per iteration to keep the exponential from diverging.
_MAX_STEP_SIZE = 2.0


def _build_design_matrix(observations: DataFrame) -> DataFrame:
    """Return one row per survey with known conditions, with ``birds`` and one column per term."""
    surveys = (
        filter_survey_records(observations)
        .groupBy(*SURVEY_KEY)
        .agg(
            F.count("*").alias("birds"),
            mean_in_range("temperature").alias("temperature"),
            mean_in_range("humidity").alias("humidity"),
            max_disturbance_level().alias("level"),
        )
    )
    features = [
        F.col(HABITAT) == GRASSLAND,
        (F.col("temperature") - 20) / 10,
        (F.col("humidity") - 70) / 10,
        *(F.col("level") == level for level in (2, 3, 4)),
    ]
    terms = [
        expr.cast("double").alias(term)
        for term, expr in zip(TERMS, features, strict=True)
    ]
    return drop_null_keys(surveys, ["temperature", "humidity", "level"]).select(
        "birds", *terms
    )


def _compute_log_likelihood_and_step(
    design: DataFrame, terms: list[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log-likelihood and Newton step at ``coefficients`` in a single aggregation."""
    features = ["1", *terms]
    predictor = " + ".join(
        f"{b:.17e} * {x}" for b, x in zip(coefficients, features, strict=True)
    )
    gradient_sql = ", ".join(f"sum((birds - expected) * {x})" for x in features)
    information_sql = ", ".join(
        f"sum(expected * ({x} * {y}))" for x in features for y in features
    )
    loglik, gradient, information = (
        design.selectExpr(
            "*", f"{predictor} AS predictor", f"exp({predictor}) AS expected"
        )
        .selectExpr(
            "sum(birds * predictor - expected)",
            f"array({gradient_sql})",
            f"array({information_sql})",
        )
        .first()
    )
    # Least squares also handles collinear terms, which make the information matrix singular.
    step, *_ = np.linalg.lstsq(
        np.reshape(information, (len(features), -1)), gradient, rcond=1e-13
    )
    return loglik, step


def _fit_poisson(
    design: DataFrame, terms: list[str], mean_count: float
) -> dict[str, float]:
    """Maximise the likelihood with Newton's method, halving any step that would lower it.

    MLlib's regression takes full steps and diverges if one survey count is an extreme outlier.
    """
    coefficients = np.array([math.log(mean_count)] + [0.0] * len(terms))
    loglik, step = _compute_log_likelihood_and_step(design, terms, coefficients)
    for _ in range(MAX_STEPS):
        step_size = np.abs(step).max()
        if step_size < _CONVERGENCE_TOLERANCE:
            return dict(zip(["intercept", *terms], coefficients + step, strict=True))
        step = step * min(1.0, _MAX_STEP_SIZE / step_size)
        new_loglik, next_step = _compute_log_likelihood_and_step(
            design, terms, coefficients + step
        )
        if new_loglik > loglik or math.isclose(new_loglik, loglik, rel_tol=1e-11):
            coefficients = coefficients + step
            loglik = new_loglik
            step = next_step
        else:
            step = step / 2
    raise RuntimeError(f"The Poisson regression did not converge in {MAX_STEPS} steps")


def survey_count_model(observations: DataFrame) -> DataFrame:
    """Fit a Poisson regression of bird count per survey and return the rate ratios.

    The intercept is the expected count in undisturbed forest at 20 degrees and 70 percent
    humidity; the weather terms are per ten units. Zero-variance terms get a null rate ratio.
    """
    design = materialize(_build_design_matrix(observations), "surveys")
    # Use a tolerance because means of identical readings can differ by floating-point error.
    has_variance = [(F.max(term) - F.min(term) > 1e-10).alias(term) for term in TERMS]
    stats = design.agg(
        F.count("*").alias("n"), F.avg("birds").alias("mean"), *has_variance
    ).first()
    ratios = {"intercept": stats["mean"]}
    if terms := [term for term in TERMS if stats[term]]:
        coefficients = _fit_poisson(design, terms, stats["mean"])
        ratios = {term: math.exp(value) for term, value in coefficients.items()}
    rows = [(term, ratios.get(term), stats["n"]) for term in ("intercept", *TERMS)]
    schema = "term string, rate_ratio double, surveys bigint"
    return create_literal_df(observations.sparkSession, rows, schema)
