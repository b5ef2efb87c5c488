"""Species-level analyses: checklist, rarefied richness and co-occurrence."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.operators import count_by, drop_null_keys
from pointcount.operators.aggregates import COUNT
from pointcount.plans.effort import collect_species_by_survey
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    SCIENTIFIC_NAME,
    STEWARDSHIP,
    UNIT,
    WATCHLIST,
)

ATTRIBUTES = (
    COMMON_NAME,
    "aou_code",
    "acceptedtsn",
    "taxon_code",
    WATCHLIST,
    STEWARDSHIP,
)
MIN_EFFORT = 100

# At or above this value, three terms of Stirling's series are accurate to double precision.
_STIRLING_SERIES_THRESHOLD = 50


def checklist(observations: DataFrame) -> DataFrame:
    """Return one row per scientific name, with its current attributes and first and last year.

    Each attribute is the mode of the latest year with a non-null value; the greatest value breaks
    ties. ``other_name_obs`` counts the records with any other common name.
    """
    species_year = [SCIENTIFIC_NAME, "year"]
    identified = drop_null_keys(observations, [SCIENTIFIC_NAME])
    attribute_counts = (
        count_by(identified, [*species_year, *ATTRIBUTES], keep_null_keys=True)
        .groupingSets(
            [[*species_year, name] for name in ATTRIBUTES], *species_year, *ATTRIBUTES
        )
        .agg(
            F.sum(COUNT).alias("votes"), (F.grouping(COMMON_NAME) == 0).alias("on_name")
        )
    )

    def get_current_value(column: str) -> Column:
        sort_key = F.when(F.col(column).isNotNull(), F.struct("year", "votes", column))
        return F.max(sort_key)[column].alias(column)

    def sum_counts(name_counts: Column | str) -> Column:
        return F.aggregate(
            name_counts, F.lit(0).cast("bigint"), lambda acc, row: acc + row.votes
        )

    species = attribute_counts.groupBy(SCIENTIFIC_NAME).agg(
        *map(get_current_value, ATTRIBUTES),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_list(F.when(F.col("on_name"), F.struct(COMMON_NAME, "votes"))).alias(
            "names"
        ),
    )
    other_names = F.filter("names", lambda row: row[COMMON_NAME] != F.col(COMMON_NAME))
    with_counts = species.withColumns(
        {COUNT: sum_counts("names"), "other_name_obs": sum_counts(other_names)}
    )
    return with_counts.drop("names")


def _stirling_remainder(z: Column) -> Column:
    """Return ``lgamma(z) - ((z - 1/2) * ln(z) - z + ln(2 * pi) / 2)`` for integer ``z >= 1``."""
    exact = [
        math.lgamma(k) - (k - 0.5) * math.log(k) + k - math.log(2 * math.pi) / 2
        for k in range(1, _STIRLING_SERIES_THRESHOLD)
    ]
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    return F.when(
        z < _STIRLING_SERIES_THRESHOLD, F.get(F.lit(exact), z.cast("int") - 1)
    ).otherwise(series)


def inclusion_probability(
    abundance: Column, sample_size: Column, total_count: Column
) -> Column:
    """Return the probability that a sample drawn without replacement includes a given species.

    This is ``1 - C(total_count - abundance, sample_size) / C(total_count, sample_size)``. The log
    binomial coefficients are large and nearly equal, so their leading terms are cancelled
    algebraically to avoid catastrophic cancellation at any record count.
    """
    abundance = abundance.cast("double")
    sample_size = sample_size.cast("double")
    total_plus_one = total_count + 1.0
    remaining = F.greatest(total_plus_one - abundance - sample_size, F.lit(1.0))
    log_prob_absent = (
        (remaining - 0.5)
        * F.log1p(abundance * sample_size / (total_plus_one * remaining))
        + sample_size * F.log1p(-abundance / total_plus_one)
        + abundance * F.log1p(-sample_size / total_plus_one)
        + (
            _stirling_remainder(total_plus_one - abundance)
            - _stirling_remainder(total_plus_one)
        )
        + (
            _stirling_remainder(total_plus_one - sample_size)
            - _stirling_remainder(remaining)
        )
    )
    return F.when(abundance + sample_size > total_count, 1.0).otherwise(
        -F.expm1(log_prob_absent)
    )


def equal_effort_richness(observations: DataFrame) -> DataFrame:
    """Compute rarefied species richness per habitat and unit at 100, 200, 400 ... and all records.

    Raw richness is biased toward heavily surveyed sites; equal ``effort`` makes sites comparable.
    """
    identified = drop_null_keys(observations, [SCIENTIFIC_NAME])
    keys = [HABITAT, SCIENTIFIC_NAME]
    level = F.when(F.grouping(UNIT) == 0, "unit").otherwise("habitat").alias("level")
    groups = (
        count_by(identified, [*keys, UNIT], keep_null_keys=True)
        .groupingSets([keys, [*keys, UNIT]], *keys, UNIT)
        .agg(level, F.sum(COUNT).alias("own"))
        .groupBy("level", HABITAT, UNIT)
        .agg(
            F.sum("own").alias(COUNT),
            F.sort_array(F.collect_list("own")).alias("abundances"),
        )
    )
    total_count = F.col(COUNT)
    sample_size = F.col("effort")
    candidate_sizes = F.expr(
        f"transform(sequence(0, 56), n -> shiftleft({MIN_EFFORT}L, n))"
    )
    sample_sizes = F.array_append(
        F.filter(candidate_sizes, lambda size: size < total_count), total_count
    )
    expected_richness = F.aggregate(
        "abundances",
        F.lit(0.0),
        lambda acc, abundance: acc
        + inclusion_probability(abundance, sample_size, total_count),
    )
    return groups.withColumn("effort", F.explode(sample_sizes)).select(
        "level",
        HABITAT,
        UNIT,
        "effort",
        COUNT,
        F.size("abundances").cast("bigint").alias("unique_species"),
        expected_richness.alias("expected_species"),
    )


def cooccurrence(observations: DataFrame) -> DataFrame:
    """Count species pairs that share a survey, per habitat. A ``lift`` of 1 means independence.

    Pairs are aggregated map-side, so each task's shuffle output is bounded by the number of
    possible species pairs.
    """
    # Prepend a null sentinel: (null, null) counts all surveys, (null, species) those with that species.
    with_sentinel = F.array_prepend(F.sort_array("species"), F.lit(None).cast("string"))
    remaining_species = F.slice("species", F.col("place") + 1, F.size("species"))
    pairs = (
        collect_species_by_survey(observations)
        .withColumn("species", with_sentinel)
        .select(HABITAT, "species", F.posexplode("species").alias("place", "species_a"))
        .select(HABITAT, "species_a", F.explode(remaining_species).alias("species_b"))
        .groupBy(HABITAT, "species_a", "species_b")
        .agg(F.count("*").alias("surveys_both"))
    )
    # A pair's count never exceeds either member's self-pair count, so the window max is the total.
    keys_by_total = {
        "surveys": [],
        "surveys_a": ["species_a"],
        "surveys_b": ["species_b"],
    }
    with_totals = pairs.withColumns(
        {
            name: F.max("surveys_both").over(
                Window.partitionBy(HABITAT, *partition_keys)
            )
            for name, partition_keys in keys_by_total.items()
        }
    )
    lift = F.expr("double(surveys_both) * surveys / (double(surveys_a) * surveys_b)")
    return with_totals.filter("species_a < species_b").select(
        HABITAT,
        "species_a",
        "species_b",
        *keys_by_total,
        "surveys_both",
        lift.alias("lift"),
    )
