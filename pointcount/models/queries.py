"""Entry points that run each model on the archive in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.models import (
    communities,
    habitat,
    observers,
    occupancy,
    plot_cover,
    survey_counts,
)
from pointcount.sources.data_folder import read_archive


def observer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observers into networks connected by shared plots."""
    return observers.observer_networks(read_archive(spark, data_dir))


def observer_adjusted_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate plot richness and observer skill."""
    return observers.observer_adjusted_richness(read_archive(spark, data_dir))


def watchlist_plot_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 15 plots to maximise coverage of watchlist species."""
    return plot_cover.watchlist_plot_cover(read_archive(spark, data_dir))


def habitat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the habitat of recent surveys from their species lists."""
    return habitat.habitat_classifier(read_archive(spark, data_dir))


def survey_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of habitat, weather and disturbance on bird count per survey."""
    return survey_counts.survey_count_model(read_archive(spark, data_dir))


def plot_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plots into six bird communities."""
    return communities.plot_communities(read_archive(spark, data_dir))


def species_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the occupancy rate and detection probability of each species."""
    return occupancy.species_occupancy(read_archive(spark, data_dir))
