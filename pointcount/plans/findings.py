"""Compare the two habitats for the report.

Records are always aggregated first, so windows and joins operate only on the resulting counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.columns import ColumnOrName, as_column
from pointcount.operators import (
    count_by,
    crosstab,
    distinct_by,
    drop_null_keys,
    filter_in,
    top_n_per_group,
)
from pointcount.operators.aggregates import COUNT
from pointcount.operators.ranking import POSITION
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    PLOT,
    SCIENTIFIC_NAME,
    UNIT,
    WATCHLIST,
)
from pointcount.vocabulary import FOREST, GRASSLAND, HABITATS

SUBJECTS = {"unit": UNIT, "observer": "observer"}


def _unpivot_columns(
    columns: Mapping[str, ColumnOrName], label_name: str, value_name: str
) -> Column:
    """Unpivot each column into a (label, value) row, so that a single scan covers them all."""
    stack_args = [
        arg
        for name, column in columns.items()
        for arg in (F.lit(name), as_column(column))
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_name, value_name)


def _classify_presence(in_forest: Column, in_grassland: Column) -> Column:
    return (
        F.when(in_forest & in_grassland, "both")
        .when(in_forest, "forest_only")
        .otherwise("grassland_only")
    )


def value_for_habitat(habitat: str, column: ColumnOrName) -> Column:
    """Return an aggregate for the value in a group's ``habitat`` row (null if there is none)."""
    return F.max(F.when(F.col(HABITAT) == habitat, as_column(column)))


def survey_window(observations: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest dates and the count of null dates."""
    return observations.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
    )


def top_species_overlap(observations: DataFrame, n: int = 10) -> DataFrame:
    """Rank each habitat's top ``n`` species and label whether they are in one list or both."""
    filtered = filter_in(observations, HABITAT, HABITATS)
    counts = count_by(filtered, [HABITAT, COMMON_NAME], keep_null_keys=False)
    membership = _classify_presence(
        F.col("forest_rank").isNotNull(), F.col("grassland_rank").isNotNull()
    )
    return (
        top_n_per_group(counts, [HABITAT], [F.desc(COUNT), COMMON_NAME], n)
        .groupBy(COMMON_NAME)
        .agg(
            *(
                value_for_habitat(h, POSITION).alias(f"{h.lower()}_rank")
                for h in HABITATS
            )
        )
        .withColumn("membership", membership)
    )


def group_leaders(
    observations: DataFrame, subjects: Mapping[str, str] = SUBJECTS
) -> DataFrame:
    """Return each subject's top value per habitat, by record count and by species count.

    The most recorded watchlist species of each habitat is also included. ``subjects`` maps a label
    to the column whose values are ranked. Ties are broken by name in ascending order.
    """
    watchlist_subject = "watchlist_species"
    subject_columns = {
        **subjects,
        watchlist_subject: F.when(F.col(WATCHLIST), F.col(COMMON_NAME)),
    }
    unpivoted = observations.select(
        HABITAT, SCIENTIFIC_NAME, _unpivot_columns(subject_columns, "subject", "leader")
    )
    keys = [HABITAT, "subject", "leader"]
    metrics = (
        distinct_by(
            drop_null_keys(unpivoted, ["leader"]),
            keys,
            {"unique_species": SCIENTIFIC_NAME},
        )
        .unpivot(keys, [COUNT, "unique_species"], "metric", "value")
        .filter((F.col("subject") != watchlist_subject) | (F.col("metric") == COUNT))
    )
    partition_keys = [HABITAT, "subject", "metric"]
    top_ranked = top_n_per_group(
        metrics, partition_keys, [F.desc("value"), "leader"], 1
    )
    return top_ranked.select(*partition_keys, "leader", "value")


def top_k_share(observations: DataFrame, column: str, k: int = 2) -> DataFrame:
    """Return each habitat's ``k`` most frequent values as ``leaders``, with their record share."""
    counts = count_by(observations, [HABITAT, column])
    totals = counts.groupBy(HABITAT).agg(F.sum(COUNT).alias("total_observations"))
    # Nulls rank last instead of being filtered out, so both branches share one aggregation.
    is_not_null = F.col(column).isNotNull()
    leaders = F.sort_array(
        F.collect_list(F.when(is_not_null, F.struct(POSITION, column)))
    )[column]
    share = 100.0 * F.col("top_observations") / F.col("total_observations")
    return (
        top_n_per_group(
            counts, [HABITAT], [is_not_null.desc(), F.desc(COUNT), column], k
        )
        .groupBy(HABITAT)
        .agg(
            leaders.alias("leaders"),
            F.sum(F.when(is_not_null, F.col(COUNT)).otherwise(0)).alias(
                "top_observations"
            ),
        )
        .join(totals, HABITAT)
        .withColumn("share_pct", share)
    )


def top_units_share(observations: DataFrame) -> DataFrame:
    """Compute the share of each habitat's records that come from its top two units."""
    return top_k_share(observations, UNIT, 2).select(
        HABITAT,
        F.get("leaders", 0).alias("first_unit"),
        F.get("leaders", 1).alias("second_unit"),
        "top_observations",
        "total_observations",
        "share_pct",
    )


def category_shares(
    observations: DataFrame, columns: Sequence[str] = ("id_method", "disturbance")
) -> DataFrame:
    """Compute each category's percentage of records per habitat, and the ratio between habitats.

    Null counts as a category, so a habitat's shares sum to 100. An empty habitat has null shares.
    """
    attributes = {name: F.col(name).cast("string") for name in columns}
    unpivoted = filter_in(observations, HABITAT, HABITATS).select(
        HABITAT, _unpivot_columns(attributes, "attribute", "category")
    )
    counts = crosstab(unpivoted, ["attribute", "category"], HABITAT, HABITATS)
    totals = counts.groupBy("attribute").agg(
        F.sum("forest").alias("all_forest"), F.sum("grassland").alias("all_grassland")
    )
    forest_pct = F.try_divide(100.0 * F.col("forest"), "all_forest")
    grassland_pct = F.try_divide(100.0 * F.col("grassland"), "all_grassland")
    return counts.join(totals, "attribute").select(
        "attribute",
        "category",
        forest_pct.alias("forest_pct"),
        grassland_pct.alias("grassland_pct"),
        F.try_divide(grassland_pct, forest_pct).alias("grassland_to_forest"),
    )


def habitat_coverage(
    observations: DataFrame, subjects: Mapping[str, str] = SUBJECTS
) -> DataFrame:
    """Classify each unit and observer as having records in both habitats or only one."""
    unpivoted = filter_in(observations, HABITAT, HABITATS).select(
        HABITAT, _unpivot_columns(subjects, "subject", "name")
    )
    counts = crosstab(
        drop_null_keys(unpivoted, ["name"]), ["subject", "name"], HABITAT, HABITATS
    )
    coverage = _classify_presence(F.col("forest") > 0, F.col("grassland") > 0)
    return counts.select("subject", "name", coverage.alias("coverage"))


def paired_habitat_comparison(observations: DataFrame) -> DataFrame:
    """Compute species counts and Jaccard similarity between habitats for units that have both."""
    valid_records = drop_null_keys(
        filter_in(observations, HABITAT, HABITATS), [UNIT, SCIENTIFIC_NAME]
    )
    in_forest = F.col(FOREST.lower()) > 0
    in_grassland = F.col(GRASSLAND.lower()) > 0
    shared_count = F.count_if(in_forest & in_grassland)
    return (
        crosstab(valid_records, [UNIT, SCIENTIFIC_NAME], HABITAT, HABITATS)
        .groupBy(UNIT)
        .agg(
            F.count_if(in_forest).alias("forest_species"),
            F.count_if(in_grassland).alias("grassland_species"),
            shared_count.alias("shared_species"),
            (shared_count / F.count("*")).alias("similarity"),
        )
        .filter((F.col("forest_species") > 0) & (F.col("grassland_species") > 0))
    )


def watchlist_strongholds(observations: DataFrame, n: int = 2) -> DataFrame:
    """Return the top ``n`` units by record count for each watchlist species and habitat."""
    group_keys = [COMMON_NAME, HABITAT]
    watchlist_records = drop_null_keys(
        observations.filter(WATCHLIST), [COMMON_NAME, UNIT]
    )
    totals = count_by(watchlist_records, group_keys).withColumnRenamed(COUNT, "total")
    unit_counts = distinct_by(watchlist_records, [*group_keys, UNIT], {"plots": PLOT})
    share = (100.0 * F.col(COUNT) / F.col("total")).alias("share_pct")
    return (
        top_n_per_group(unit_counts, group_keys, [F.desc(COUNT), UNIT], n)
        .join(totals, group_keys)
        .select(*group_keys, POSITION, UNIT, COUNT, "plots", share)
    )
