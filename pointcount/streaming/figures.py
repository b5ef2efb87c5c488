"""Streaming aggregations over clean records.

Each job aggregates in Spark's state store and upserts only the groups that a batch changed.
``options`` are passed through to ``runner.start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pointcount.operators import count_by, drop_null_keys
from pointcount.operators.aggregates import COUNT
from pointcount.runtime import storage
from pointcount.schema import (
    CLEAN_SCHEMA,
    COMMON_NAME,
    HABITAT,
    PLOT,
    SCIENTIFIC_NAME,
    UNIT,
    WATCHLIST,
    select_fields,
)
from pointcount.streaming import runner
from pointcount.streaming.tables import UpsertTable

# Input columns required by each job.
DAILY_VOLUME_INPUT_SCHEMA = select_fields(CLEAN_SCHEMA, ["date", HABITAT])
UNIT_KPIS_INPUT_SCHEMA = select_fields(
    CLEAN_SCHEMA, [UNIT, HABITAT, PLOT, COMMON_NAME, SCIENTIFIC_NAME, WATCHLIST]
)
WATCHLIST_REGISTER_INPUT_SCHEMA = select_fields(
    CLEAN_SCHEMA, [PLOT, COMMON_NAME, "date", "observer", WATCHLIST]
)


def daily_volume_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that :func:`start_daily_volume` writes under ``output``."""
    schema = StructType.fromDDL("day date, location_type string, observations bigint")
    return UpsertTable(
        spark, storage.join(output, "daily_volume"), schema, ["day", HABITAT]
    )


def start_daily_volume(
    observations: DataFrame, output: str, **options
) -> StreamingQuery:
    """Maintain record counts per calendar day and habitat."""
    table = daily_volume_table(observations.sparkSession, output)
    with_day = observations.withColumn("day", F.col("date").cast("date"))
    counts = count_by(with_day, table.keys, keep_null_keys=False)
    return runner.start(counts, table.upsert, output, **options)


def unit_kpis_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that :func:`start_unit_kpis` writes under ``output``."""
    schema = StructType.fromDDL(
        "admin_unit_code string, location_type string, observations bigint,"
        " unique_species bigint, plots bigint, watchlist_species bigint"
    )
    return UpsertTable(
        spark, storage.join(output, "unit_kpis"), schema, [UNIT, HABITAT]
    )


def start_unit_kpis(observations: DataFrame, output: str, **options) -> StreamingQuery:
    """Maintain exact record, species, plot and watchlist species counts per unit and habitat.

    State is keyed by each distinct value within a unit, which spreads large units across all
    tasks to avoid skew. Each batch adds its newly seen values to the unit's stored counts.
    """
    table = unit_kpis_table(observations.sparkSession, output)
    distinct_cols = {
        "unique_species": F.col(SCIENTIFIC_NAME),
        "plots": F.col(PLOT),
        "watchlist_species": F.when(F.col(WATCHLIST), F.col(COMMON_NAME)),
    }
    unpivoted = observations.withColumns({**distinct_cols, COUNT: F.lit("")}).unpivot(
        list(table.keys), [*distinct_cols, COUNT], "figure", "value"
    )
    value_counts = runner.aggregate_with_new_flag(
        drop_null_keys(unpivoted, ["value"]),
        unpivoted.columns,
        F.count("*").alias("rows_so_far"),
    )
    metric = F.col("figure")
    changes = value_counts.filter(F.col("is_new") | (metric == COUNT)).select(
        *table.keys,
        F.when(metric == COUNT, F.col("rows_so_far")).alias(COUNT),
        *((metric == name).cast("bigint").alias(name) for name in distinct_cols),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only units in this batch get a non-null record count, so only those are upserted.
        previous_kpis = table.read(before=batch_id).withColumn(COUNT, F.lit(None))
        updated_kpis = (
            batch_df.unionByName(previous_kpis)
            .groupBy(*table.keys)
            .agg(*(F.sum(name).alias(name) for name in (COUNT, *distinct_cols)))
        )
        table.upsert(drop_null_keys(updated_kpis, [COUNT]), batch_id)

    return runner.start(changes, upsert_batch, output, **options)


def watchlist_register_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that :func:`start_watchlist_register` writes under ``output``."""
    schema = StructType.fromDDL(
        "plot_name string, common_name string, first_date timestamp_ntz, first_observer string,"
        " last_date timestamp_ntz, observations bigint"
    )
    path = storage.join(output, "watchlist_register")
    return UpsertTable(spark, path, schema, [PLOT, COMMON_NAME])


def start_watchlist_register(
    observations: DataFrame, output: str, **options
) -> StreamingQuery:
    """Track the first and last sighting and the first observer per plot and watchlist species."""
    table = watchlist_register_table(observations.sparkSession, output)
    sightings = drop_null_keys(observations.filter(WATCHLIST), [*table.keys, "date"])
    # Break ties on the earliest date by preferring a non-null observer.
    first_sighting = F.min(F.struct("date", F.col("observer").isNull(), "observer"))
    register = sightings.groupBy(*table.keys).agg(
        first_sighting["date"].alias("first_date"),
        first_sighting["observer"].alias("first_observer"),
        F.max("date").alias("last_date"),
        F.count("*").alias(COUNT),
    )
    return runner.start(register, table.upsert, output, **options)
