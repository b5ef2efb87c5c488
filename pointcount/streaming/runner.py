"""Helpers for starting streaming queries and flagging new groups in aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointcount.runtime import storage
from pointcount.runtime.session import changed_settings, default_settings

CHECKPOINT_DIR = "checkpoint"

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def _default_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode.

    A cluster's current core count can change, so it is not used for sizing.
    """
    sc = spark.sparkContext
    if (
        sc.master.partition("[")[0] == "local"
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def start(
    changes: DataFrame,
    store_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``store_batch``.

    The query resumes from the checkpoint under ``output``. With an ``interval`` such as
    ``"5 minutes"`` it runs until stopped; otherwise it processes all available data and stops.
    Delivery is at-least-once: a batch may be replayed with the same rows.

    ``state_partitions`` is fixed on the first run, so size it for the job's lifetime data volume.
    It defaults to the session's number of shuffle partitions.
    """
    spark = changes.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    shuffle_conf = {
        _SHUFFLE_PARTITIONS_SETTING: str(state_partitions or _default_partitions(spark))
    }
    with default_settings(spark, _STATE_SETTINGS), changed_settings(
        spark, shuffle_conf
    ):
        return (
            changes.writeStream.outputMode("update")
            .foreachBatch(store_batch)
            .option("checkpointLocation", storage.join(output, CHECKPOINT_DIR))
            .trigger(**trigger)
            .start()
        )


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, setting ``is_new`` only in the batch where a group first appears.

    Unlike streaming ``dropDuplicates``, this partially aggregates before the shuffle, so a hot
    key does not overload one state store partition. It relies on ``current_timestamp`` being
    constant within a batch and returning the same value when the batch is replayed.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    with_batch_time = stream.withColumn("_batch_time", F.current_timestamp())
    return with_batch_time.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)
