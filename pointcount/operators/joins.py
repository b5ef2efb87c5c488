"""Skew-tolerant joins against lookup tables and fixed category lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from pointcount.functions.columns import quoted
from pointcount.runtime.session import create_literal_df
from pointcount.runtime.sizing import broadcast_if_small, fits_broadcast

_SALT = "_salt"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how="inner",
) -> DataFrame:
    """Inner- or left-join a lookup table of any size, salting the join keys to avoid skew.

    The salt is a hash of ``salt_by``. Lookup rows are replicated only for the salt values that
    occur with their key, so a rare key needs one copy. ``df`` is scanned twice, once with column
    pruning.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(salt_by), F.lit(num_partitions)))
    salted_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how="inner",
) -> DataFrame:
    """Broadcast-join ``lookup`` if it is known to be small enough; otherwise use a salted join."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def enrich(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join the columns of ``lookup``, whose keys must be unique; unmatched rows get nulls."""
    lookup_columns = [name for name in lookup.columns if name != key]
    if df.isStreaming:
        joined = df.join(broadcast_if_small(lookup), key, "left")
    else:
        joined = join_lookup(df, lookup, [key], F.struct("*"), "left")
    return joined.selectExpr(*map(quoted, [*df.columns, *lookup_columns]))


def align_categories(
    df: DataFrame, column: str, order: Sequence[str], keep_absent: bool
) -> DataFrame:
    """Filter to the categories in ``order``, add a leading ``position`` column and sort by it.

    With ``keep_absent``, a listed category without data gets a row of nulls.
    """
    schema = StructType().add("position", IntegerType()).add(column, StringType())
    categories = create_literal_df(df.sparkSession, enumerate(order, start=1), schema)
    filtered = df.filter(F.col(column).isin(list(order)))
    aligned = categories.join(filtered, column, "left" if keep_absent else "inner")
    return aligned.select("position", *df.columns).orderBy("position")
