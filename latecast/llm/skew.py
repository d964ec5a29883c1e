"""Aggregation and join helpers for skewed keys.

These helpers scan their input twice, so it should be materialised or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT = "_salt"

_REPLICATION_CHUNK_ROWS = 4096


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``SALT`` column that distributes each key's rows across the shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        SALT, pmod(xxhash64(spread_by), lit(num_partitions)).cast("int")
    )


def with_group_summary(
    df: DataFrame, keys: Sequence[str], member_column: str, at_least: int = 1
) -> DataFrame:
    """Add each group's minimum ``member_column`` as ``first`` and its row count as ``size``.

    Equivalent to a window over the group, but pre-aggregated so that the window sees only one row
    per salt. Groups with fewer than ``at_least`` rows and rows with a null key are dropped.
    """
    salted = with_salt(df, member_column)
    partial_aggs = salted.groupBy(*keys, SALT).agg(
        F.min(member_column).alias("first"), count("*").alias("size")
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {"first": F.min("first").over(window), "size": F.sum("size").over(window)}
    )
    return salted.join(group_aggs.filter(col("size") >= at_least), [*keys, SALT]).drop(
        SALT
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), replicating lookup rows per salt in use."""
    salted = with_salt(df, spread_by)
    salted_lookup = salted.select(key, SALT).distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, SALT], how).drop(SALT)


def first_per_key(df: DataFrame, key: str, *order_by: str | Column) -> DataFrame:
    """Keep the first row per key by ``order_by``. Spark prunes other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def with_salted_rank(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by salt and then ``order_column``."""
    salted = with_salt(df, order_column)
    salted_keys = [*keys, SALT]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(SALT))
    counts = salted.groupBy(*salted_keys).count()
    offsets = counts.select(
        *salted_keys, (running_count - col("count")).alias("_before")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*salted_keys).orderBy(order_column)
    )
    numbered = salted.withColumn("_position", row_number).join(offsets, salted_keys)
    return numbered.select(
        *df.columns, (col("_before") + col("_position") - 1).alias("rank")
    )


def replicate_rows(df: DataFrame, count_column: str, key: str) -> DataFrame:
    """Replicate each row ``count_column`` times (at least once), adding a zero-based ``rank``.

    Copies are generated in chunks of bounded size.
    """
    chunks = df.withColumn(
        "_run",
        expr(f"explode(sequence(0, {count_column} - 1, {_REPLICATION_CHUNK_ROWS}))"),
    )
    ranks = sequence(
        "_run", least(col("_run") + _REPLICATION_CHUNK_ROWS, count_column) - 1
    )
    return (
        chunks.repartition(key, "_run").withColumn("rank", explode(ranks)).drop("_run")
    )


def slice_count(size: str | Column, rows_per_slice: int) -> Column:
    """Return the number of slices needed for a group of ``size`` rows."""
    return ceil((col(size) if isinstance(size, str) else size) / rows_per_slice)


def replicate_to_tiles(
    df: DataFrame, own_slice: Column, partner_slices: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its slice with slices 0 to ``partner_slices`` - 1.

    A tile is a pair of slices (``low``, ``high``) within one group. Rows of the lower slice form
    the build side (``held``) and rows of the higher slice form the probe side (``probe``). On
    diagonal tiles, rows are on both sides.
    """
    replicated = df.withColumn("_own", own_slice).withColumn(
        "_other", explode(sequence(lit(0), partner_slices - 1))
    )
    own, other = col("_own"), col("_other")
    return replicated.withColumns(
        {
            "low": least(own, other),
            "high": greatest(own, other),
            "held": own <= other,
            "probe": own >= other,
        }
    ).drop("_own", "_other")
