"""Exact ranks and row indices without sorting an entire group in one task.

A window partitioned by class or feature would shuffle much of the table to a single task. These
operators instead split the sort order into range buckets, count each bucket, and sort within it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from latecast.columns import SEED
from latecast.functions.values import array_literal
from latecast.session import estimated_bytes
from latecast.sources.storage import checkpoint

MIN_BUCKETS = 64
MAX_BUCKETS = 16_384
BYTES_PER_BUCKET = 8 * 2**20
_SAMPLE_BYTES_PER_BUCKET = 4096
_MIN_SAMPLE_FRACTION = 1e-5


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate how many buckets are needed for each to be sortable in a single task."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, estimated_bytes(df) // BYTES_PER_BUCKET))


def quantile_boundaries(
    df: DataFrame, value_col: str, min_buckets: int = MIN_BUCKETS
) -> list[float]:
    """Return boundaries that split a numeric column into buckets of roughly equal size.

    The boundaries only balance the load and never affect exact results, so they are estimated
    from a sample, as in Spark's own range partitioning.
    """
    num_buckets = max(min_buckets, estimate_bucket_count(df))
    fraction = num_buckets * _SAMPLE_BYTES_PER_BUCKET / max(1, estimated_bytes(df))
    sample_df = df.select(value_col).sample(
        min(1.0, max(_MIN_SAMPLE_FRACTION, fraction)), SEED
    )
    return sample_df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )


def with_bucket(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``band``, a bucket index that is non-decreasing in ``value_col`` and null for nulls."""
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="band", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("band", expr("int(band)"))


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], rank_filter: Column, is_small: bool = False
) -> DataFrame:
    """Compute exact order statistics for a small number of arbitrarily large groups.

    ``df`` must have a non-null ``value`` that is unique within its group, and a ``weight`` with
    the number of rows it represents. Each value covers the ranks from ``start`` (inclusive) to
    ``stop`` (exclusive), out of the group's ``total``. ``rank_filter`` is a predicate on these
    three columns that selects the values covering a rank of interest.

    Unless ``is_small`` is set, the same predicate first prunes the buckets to sort. The selected
    buckets are broadcast, so ``keys`` must identify a fixed set of groups, such as the features.
    """
    group_cols = {
        "total": F.sum("weight").over(Window.partitionBy(*keys)),
        "offset": lit(0),
    }
    if is_small:
        return _with_rank_ranges(df.withColumns(group_cols), keys, "value").filter(
            rank_filter
        )
    bucketed_df = with_bucket(df, "value", quantile_boundaries(df, "value"))
    buckets_df = bucketed_df.groupBy(*keys, "band").agg(F.sum("weight").alias("weight"))
    selected_df = _with_rank_ranges(
        buckets_df.withColumns(group_cols), keys, "band"
    ).filter(rank_filter)
    offsets_df = selected_df.selectExpr(*keys, "band", "total", "start AS offset")
    pruned_df = bucketed_df.join(broadcast(offsets_df), [*keys, "band"])
    return _with_rank_ranges(pruned_df, [*keys, "band"], "value").filter(rank_filter)


def _with_rank_ranges(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    stop_expr = f"offset + sum(weight) {cumulative_window(keys, order_by)} AS stop"
    return df.selectExpr("*", stop_expr).selectExpr("*", "stop - weight AS start")


def cumulative_window(keys: Sequence[str], order_by: str) -> str:
    """Return a SQL window clause from the first row of the partition to the current row."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], index_col: str
) -> DataFrame:
    """Add a zero-based row index in ``order_by`` order, using a distributed sort.

    The sorted rows are checkpointed so that counting and indexing see the same partitions.
    """
    # monotonically_increasing_id stores the row offset in the low 33 bits, the partition ID above.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, 33)
    row_offset = col(index_col).bitwiseAND(2**33 - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = get(array_literal(offsets, "bigint"), partition_id.cast("int"))
    return sorted_df.withColumn(index_col, partition_offset + row_offset)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``rank``, a one-based row number within each group.

    Use this for groups of bounded size, such as the models of a search, or when the caller keeps
    only the top ranks, in which case Spark applies the limit before the shuffle.
    """
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, pre-aggregating before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)
