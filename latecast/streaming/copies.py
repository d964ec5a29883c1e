"""Stream deduplication that handles repeated and arbitrarily late redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Use update mode.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates
    of a row would go to one task. An aggregation combines them map-side instead. Its state holds
    each row's first and last batch timestamps, and a row is new while the two are equal.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    is_new = expr("min(_batch_time) = max(_batch_time) AS _is_new")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
