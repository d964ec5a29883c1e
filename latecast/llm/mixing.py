"""Resample sources to target weights, choosing integer copy counts by pivotal dependent rounding.

All documents in a source have the same expected number of copies, e.g. 1.4. Sampling the second
copy independently would miss the target by a random amount. Instead, fractional word allocations
are redistributed between two documents at a time, randomly and without bias, until one has all or
none of its extra copy (Deville and Tillé, 1998). This preserves the total. Each node of a reduction
tree rounds a bounded number of documents and passes the remaining fractional one to its parent.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from latecast.llm.skew import with_salted_rank, replicate_rows
from latecast.llm.staging import Materializer, keep, staging
from latecast.llm.tasks import Records, map_groups
from latecast.session import create_local_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Source = str | None

_SOURCE_SCHEMA = (
    "source string, source_number int, source_size long, target double, whole_copies int, "
    "fraction double, leaves long"
)
_ALLOCATION_SCHEMA = "source_number int, node long, id long, key long, size long, repeats long, due double"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a weighted mixture of sources.

    ``weights`` maps sources to weights, or is a function that takes the sources (in code point
    order, nulls last) and returns their weights. Sources without a weight are excluded. The target
    word count is ``volume`` times that of the corpus, capped at ``max_copies`` of every weighted
    source.

    The source table is collected and broadcast; exceeding ``max_sources`` raises an error. Each
    node of the reduction tree rounds about ``node_documents`` documents.
    """

    weights: Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 42
    max_sources: int = 100_000
    node_documents: int = 1024

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.node_documents < 2:
            raise ValueError(
                "volume must be at least 0, max_copies 1 and node_documents 2"
            )

    def targets(self, source_sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count per source, redistributing any shortfall by weight."""
        sources = sorted(source_sizes, key=lambda source: (source is None, source))
        if callable(self.weights):
            raw_weights = self.weights(sources)
        else:
            raw_weights = [self.weights.get(source, 0) for source in sources]
        weights = dict(zip(sources, map(Fraction, raw_weights), strict=True))
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("Weights must not be negative")

        targets = dict.fromkeys(sources, Fraction(0))
        remaining_words = Fraction(self.volume) * sum(source_sizes.values())
        remaining_weight = sum(weights.values())
        weighted_sources = [source for source in sources if weights[source]]
        for source in sorted(
            weighted_sources, key=lambda source: source_sizes[source] / weights[source]
        ):
            max_words = Fraction(self.max_copies * source_sizes[source])
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight, max_words
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def plan_mixture(
    documents: DataFrame,
    config: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    Returns one row per document: its ID, ``size`` in words, its source's ``source_size`` and
    ``target``, the sampled word count ``taken``, ``copies``, ``source``, and the row hash
    ``row_key``. Each source's sampled word count is within half a document of its target. The
    result depends on the rows and the seed, but not on row order or partitioning.

    A null source is treated like any other. Null and blank texts have size 0 and are never
    sampled. Long texts are not truncated. Rows with a null ID are retained. Rows with the same ID,
    source and text are each counted and returned, and their copy counts differ by at most one.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    plan_df = _plan_distinct_rows(
        documents, config, id_column, text_column, source_column
    )
    num_copies = _num_copies(col("rank"))
    return replicate_rows(plan_df, "repeats", "row_key").select(
        col("id").alias(id_column),
        *("size", "source_size", "target"),
        (num_copies * col("size")).alias("taken"),
        num_copies.alias("copies"),
        *("source", "row_key"),
    )


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixture by replicating each full input row as many times as ``plan_mixture`` specifies.

    Among rows with the same ID, source and text, input order determines which get an extra copy.
    """
    plan_df = _plan_distinct_rows(
        documents, config, id_column, text_column, source_column
    )
    join_keys = ["id", "row_key"]
    sampled_df = plan_df.filter("whole_copies + extras > 0").fillna(0, "id")
    keyed_df = documents.select(
        zeroifnull(col(id_column).cast("long")).alias("id"),
        _row_key(id_column, text_column, source_column).alias("row_key"),
        struct("*").alias("row"),
    )
    has_uneven_copies = col("extras").between(1, col("repeats") - 1)
    copy_counts_df = keyed_df.join(
        sampled_df.filter(~has_uneven_copies), join_keys
    ).select("row", _num_copies(lit(0)).alias("n"))
    if not sampled_df.filter(has_uneven_copies).isEmpty():
        # Materialize the generated row IDs so that a task retry cannot assign different ones.
        uneven_df = keyed_df.join(sampled_df.filter(has_uneven_copies), join_keys)
        uneven_df = keep(
            uneven_df.withColumn("place", monotonically_increasing_id()),
            "repeated-rows",
        )
        ranked_df = with_salted_rank(uneven_df, join_keys, "place")
        copy_counts_df = copy_counts_df.union(
            ranked_df.select("row", _num_copies(col("rank")))
        )
    exploded_copies = explode(array_repeat(lit(True), "n"))
    return copy_counts_df.select("row", exploded_copies).select("row.*")


def _num_copies(rank: Column) -> Column:
    return col("whole_copies") + (rank < col("extras")).cast("int")


def _plan_distinct_rows(
    documents: DataFrame,
    config: MixtureConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Compute copy counts for each distinct row.

    All ``repeats`` occurrences of a row get ``whole_copies``, and ``extras`` of them get one more.
    For example, ten duplicates with 1.45 expected copies each are guaranteed four extras, and only
    the fifth is subject to random rounding.
    """
    spark = documents.sparkSession
    word_counts_df = documents.select(
        col(id_column).cast("long").alias("id"),
        col(source_column).cast("string").alias("origin"),
        _row_key(id_column, text_column, source_column).alias("key"),
        zeroifnull(regexp_count(text_column, lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    with staging(spark, "mixing") as materialize:
        distinct_rows_df = materialize(
            word_counts_df.groupBy(*word_counts_df.columns).agg(
                F.count("*").alias("repeats")
            )
        )
        source_rows = _compute_source_targets(distinct_rows_df, config)
        sources_df = broadcast(create_local_df(spark, source_rows, _SOURCE_SCHEMA))
        expected_extras = col("fraction") * col("repeats")
        shares = distinct_rows_df.join(
            sources_df, col("origin").eqNullSafe(col("source"))
        ).select(
            "source_number",
            pmod(xxhash64("key", lit(config.seed)), "leaves").alias("node"),
            *("id", "key", "size", "repeats"),
            (expected_extras % 1 * col("size")).alias("due"),
        )
        max_leaves = max((row[-1] for row in source_rows), default=1)
        rounded_df = _round_allocations_hierarchically(
            shares, max_leaves, config, materialize
        ).join(sources_df, "source_number")
        # Only the document remaining at each source's root node can still be fractional here.
        num_extras = floor(expected_extras) + (2 * col("due") >= col("size")).cast(
            "int"
        )
        has_words = col("size") > 0
        plan_df = rounded_df.select(
            *("id", "size", "source", "source_size", "target", "repeats"),
            col("key").alias("row_key"),
            when(has_words, col("whole_copies")).otherwise(0).alias("whole_copies"),
            when(has_words, num_extras).otherwise(0).alias("extras"),
        )
        return keep(plan_df, "mixture")


def _row_key(id_column: str, text_column: str, source_column: str) -> Column:
    # xxhash64 skips nulls, so the null flag stops (value, null) colliding with (null, value).
    return xxhash64(id_column, source_column, isnull(source_column), text_column)


def _compute_source_targets(
    distinct_rows_df: DataFrame, config: MixtureConfig
) -> list[tuple]:
    totals_df = distinct_rows_df.groupBy("origin").agg(
        F.sum(col("size") * col("repeats")), F.count("*")
    )
    source_totals = totals_df.limit(config.max_sources + 1).collect()
    if len(source_totals) > config.max_sources:
        raise ValueError(
            f"The corpus has more than max_sources = {config.max_sources} sources"
        )
    source_sizes = {source: size for source, size, _ in source_totals}
    row_counts = {source: count for source, _, count in source_totals}
    source_rows = []
    for source_number, (source, target) in enumerate(
        config.targets(source_sizes).items()
    ):
        whole_copies, fraction = divmod(target / max(source_sizes[source], 1), 1)
        num_leaves = math.ceil(row_counts[source] / config.node_documents)
        source_rows.append(
            (
                source,
                source_number,
                source_sizes[source],
                float(target),
                whole_copies,
                float(fraction),
                num_leaves,
            )
        )
    return source_rows


def _round_allocations_hierarchically(
    shares: DataFrame, num_nodes: int, config: MixtureConfig, materialize: Materializer
) -> DataFrame:
    """Round ``due`` to 0 or ``size``, leaving at most one fractional row per source."""
    is_fractional = (col("due") > 0) & (col("due") < col("size"))
    parent_node = floor(col("node") / config.node_documents)
    rounded_dfs = []
    while True:
        round_node = partial(settle_node, f"{config.seed} {len(rounded_dfs)}")
        level_df = materialize(
            map_groups(
                shares,
                ["source_number", "node"],
                round_node,
                _ALLOCATION_SCHEMA,
                ["key", "id"],
            )
        )
        if num_nodes == 1:
            return reduce(DataFrame.union, rounded_dfs, level_df)
        rounded_dfs.append(level_df.filter(~is_fractional))
        shares = level_df.filter(is_fractional).withColumn("node", parent_node)
        num_nodes = math.ceil(num_nodes / config.node_documents)


def settle_node(seed: str, shares: Records) -> Iterator[tuple]:
    """Round each fractional allocation against the current pivot, leaving at most one fractional."""
    pivot, rng = None, None
    for allocation in shares:
        rng = rng or random.Random(
            f"{seed} {allocation.source_number} {allocation.node}"
        )
        results = [allocation]
        if pivot and _is_fractional(allocation):
            results = _round_allocation_pair(pivot, allocation, rng.random())
            pivot = None
        for result in results:
            if _is_fractional(result):
                pivot = result
            else:
                yield result
    if pivot:
        yield pivot


def _is_fractional(allocation) -> bool:
    return 0 < allocation.due < allocation.size


def _round_allocation_pair(left, right, random_value: float) -> list:
    """Move as much as possible from one allocation to the other, preserving both expected values."""
    total = left.due + right.due
    left_max = min(total, left.size)
    right_max = min(total, right.size)
    left_gain = left_max - left.due
    left_loss = right_max - right.due
    if random_value * (left_gain + left_loss) < left_loss:
        return [
            left._replace(due=float(left_max)),
            right._replace(due=total - left_max),
        ]
    return [left._replace(due=total - right_max), right._replace(due=float(right_max))]
