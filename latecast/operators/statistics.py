"""Training statistics for feature encoding and slot selection, computed for all folds at once.

A single scan aggregates the rows into class counts per distinct feature value. Medians, scales,
vocabularies, variances and ANOVA scores are all derived from that table. Partial aggregation
reduces skewed values before the shuffle, and the table stays distributed at any cardinality.

A *slot* is one position of the encoded vector: a numeric feature, or one category of a
categorical feature. In these tables ``fold`` is the fold held out from the fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    desc,
    expr,
    posexplode,
)

from latecast.columns import FOLD, LABEL, NO_FOLD, FeatureKinds
from latecast.functions.values import as_category, as_number, name_at, round_significant
from latecast.operators.balance import ClassSizes
from latecast.operators.ordering import cumulative_window, values_at_ranks, with_rank
from latecast.session import small_table_bytes
from latecast.sources.storage import checkpoint

BYTES_PER_ENTRY = 64

_FIT_KEYS = [FOLD, "position"]


@dataclass(frozen=True)
class ValueCounts:
    """Class counts ``n0``, ``n1`` per ``fold``, feature ``position`` and ``value`` or ``category``.

    Positions follow the slot order of ``kinds``. Missing numbers are counted under a null value.
    ``is_small`` is measured rather than estimated, since even a huge input may have low cardinality.
    """

    table: DataFrame
    kinds: FeatureKinds
    class_sizes: dict[int, ClassSizes]
    is_small: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_groups: FeatureKinds,
        held_out_folds: Sequence[int] = (NO_FOLD,),
    ) -> ValueCounts:
        """Compute value counts from prepared, labelled rows, once per held-out fold."""
        spark = df.sparkSession
        # Start with zero counts so that every numeric feature is reported even for empty input.
        zero_counts = ", ".join(
            f"struct({fold} AS {FOLD}, 0L AS n0, 0L AS n1)" for fold in held_out_folds
        )
        table = spark.range(len(feature_groups.numeric), numPartitions=1).selectExpr(
            "int(id) AS position",
            "double(NULL) AS value",
            "string(NULL) AS category",
            f"array({zero_counts}) AS fits",
        )
        for value_col, values, offset in (
            ("value", [*map(as_number, feature_groups.numeric)], 0),
            (
                "category",
                [*map(as_category, feature_groups.categorical)],
                len(feature_groups.numeric),
            ),
        ):
            if values:
                counts_df = _count_values(df, values, value_col, offset, held_out_folds)
                table = table.unionByName(counts_df, allowMissingColumns=True)
        table = checkpoint(table).selectExpr(
            "position", "value", "category", "inline(fits)"
        )

        # Each feature's counts cover all training rows, so the first feature gives the class sizes.
        count_exprs = (
            f"struct({_class_size_sql(fold, 0)}, {_class_size_sql(fold, 1)})"
            for fold in held_out_folds
        )
        bytes_expr = f"sum({BYTES_PER_ENTRY} + coalesce(octet_length(category), 0))"
        [(total_bytes, *class_counts)] = table.selectExpr(
            bytes_expr, *count_exprs
        ).collect()
        is_small = (total_bytes or 0) <= small_table_bytes(spark)
        class_sizes = {
            fold: ClassSizes(*pair) for fold, pair in zip(held_out_folds, class_counts)
        }
        # Coalesce a small table to one partition so later aggregations and sorts need no shuffle.
        return cls(
            table.coalesce(1) if is_small else table,
            feature_groups,
            class_sizes,
            is_small,
        )

    def categories(self) -> DataFrame:
        """Return one row per fold and category, including those seen only in the held-out fold."""
        return self._named(self.table.filter("category IS NOT NULL").drop("value"))

    def numeric_statistics(self) -> DataFrame:
        """Compute the exact median and post-imputation statistics per fold and numeric feature.

        ``mean``, the population standard deviation ``std`` and the divisor ``scale`` describe the
        median-imputed column; ``scale`` is 1 if it is constant. All are null for an all-null feature.
        """
        return self._named(
            _with_variance_and_f_score(self._numeric_moments())
        ).selectExpr(
            "*",
            "n0 + n1 AS train_rows",
            "n0 + n1 - trip_count AS missing_count",
            "median + try_divide(sum0 + sum1, n0 + n1) AS mean",
            "if(median IS NULL, NULL, sqrt(variance)) AS std",
            "if(median IS NULL, NULL, if(variance > 0, sqrt(variance), 1D)) AS scale",
        )

    def slot_statistics(self) -> DataFrame:
        """Compute the ``varies`` flag, ``variance`` and ANOVA ``f_score`` per fold and slot.

        Numeric slots also have the columns of ``numeric_statistics``. ``trip_count`` counts rows
        with a non-null number or the slot's category; ``n0`` and ``n1`` count all training rows.
        """
        map_entries = (
            f"{fold}, array({n0}L, {n1}L)"
            for fold, (n0, n1) in self.class_sizes.items()
        )
        sizes = f"map({', '.join(map_entries)})[{FOLD}]"
        indicators = (
            self.categories()
            .withColumnsRenamed({"n0": "sum0", "n1": "sum1"})
            .selectExpr("*", f"{sizes}[0] AS n0", f"{sizes}[1] AS n1")
            .selectExpr(
                "*",
                "sum0 + sum1 AS trip_count",
                "sum0 AS squares0",
                "sum1 AS squares1",
                "sum0 + sum1 NOT IN (0, n0 + n1) AS varies",
                "sum0 NOT IN (0, n0) OR sum1 NOT IN (0, n1) AS varies_in_class",
            )
        )
        numeric_stats = self.numeric_statistics()
        return numeric_stats.unionByName(
            _with_variance_and_f_score(indicators), allowMissingColumns=True
        )

    def bin_edges(self, num_bins: int) -> DataFrame:
        """Compute the upper edge of every bin but the last, per fold and numeric feature.

        With at most ``num_bins`` distinct values, each gets its own bin. Otherwise all bins are used:
        a heavy hitter's weight is capped at one bin, and the other values share the rest equally.
        """
        values = self._values()
        totals = values.groupBy(*_FIT_KEYS).agg(F.sum("weight").alias("total"))
        top_values = with_rank(values, _FIT_KEYS, [desc("weight")]).filter(
            f"rank <= {num_bins}"
        )
        # If each more frequent value gets its own bin, ``rest`` rows remain for ``parts`` bins.
        candidates = top_values.join(broadcast(totals), _FIT_KEYS).selectExpr(
            *_FIT_KEYS,
            f"total + weight - sum(weight) {cumulative_window(_FIT_KEYS, 'rank')} AS rest",
            f"{num_bins + 1} - rank AS parts",
        )
        bin_sizes = candidates.groupBy(*_FIT_KEYS).agg(
            expr("min_by((rest, parts), rest / parts) AS share")
        )
        capped_weights = values.join(broadcast(bin_sizes), _FIT_KEYS).selectExpr(
            *_FIT_KEYS, "value", "least(weight * share.parts, share.rest) AS weight"
        )
        is_bin_edge = expr(
            f"({num_bins} * stop) DIV total > ({num_bins} * start) DIV total"
        )
        edges = values_at_ranks(capped_weights, _FIT_KEYS, is_bin_edge, self.is_small)
        return edges.filter("stop < total").select(*_FIT_KEYS, "value")

    def _values(self) -> DataFrame:
        observed = self.table.filter("value IS NOT NULL AND n0 + n1 > 0")
        return observed.selectExpr(*_FIT_KEYS, "value", "n0 + n1 AS weight")

    def _numeric_moments(self) -> DataFrame:
        """Compute moments about the median, which is near enough the mean to preserve precision."""
        is_median = expr("2 * start <= total AND total <= 2 * stop")
        medians = (
            values_at_ranks(self._values(), _FIT_KEYS, is_median, self.is_small)
            .groupBy(*_FIT_KEYS)
            .agg(expr("min(value) / 2 + max(value) / 2 AS median"))
        )
        imputed = (
            self.table.filter("category IS NULL")
            .join(broadcast(medians), _FIT_KEYS, "left")
            .selectExpr(
                "*", "coalesce(value, median) AS x", "coalesce(value - median, 0D) AS d"
            )
        )

        def varies_sql(condition: str) -> str:
            return f"coalesce(min(if({condition}, x, NULL)) < max(if({condition}, x, NULL)), false)"

        agg_exprs = [
            *(f"sum(n{label}) AS n{label}" for label in (0, 1)),
            *(f"sum(n{label} * d) AS sum{label}" for label in (0, 1)),
            *(f"sum(n{label} * d * d) AS squares{label}" for label in (0, 1)),
            "sum(if(value IS NULL, 0, n0 + n1)) AS trip_count",
            "max(median) AS median",
            "min(if(n0 + n1 > 0, x, NULL)) AS lowest",
            "max(if(n0 + n1 > 0, x, NULL)) AS highest",
            f"{varies_sql('n0 + n1 > 0')} AS varies",
            f"{varies_sql('n0 > 0')} OR {varies_sql('n1 > 0')} AS varies_in_class",
            "string(NULL) AS category",
        ]
        return imputed.groupBy(*_FIT_KEYS).agg(*map(expr, agg_exprs))

    def _named(self, slots: DataFrame) -> DataFrame:
        named_slots = slots.withColumn(
            "feature", name_at(self.kinds.in_slot_order, "position")
        )
        return named_slots.withColumn(
            "slot_name", concat_ws("_", "feature", "category")
        )


def select_top_slots(slots: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return each group's top ``k`` non-constant slots by ANOVA F, breaking ties by slot order."""
    order_by = [round_significant("f_score").desc(), "position", "category"]
    ranked = with_rank(slots.filter("varies AND f_score IS NOT NULL"), keys, order_by)
    return ranked.filter(col("rank") <= k)


def _count_values(
    df: DataFrame,
    values: Sequence[Column],
    value_col: str,
    offset: int,
    held_out_folds: Sequence[int],
) -> DataFrame:
    def class_counts_sql(fold: int) -> str:
        is_training_row = "true" if fold == NO_FOLD else f"{FOLD} != {fold}"
        count_exprs = (
            f"count_if({LABEL} = {label} AND {is_training_row}) AS n{label}"
            for label in (0, 1)
        )
        return f"struct({fold} AS {FOLD}, {', '.join(count_exprs)})"

    passthrough_cols = [column for column in (LABEL, FOLD) if column in df.columns]
    return (
        df.select(
            *passthrough_cols, posexplode(array(*values)).alias("position", value_col)
        )
        .groupBy("position", value_col)
        .agg(expr(f"array({', '.join(map(class_counts_sql, held_out_folds))}) AS fits"))
        .selectExpr(f"position + {offset} AS position", value_col, "fits")
    )


def _class_size_sql(fold: int, label: int) -> str:
    return f"coalesce(sum(n{label}) FILTER (WHERE {FOLD} = {fold} AND position = 0), 0)"


def _with_variance_and_f_score(moments: DataFrame) -> DataFrame:
    """Add ``variance`` and ``f_score``, computed from per-class counts, sums and sums of squares."""
    n = "double(n0 + n1)"
    ss_total = f"squares0 + squares1 - pow(sum0 + sum1, 2) / {n}"
    ss_between = f"pow(sum0 / n0 - sum1 / n1, 2) * n0 * n1 / {n}"
    ss_within = "((squares0 - pow(sum0, 2) / n0) + (squares1 - pow(sum1, 2) / n1))"
    return moments.selectExpr(
        "*",
        f"if(varies, greatest({ss_total}, 0D) / {n}, 0D) AS variance",
        f"""CASE
            WHEN NOT varies OR n0 = 0 OR n1 = 0 OR {n} < 3 THEN NULL
            WHEN NOT varies_in_class OR {ss_within} <= 0 THEN double('inf')
            ELSE {ss_between} * ({n} - 2) / {ss_within}
        END AS f_score""",
    )
