"""Feature encoding from fitted statistics: imputation, scaling and category indexing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from latecast.columns import FOLD, MESSAGE_ID, NO_FOLD, TRIP_ID
from latecast.functions.values import (
    array_literal,
    as_category,
    as_number,
    name_at,
    quoted,
)
from latecast.operators.ordering import with_row_index
from latecast.operators.statistics import BYTES_PER_ENTRY, ValueCounts
from latecast.session import create_local_df, small_table_bytes

_SALTS_PER_PARTITION = 8


class Scaler(NamedTuple):
    """Imputation and scaling statistics for a numeric feature; all None if it was always null."""

    feature: str
    median: float | None
    mean: float | None
    scale: float | None

    def filled(self) -> Column:
        return coalesce(as_number(self.feature), lit(self.median))

    def standardised(self) -> Column:
        return (self.filled() - lit(self.mean)) / lit(self.scale)


def fit_scalers(counts: ValueCounts) -> list[Scaler]:
    """Fit one scaler per numeric feature, in column order."""
    stats = counts.numeric_statistics().select("position", *Scaler._fields).collect()
    return [Scaler(*row[1:]) for row in sorted(stats)]


@dataclass(frozen=True)
class Vocabulary:
    """The categories seen in training: ``feature``, ``category``, ``trip_count`` and ``code``.

    Cardinality is unbounded, so the vocabulary is stored as a DataFrame. Features measured to have
    low cardinality are also kept on the driver in ``listed`` and looked up without a join.
    """

    table: DataFrame
    sizes: dict[str, int]
    listed: dict[str, dict[str, int]]

    @classmethod
    def fit(cls, counts: ValueCounts, first_code: int = 0) -> Vocabulary:
        """Assign consecutive codes to categories, ordered by feature and then by code point."""
        df = counts.categories().filter(f"{FOLD} = {NO_FOLD}")
        df = df.selectExpr("position", "feature", "category", "n0 + n1 AS trip_count")
        if not counts.is_small:
            indexed_df = with_row_index(df, ["position", "category"], "code")
            return cls.of(
                indexed_df.withColumn("code", expr(f"int(code + {first_code})"))
            )
        entries = [
            (row.feature, row.category, code, row.trip_count)
            for code, row in enumerate(sorted(df.collect()), first_code)
        ]
        schema = "feature string, category string, code int, trip_count bigint"
        codes_by_feature = _group_codes_by_feature(entries)
        sizes = {feature: len(codes) for feature, codes in codes_by_feature.items()}
        return cls(
            create_local_df(df.sparkSession, entries, schema), sizes, codes_by_feature
        )

    @classmethod
    def of(cls, df: DataFrame) -> Vocabulary:
        """Build a vocabulary from a stored category table, collecting low-cardinality features."""
        size_bytes = F.sum(octet_length("category") + BYTES_PER_ENTRY)
        stats = df.groupBy("feature").agg(count("*"), size_bytes).collect()
        small_features = [
            name
            for name, _, size in stats
            if size <= small_table_bytes(df.sparkSession)
        ]
        entries_df = df.filter(col("feature").isin(small_features)).select(
            "feature", "category", "code"
        )
        return cls(
            df,
            {name: n for name, n, _ in stats},
            _group_codes_by_feature(entries_df.collect()),
        )

    def look_up(
        self, df: DataFrame, features: Sequence[str], key_col: str
    ) -> tuple[DataFrame, list[Column]]:
        """Return ``df`` with helper columns, and a code expression per feature (null if unseen)."""
        category_cols = {
            f"_category_{i}": as_category(name) for i, name in enumerate(features)
        }
        indexed_df = base_df = df.withColumns(category_cols)
        codes = []
        for feature, category_col in zip(features, category_cols, strict=True):
            index_col = f"{category_col}_index"
            if feature not in self.sizes:
                codes.append(expr("int(NULL)"))
            elif code_map := self.listed.get(feature):
                indexer = StringIndexerModel.from_labels(
                    [*code_map], category_col, index_col, "keep"
                )
                indexed_df = indexer.transform(indexed_df)
                code_array = array_literal(code_map.values(), "int")
                codes.append(get(code_array, expr(f"int({index_col})")))
            else:
                vocab_df = self.table.filter(col("feature") == feature)
                indexed_df = _join_codes(
                    indexed_df, base_df, vocab_df, category_col, key_col, index_col
                )
                codes.append(col(index_col))
        return indexed_df, codes


def _group_codes_by_feature(entries: Iterable[Sequence]) -> dict[str, dict[str, int]]:
    codes_by_feature = defaultdict(dict)
    for feature, category, code, *_ in entries:
        codes_by_feature[feature][category] = code
    return dict(codes_by_feature)


def _join_codes(
    df: DataFrame,
    base_df: DataFrame,
    vocab_df: DataFrame,
    join_key: str,
    key_col: str,
    code_col: str,
) -> DataFrame:
    """Add category codes with a salted join, avoiding skew on both seen and unseen categories.

    Each vocabulary entry is replicated only for the salts it occurs with. These are cheap to
    compute from ``base_df``, the input before any joins.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = f"pmod(xxhash64({quoted(key_col)}), {num_salts}) AS _salt"
    lookup_df = vocab_df.selectExpr(
        f"category AS {join_key}", f"code AS {code_col}"
    ).hint("merge")
    salted_df = (
        base_df.selectExpr(join_key, salt)
        .distinct()
        .join(lookup_df, join_key)
        .hint("merge")
    )
    return (
        df.selectExpr("*", salt)
        .join(salted_df, [join_key, "_salt"], "left")
        .drop("_salt")
    )


def one_hot_rows(
    df: DataFrame, vocabulary: Vocabulary, features: Sequence[str], key_col: str
) -> DataFrame:
    """Return one row per non-zero entry of the one-hot encoding, omitting unseen categories."""
    indexed_df, codes = vocabulary.look_up(df, features, key_col)
    entries, offset = [], 0
    for feature, code in zip(features, codes, strict=True):
        entries.append(
            struct(
                lit(feature).alias("feature"),
                (code - offset).alias("category_index"),
                concat(lit(f"{feature}_"), as_category(feature)).alias("slot_name"),
            )
        )
        offset += vocabulary.sizes.get(feature, 0)
    return indexed_df.select(key_col, inline(array(*entries))).filter(
        "category_index IS NOT NULL"
    )


def sparse_vectors(df: DataFrame, counts: ValueCounts, key_col: str) -> DataFrame:
    """Add sparse vectors to training rows as ``slot_count``, ``slot_indexes``, ``slot_values``."""
    scalers = [scaler for scaler in fit_scalers(counts) if scaler.median is not None]
    vocabulary = Vocabulary.fit(counts, first_code=len(scalers))
    indexed_df, codes = vocabulary.look_up(df, counts.kinds.categorical, key_col)
    values = [*(scaler.standardised() for scaler in scalers), *[lit(1.0)] * len(codes)]
    return indexed_df.select(
        *map(quoted, df.columns),
        lit(len(scalers) + sum(vocabulary.sizes.values())).alias("slot_count"),
        array(*map(lit, range(len(scalers))), *codes).alias("slot_indexes"),
        array(*values).alias("slot_values"),
    )


def build_slot_table(counts: ValueCounts) -> DataFrame:
    """Return one indexed row per feature vector slot, omitting all-null numeric features."""
    slots_df = (
        counts.table.filter("value IS NOT NULL OR category IS NOT NULL")
        .groupBy("position", "category")
        .agg(expr("sum(n0 + n1) AS trip_count"))
    )
    feature = name_at(counts.kinds.in_slot_order, "position")
    return with_row_index(slots_df, ["position", "category"], "slot_index").select(
        expr("int(slot_index) AS slot_index"),
        concat_ws("_", feature, "category").alias("slot_name"),
        feature.alias("feature"),
        "category",
        "trip_count",
    )


def find_unseen_categories(
    forecasts_df: DataFrame, vocabulary: Vocabulary, features: Sequence[str]
) -> DataFrame:
    """Return the out-of-vocabulary categories in forecasts, with their message and trip counts."""
    indexed_df, codes = vocabulary.look_up(forecasts_df, features, MESSAGE_ID)
    unseen_cols = [
        when(code.isNull(), as_category(name)) for name, code in zip(features, codes)
    ]
    exploded = posexplode(array(*unseen_cols)).alias("position", "category")
    unseen_df = (
        indexed_df.select(MESSAGE_ID, TRIP_ID, exploded)
        .filter("category IS NOT NULL")
        .distinct()
        .groupBy(name_at(features, "position").alias("feature"), "category")
        .agg(
            count("*").alias("message_count"),
            count_distinct(TRIP_ID).alias("trip_count"),
        )
    )
    total_messages = forecasts_df.agg(count_distinct(MESSAGE_ID)).scalar()
    return unseen_df.withColumn("share", col("message_count") / total_messages)
