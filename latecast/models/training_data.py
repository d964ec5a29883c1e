"""Training data that is profiled and encoded once, then shared by all model fits."""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from latecast.columns import FEATURES, FOLD, LABEL, NO_FOLD, ROW_ID, SEED, FeatureKinds
from latecast.functions.values import (
    as_number,
    quoted,
    round_significant,
    deterministic_uniform,
)
from latecast.models.design import BinLayout, Design, coded_name, get_input_columns
from latecast.models.settings import Fit
from latecast.operators.balance import ClassSizes
from latecast.operators.encoding import Vocabulary
from latecast.operators.statistics import ValueCounts
from latecast.session import run_concurrently
from latecast.sources.storage import scratch_folder

# Models keep a few values per slot in memory. A column that exceeds this limit is likely an ID.
MAX_SLOTS_SETTING = "spark.latecast.maxSlots"
MAX_SLOTS = 2**22
# Maximum number of training rows a task may hold in memory. Does not affect the fitted models.
ROWS_PER_TASK_SETTING = "spark.latecast.rowsPerTask"
ROWS_PER_TASK = 250_000

NUMERIC_STATISTICS = ("median", "mean", "scale", "highest")

_MIN_ROWS_PER_FILE = 4000
_MAX_ROWS_PER_FILE = 2_000_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's limit on training rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def baseline_random_value(seed: int, key_col: str) -> Column:
    """Return the deterministic per-row random value used by the stratified baseline."""
    return deterministic_uniform("stratified baseline", seed, key_col)


@dataclass(frozen=True)
class Coder:
    """Encodes prepared rows into the table used for all fitting and scoring."""

    kinds: FeatureKinds
    vocabulary: Vocabulary
    seed: int

    def code(self, rows: DataFrame, key_col: str, *extra_cols: Column) -> DataFrame:
        """Return the encoded features of ``rows``, plus ``key``, ``draw`` and ``extra_cols``."""
        indexed_df, codes = self.vocabulary.look_up(
            rows, self.kinds.categorical, key_col
        )
        feature_cols = [*map(as_number, self.kinds.numeric), *codes]
        return indexed_df.select(
            *(
                col.alias(coded_name(position))
                for position, col in enumerate(feature_cols)
            ),
            xxhash64(quoted(key_col)).alias("key"),
            baseline_random_value(self.seed, key_col).alias("draw"),
            *extra_cols,
        )

    def write(self, trips_df: DataFrame, approx_row_count: int, path: str) -> DataFrame:
        """Encode labelled trips, write enough Parquet files for all cores, and read them back."""
        fold_expr = (
            f"coalesce({FOLD}, {NO_FOLD})" if FOLD in trips_df.columns else NO_FOLD
        )
        label = expr(f"int({LABEL}) AS label")
        encoded_df = self.code(trips_df, ROW_ID, label, expr(f"{fold_expr} AS fold"))
        spark = trips_df.sparkSession
        rows_per_core = math.ceil(
            approx_row_count / spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE)
        encoded_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        return spark.read.schema(encoded_df.schema).parquet(path)


@dataclass(frozen=True)
class TrainingData:
    """Encoded training rows (``coded``) and per-fold statistics of the non-constant ``slots``."""

    coder: Coder
    counts: ValueCounts
    coded: DataFrame
    slots: pd.DataFrame
    folder: str
    _requested: dict[tuple, Design] = field(default_factory=dict)
    _distinct: dict[tuple, Design] = field(default_factory=dict)
    _edges: dict[int, dict] = field(default_factory=dict)
    _bins: dict[tuple, BinLayout] = field(default_factory=dict)
    _binning: threading.Lock = field(default_factory=threading.Lock)

    @property
    def spark(self) -> SparkSession:
        return self.coded.sparkSession

    @property
    def rows_per_task(self) -> int:
        return rows_per_task(self.spark)

    @property
    def class_sizes(self) -> dict[int, ClassSizes]:
        """Training row counts per class, keyed by held-out fold."""
        return self.counts.class_sizes

    @property
    def row_count(self) -> int:
        return self.class_sizes[NO_FOLD].total

    @property
    def folds(self) -> list[int]:
        return sorted(set(self.class_sizes) - {NO_FOLD})

    @property
    def smaller_class(self) -> int:
        """The number of rows in the minority class."""
        return min(self.class_sizes[NO_FOLD])

    def code_holdout(self, trips_df: DataFrame) -> DataFrame:
        """Encode labelled holdout trips; the files have the same lifetime as the training data."""
        return self.coder.write(trips_df, self.row_count, f"{self.folder}/holdout")

    def training_rows(self, layouts: Sequence[Design], *extra_cols: str) -> DataFrame:
        """Select the rows and columns needed to fit ``layouts``, plus ``label``."""
        folds = {layout.fold for layout in layouts}
        df = self.coded
        if len(folds) == 1 and NO_FOLD not in folds:
            df = df.where(f"fold != {folds.pop()}")
        return df.select(*get_input_columns(layouts), "label", *extra_cols)

    def design(
        self,
        features: Sequence[str] | None = None,
        fold: int = NO_FOLD,
        best: int | None = None,
    ) -> Design:
        """Return the layout of the non-constant slots of ``features``, with ``fold`` held out.

        If ``best`` is set, keep only that many slots, ranked by ANOVA F-score. Requests that
        resolve to the same fold and slots return the same cached layout, so they share fits.
        """
        names = self.coder.kinds.in_slot_order
        positions = frozenset(map(names.index, names if features is None else features))
        if (fold, positions, best) not in self._requested:
            slots = self.slots[
                (self.slots[FOLD] == fold) & self.slots["position"].isin(positions)
            ]
            if best is not None:
                ranked = slots.sort_values(["f_score", "code"], ascending=[False, True])
                slots = ranked.head(best).sort_values("code")
            layout = build_design(slots, fold)
            cached_layout = self._distinct.setdefault(
                (fold, layout.codes.tobytes()), layout
            )
            self._requested[fold, positions, best] = cached_layout
        return self._requested[fold, positions, best]

    def trip_counts(self, layout: Design) -> np.ndarray:
        """Return, per slot, the number of training rows with a numeric value or that category."""
        mask = (self.slots[FOLD] == layout.fold) & self.slots["code"].isin(layout.codes)
        return self.slots.loc[mask, "trip_count"].to_numpy()

    def bins(self, fit_spec: Fit) -> BinLayout:
        """Return the bins for a fit. The imputed median gets its own bin if the limit allows."""
        layout = fit_spec.design
        max_bins = fit_spec.settings.bins
        with self._binning:
            if max_bins not in self._edges:
                edges = defaultdict(list)
                for fold, column, value in self.counts.bin_edges(max_bins).collect():
                    edges[fold, column].append(value)
                self._edges[max_bins] = edges
        upper_edges, at_bin_limit = [], []
        for slot, (median, max_value) in enumerate(zip(layout.median, layout.highest)):
            values = [
                *self._edges[max_bins][layout.fold, layout.columns[slot]],
                max_value,
            ]
            at_bin_limit.append(len(values) == max_bins)
            values = np.array(values if at_bin_limit[-1] else [*values, median])
            upper_edges.append(np.unique(layout.standardised(values, slot)))
        bins = BinLayout(
            upper_edges, at_bin_limit, layout.width, len(get_input_columns([layout]))
        )
        return self._bins.setdefault((layout, max_bins), bins)


def build_design(slots: pd.DataFrame, fold: int = NO_FOLD) -> Design:
    """Build a feature layout from ``slots``, which must be sorted by code."""
    numeric_slots = slots[slots["median"].notna()]
    return Design(
        fold,
        slots["code"].to_numpy(np.intp),
        slots["position"].to_numpy(np.intp),
        **{name: numeric_slots[name].to_numpy(float) for name in NUMERIC_STATISTICS},
    )


@contextmanager
def training_data(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    folds: int = 0,
    seed: int = SEED,
) -> Iterator[TrainingData]:
    """Profile and encode prepared, labelled rows. A fold column is required if ``folds`` is set."""
    spark = rows.sparkSession
    feature_groups = FeatureKinds.of(rows, features)
    counts = ValueCounts.of(rows, feature_groups, [NO_FOLD, *range(folds)])
    encoder = Coder(
        feature_groups, Vocabulary.fit(counts, len(feature_groups.numeric)), seed
    )
    cardinalities = encoder.vocabulary.sizes
    if sum(cardinalities.values()) > int(
        spark.conf.get(MAX_SLOTS_SETTING, str(MAX_SLOTS))
    ):
        raise ValueError(
            f"More categories than {MAX_SLOTS_SETTING} allows: {cardinalities}"
        )
    with scratch_folder(spark, "training") as temp_dir:
        jobs = [
            lambda: encoder.write(
                rows, counts.class_sizes[NO_FOLD].total, f"{temp_dir}/training"
            ),
            lambda: _collect_varying_slots(counts),
        ]
        yield TrainingData(encoder, counts, *run_concurrently(spark, jobs), temp_dir)


def _collect_varying_slots(counts: ValueCounts) -> pd.DataFrame:
    """Collect per-fold statistics of non-constant slots. Category names stay in the vocabulary."""
    sorted_df = counts.slot_statistics().orderBy("position", "category")
    f_score = round_significant("f_score").alias("f_score")
    output_cols = (
        FOLD,
        "position",
        "varies",
        "trip_count",
        f_score,
        *NUMERIC_STATISTICS,
    )
    slots = sorted_df.select(*output_cols).toArrow().to_pandas()
    # Every fold lists all slots, including constant ones, so a slot's index in it is its code.
    return slots.assign(code=slots.groupby(FOLD).cumcount())[slots["varies"]]
