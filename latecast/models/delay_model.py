"""A fitted model bundled with its feature encoding, for saving, loading and scoring new trips."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exp,
    get,
    lit,
    monotonically_increasing_id,
    struct,
)

from latecast.columns import FEATURES, ROW_ID, SEED, FeatureKinds, require_columns
from latecast.functions.values import array_literal, name_at, quoted
from latecast.models.baselines import Baseline
from latecast.models.boosting import BoostedTrees
from latecast.models.design import Design, coded_name, get_input_columns
from latecast.models.evaluation import PREDICTION_EXPR
from latecast.models.fitting import Model, fit_models
from latecast.models.forests import Forest, SmallForest, score_forest_variants
from latecast.models.grid import NO_SELECTION
from latecast.models.logistic import Linear
from latecast.models.settings import Fit, ModelSettings
from latecast.models.spark_ml import standardised, with_features, with_score
from latecast.models.training_data import (
    NUMERIC_STATISTICS,
    Coder,
    build_design,
    training_data,
)
from latecast.operators.encoding import Vocabulary
from latecast.operators.profiling import PREPROCESSING_STEPS
from latecast.session import run_concurrently
from latecast.sources.outputs import VersionedFolder
from latecast.sources.storage import checkpoint, read_text, write_text

NUM_TOP_IMPORTANCES = 20

# Up to this many codes, a logistic model's weights are inlined as a literal in the query plan.
_MAX_INLINE_CODES = 10_000
_SLOTS_PER_FILE = 100_000
_TABLE_BACKED_MODELS = {
    kind.__name__: kind for kind in (Baseline, Linear, BoostedTrees)
}


@dataclass(frozen=True)
class DelayModel:
    """Scores prepared rows, including those with missing or unseen values."""

    coder: Coder
    design: Design
    model: Model
    params: Mapping[str, str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ModelSettings,
        features: Sequence[str] = FEATURES,
        seed: int = SEED,
    ) -> DelayModel:
        """Fit the feature encoder and one model on prepared, labelled rows."""
        with training_data(df, features, seed=seed) as data:
            fit = Fit(data.design(), settings)
            return cls(
                data.coder, fit.design, fit_models(data, [fit])[fit], settings.as_text()
            )

    @property
    def spark(self) -> SparkSession:
        return self.coder.vocabulary.table.sparkSession

    def score(self, df: DataFrame, key: str = ROW_ID) -> DataFrame:
        """Add the ``score`` (delay probability) and ``predicted`` (class) columns.

        Forests and very large vocabularies need joins, so they must score streams per micro-batch.
        """
        require_columns(df, self.coder.kinds.in_slot_order)
        coded_df = self.coder.code(
            df, key, struct(*map(quoted, df.columns)).alias("row")
        )
        if isinstance(self.model, Transformer):
            features_df = with_features(coded_df, self.design).select("row", "features")
            return with_score(features_df, self.model).select(
                "row.*", "score", "predicted"
            )
        model = (
            self.model.for_scoring() if isinstance(self.model, Forest) else self.model
        )
        if isinstance(model, Forest):
            helper_columns = {"key": monotonically_increasing_id(), "label": lit(0)}
            coded_df = checkpoint(coded_df.withColumns(helper_columns))
            forest_scores_df = score_forest_variants(
                coded_df, self.design, [model], coded_df.count()
            )
            scored_df = coded_df.join(forest_scores_df, "key").selectExpr(
                "row", "scores[0] AS score"
            )
        else:
            scored_df = coded_df.select("row", self._score_column(model).alias("score"))
        return scored_df.selectExpr("row.*", "score", PREDICTION_EXPR)

    def slots(self) -> DataFrame:
        """Return one row per model slot, with its ``slot`` index, name and scaling statistics."""
        design = self.design
        null_padding = [None] * (design.width - design.numeric)
        slots_table = pa.table(
            {
                "slot": np.arange(design.width),
                "code": design.codes.astype(np.int32),
                "position": design.columns.astype(np.int32),
                **{
                    name: pa.array(
                        [*getattr(design, name), *null_padding], pa.float64()
                    )
                    for name in NUMERIC_STATISTICS
                },
            }
        )
        categories_df = self.coder.vocabulary.table.select(
            "code", "category", "trip_count"
        )
        return (
            self.spark.createDataFrame(slots_table)
            .join(categories_df, "code", "left")
            .withColumn("feature", name_at(self.coder.kinds.in_slot_order, "position"))
            .withColumn("slot_name", concat_ws("_", "feature", "category"))
        )

    def coefficients(self) -> DataFrame:
        """Return a logistic model's intercept and the ``coefficient`` of each slot."""
        # With no non-constant slots, a class-balanced model has log odds of zero.
        linear_model = self.model if self.design.width else Linear(0.0, np.zeros(0))
        coefficients_df = self.spark.createDataFrame(linear_model.parameters()).join(
            self.slots(), "slot", "left"
        )
        return coefficients_df.selectExpr(
            "coalesce(slot_name, 'intercept') AS slot_name", "coefficient"
        )

    @property
    def has_importances(self) -> bool:
        return isinstance(self.model, Forest | BoostedTrees)

    def importances(self, top_n: int = NUM_TOP_IMPORTANCES) -> DataFrame:
        """Return the ``top_n`` slots by share of total split gain (all 0 if there are no splits)."""
        num_slots = self.design.width
        gains = (
            self.model.gains(num_slots) if self.has_importances else np.zeros(num_slots)
        )
        importances = gains / (gains.sum() or 1)
        top_slots = np.argsort(-importances, kind="stable")[:top_n]
        ranks = np.arange(1, len(top_slots) + 1, dtype=np.int32)
        ranked_table = pa.table(
            {"slot": top_slots, "rank": ranks, "importance": importances[top_slots]}
        )
        importances_df = self.spark.createDataFrame(ranked_table).join(
            self.slots(), "slot"
        )
        return importances_df.select(
            "rank", "slot_name", "feature", "importance"
        ).orderBy("rank")

    def summary(self) -> dict:
        """Return a human-readable description of the preprocessing pipeline."""
        selector_k = self.params.get("selector_k", NO_SELECTION)
        selector = {"name": "highest ANOVA F", "k": selector_k}
        return {
            "numeric_features": self.coder.kinds.numeric,
            "categorical_features": self.coder.kinds.categorical,
            **PREPROCESSING_STEPS,
            "slot_filter": "drop the slots that are constant in training",
            "selector": (
                {"name": "passthrough"} if selector_k == NO_SELECTION else selector
            ),
            "slots": self.design.width,
            "model": self.params["model"],
        }

    def save(self, path: str) -> str:
        """Save the model as the latest version under ``path`` and return that version's folder."""
        spark = self.spark
        metadata = {
            "kind": type(self.model).__name__,
            "params": self.params,
            "features": asdict(self.coder.kinds),
            "seed": self.coder.seed,
        }
        num_files = 1 + self.design.width // _SLOTS_PER_FILE
        with VersionedFolder(spark, path).new_version() as version_dir:
            writes = [
                lambda: self.slots()
                .coalesce(num_files)
                .write.parquet(f"{version_dir}/slots"),
                lambda: self._write_parameters(f"{version_dir}/parameters"),
            ]
            run_concurrently(spark, writes)
            for name, content in (
                ("model", metadata),
                ("preprocessing", self.summary()),
            ):
                write_text(
                    spark, f"{version_dir}/{name}.json", json.dumps(content, indent=2)
                )
        return version_dir

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayModel:
        """Load the latest model version under ``path``."""
        version_dir = VersionedFolder(spark, path).latest()
        metadata = json.loads(read_text(spark, f"{version_dir}/model.json"))
        slots_df = spark.read.parquet(f"{version_dir}/slots")
        vocabulary, slots_table, model = run_concurrently(
            spark,
            [
                lambda: Vocabulary.of(slots_df.where("category IS NOT NULL")),
                slots_df.select("code", "position", *NUMERIC_STATISTICS).toArrow,
                lambda: _load_model(
                    spark, f"{version_dir}/parameters", metadata["kind"]
                ),
            ],
        )
        feature_groups = FeatureKinds(
            **{kind: tuple(names) for kind, names in metadata["features"].items()}
        )
        return cls(
            Coder(feature_groups, vocabulary, metadata["seed"]),
            build_design(slots_table.sort_by("code").to_pandas()),
            model,
            metadata["params"],
        )

    def limited_to(self, features: Sequence[str]) -> DelayModel:
        """Return a copy that requires only ``features``, which must cover all the model's slots."""
        feature_groups = self.coder.kinds.among(features)
        feature_order = self.coder.kinds.in_slot_order
        new_positions = np.cumsum([name in features for name in feature_order]) - 1
        design = replace(self.design, columns=new_positions[self.design.columns])
        return replace(
            self, coder=replace(self.coder, kinds=feature_groups), design=design
        )

    def _score_column(self, model: Model | SmallForest) -> Column:
        design = self.design
        input_columns = get_input_columns([self.design])
        if isinstance(model, Baseline):
            return model.score(col("draw"))
        if isinstance(model, Linear) and design.codes[-1] < _MAX_INLINE_CODES:
            return self._linear_score()

        def score_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(
                model.scores(
                    design.encode(pa.record_batch(list(columns), input_columns))
                )
            )

        return arrow_udf(score_batch, "double")(*input_columns)

    def _linear_score(self) -> Column:
        """Build the logistic score as a native Spark expression, which avoids Python workers."""
        design, weights = self.design, self.model.weights
        terms = [
            value * weight
            for value, weight in zip(standardised(design), weights.tolist())
        ]
        weights_by_code = array_literal(
            np.bincount(design.codes, weights).tolist(), "double"
        )
        for position in np.unique(design.columns[design.numeric :]):
            terms.append(coalesce(get(weights_by_code, coded_name(position)), lit(0.0)))
        return 1 / (1 + exp(-sum(terms, lit(float(self.model.intercept)))))

    def _write_parameters(self, path: str) -> None:
        if isinstance(self.model, Transformer):
            PipelineModel([self.model]).save(path)
        elif isinstance(self.model, Forest):
            self.model.save(path)
        else:
            self.spark.createDataFrame(self.model.parameters()).write.parquet(path)


def _load_model(spark: SparkSession, path: str, model_type: str) -> Model:
    if model_type in _TABLE_BACKED_MODELS:
        return _TABLE_BACKED_MODELS[model_type].from_parameters(
            spark.read.parquet(path).toArrow()
        )
    return (
        Forest.load(spark, path)
        if model_type == Forest.__name__
        else PipelineModel.load(path)
    )
