"""Document quality classifier: a small calibrated MLP on pooled random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, xxhash64

from latecast.llm.network import MLPClassifier, fit_mlp
from latecast.llm.random_indexing import RandomIndex, WordVectors, fit_word_vectors
from latecast.llm.skew import first_per_key
from latecast.llm.tasks import Records, broadcast, map_rows, utf8

MAX_TRAINING_ROWS = 20_000
ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Scores documents from their text only. The index fixes its size, about 8 MB by default."""

    vectors: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    network: MLPClassifier

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

        Null and blank texts pool to the zero vector and all get the same score. Long texts are not
        truncated. Every row is scored, including duplicates. Existing columns with the two output
        names are overwritten; all others are preserved. Empty input returns no rows.
        """
        scored = documents.withColumn(
            "score", self._scores(documents.sparkSession, text_column)
        )
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def accepted(
        self,
        documents: DataFrame,
        min_score: float = ACCEPTANCE_THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return documents.filter(
            self._scores(documents.sparkSession, text_column) >= min_score
        )

    def probability(self, text: bytes) -> float:
        """Return the quality score of a single text."""
        features = (self.vectors.pool(text) - self.centre) / self.scale
        return float(self.network.probabilities(features))

    def _scores(self, spark: SparkSession, text_column: str) -> Column:
        model_bc = broadcast(spark, self)

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [model_bc.value.probability(text.as_py()) for text in texts],
                pa.float64(),
            )

        return score_texts(utf8(text_column))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training_rows: int = MAX_TRAINING_ROWS,
    index: RandomIndex = RandomIndex(),
    hidden_units: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit word vectors on all documents and train the classifier on a labelled sample.

    At most ``training_rows`` documents are sampled by id hash, and only their pooled vectors are
    collected to the driver. The model does not depend on row order or partitioning.

    Labels other than 0 and 1, labels with no matching document and ids with conflicting labels are
    ignored. Examples are deduplicated by id. If either class is missing, every text scores the
    smoothed prior of label 1, which is 0.5 with no examples. Other columns are ignored.
    """
    vectors = fit_word_vectors(documents, index, text_column)
    doc_id = col(id_column).cast("long").alias("id")
    label = col(label_column).cast("double")
    texts = documents.select(doc_id, utf8(text_column).alias("text"))
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(avg(label).alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        texts.select("id").distinct(), "id"
    )
    sample = valid_labels.orderBy(xxhash64("id", lit(index.seed)), "id").limit(
        training_rows
    )
    vectors_bc = broadcast(documents.sparkSession, vectors)

    def extract_features(records: Records) -> Iterator[tuple]:
        for record in records:
            yield record.id, record.label, vectors_bc.value.pool(record.text).tobytes()

    labelled = texts.join(F.broadcast(sample), "id")
    pooled = map_rows(
        labelled, extract_features, "id long, label double, features binary"
    )
    examples = sorted(first_per_key(pooled, "id", "features").collect())
    vectors_bc.unpersist()

    groups = vectors.feature_groups
    features = np.frombuffer(b"".join(row.features for row in examples), np.float32)
    features = features.reshape(-1, sum(groups)).astype(np.float64)
    centre, scale = _fit_group_scaler(features, groups)
    targets = np.array([row.label for row in examples])
    network = fit_mlp((features - centre) / scale, targets, hidden_units, index.seed)
    return QualityModel(vectors, centre, scale, network)


def _fit_group_scaler(
    features: np.ndarray, groups: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and scale that give every feature group the same total variance."""
    if not len(features):
        return np.zeros(sum(groups)), np.ones(sum(groups))
    group_std = np.sqrt(
        np.add.reduceat(features.var(axis=0), np.cumsum(groups) - groups)
    )
    return features.mean(axis=0), np.repeat(
        np.where(group_std > 0, group_std, 1), groups
    )
