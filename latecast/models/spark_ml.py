"""Build feature vectors for Spark ML estimators and extract scores from fitted models."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit

from latecast.functions.values import array_literal, quoted
from latecast.models.design import Design, coded_name


def standardised(design: Design) -> list[Column]:
    """Return expressions that median-impute and standardise an encoded table's numeric features."""
    statistics = (
        values.tolist() for values in (design.median, design.mean, design.scale)
    )
    return [
        (coalesce(coded_name(column), lit(median)) - mean) / scale
        for column, median, mean, scale in zip(design.columns, *statistics)
    ]


def with_features(encoded_df: DataFrame, design: Design) -> DataFrame:
    """Add a Spark ML ``features`` vector of the design's slots, computed entirely in the JVM."""
    numeric_cols = {
        f"_number_{slot}": value for slot, value in enumerate(standardised(design))
    }
    index_cols = {}
    for column in np.unique(design.columns[design.numeric :]):
        codes, name = design.codes[design.columns == column], f"_place_{column}"
        code_to_index = np.full(codes[-1] - codes[0] + 1, len(codes))
        code_to_index[codes - codes[0]] = np.arange(len(codes))
        code_offset = col(coded_name(column)) - int(codes[0])
        category_index = get(array_literal(code_to_index.tolist(), "int"), code_offset)
        # Categories without a slot map to the last index, which OneHotEncoder drops.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(codes) + 1}}
        index_cols[name] = coalesce(category_index, lit(len(codes))).alias(
            name, metadata=metadata
        )
    df = encoded_df.select("*", *index_cols.values())
    one_hot_cols = [f"{name}_ones" for name in index_cols]
    if index_cols:
        df = (
            OneHotEncoder(inputCols=[*index_cols], outputCols=one_hot_cols)
            .fit(df)
            .transform(df)
        )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(df.withColumns(numeric_cols)).select(
        *encoded_df.columns, "features"
    )


def with_score(features_df: DataFrame, model: Transformer) -> DataFrame:
    """Replace ``features`` with a classifier's ``score`` and its ``predicted`` class.

    The score is the delay probability, falling back to the raw prediction and then to null.
    """
    scored_df = model.transform(features_df)
    score_cols = [
        name for name in ("probability", "rawPrediction") if name in scored_df.columns
    ]
    score = (
        vector_to_array(col(score_cols[0]))[1]
        if score_cols
        else lit(None).cast("double")
    )
    passthrough_cols = (
        quoted(name) for name in features_df.columns if name != "features"
    )
    return scored_df.select(
        *passthrough_cols, score.alias("score"), expr("int(prediction) AS predicted")
    )
