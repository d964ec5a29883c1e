"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, including extra ones, and return an empty
result for empty input. Texts are never truncated, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from latecast.llm.jobs import (
    TRAINING_MIXTURE,
    build_checksummed_chunks,
    train_quality_model,
    read_corpus_table,
)
from latecast.llm.line_dedup import drop_duplicate_lines
from latecast.llm.minhash import drop_near_duplicates
from latecast.llm.mixing import mix_sources
from latecast.llm.packing import pack_chunks
from latecast.llm.staging import keep, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the ``labels`` table.

    Scores depend only on the text, with null treated as empty. Without labels, all rows are kept.
    """
    return train_quality_model(docs, sf_dir).accepted(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Rows with no lines removed are unchanged,
    including null or blank texts and rows with a null id. Duplicate rows are preserved.
    """
    passthrough_struct = struct("*").dropFields("text").alias("others")
    deduplicated_df = drop_duplicate_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    is_modified = col("n_exact_removed") + col("n_near_removed") > 0
    output_columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in output_columns:
        output_columns["n_chars"] = when(is_modified, length("text")).otherwise(
            output_columns["n_chars"]
        )
    filtered_df = deduplicated_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts are kept. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mixture, returning each row zero, one or two times.

    A null source is treated as a separate source, and texts with no words are never sampled.
    """
    return mix_sources(docs, TRAINING_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and position in a 2,048-token sequence.

    Every copy of a document is packed, and a null text produces only the end token.
    """
    return pack_chunks(build_checksummed_chunks(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_stage_name, final_stage) = STAGES
    with staging(spark, "corpus-pipeline") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), final_stage_name)
