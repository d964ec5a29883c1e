"""Jobs that run the corpus operators on a directory of tables, using production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from latecast.llm.embedding_dedup import find_near_duplicate_vectors
from latecast.llm.licenses import scan_licenses
from latecast.llm.line_dedup import drop_duplicate_lines
from latecast.llm.minhash import find_near_duplicate_groups
from latecast.llm.mixing import MixtureConfig, Source, plan_mixture
from latecast.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from latecast.llm.packing import tokenize_and_chunk, pack_chunks
from latecast.llm.quality import QualityModel, fit_quality_model
from latecast.llm.token_counts import count_section_tokens
from latecast.llm.tokenizing import resolve_tokenizer_path
from latecast.session import estimated_bytes
from latecast.sources.tables import table_path

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"

_MIN_BYTES_PER_TASK = 2**20
_SCAN_SPLIT_BYTES = 2**27


def _round_robin_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


TRAINING_MIXTURE = MixtureConfig(_round_robin_weights, volume=1.5, max_copies=2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``, failing if it is missing.

    Tables with only a few small files are repartitioned, as each file would use just one core.
    """
    df = spark.read.parquet(table_path(data_dir, table_name))
    size_bytes = estimated_bytes(df)
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    needs_repartition = (
        size_bytes < _SCAN_SPLIT_BYTES and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions) if needs_repartition else df


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least 75%."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with lines within edit distance 1 of an earlier line removed."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return drop_duplicate_lines(documents_df.select("doc_id", "text"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and checksum."""
    chunks_df = build_checksummed_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks_df.drop("ids"))


def build_checksummed_chunks(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of token ``ids`` and add an ``ids_crc32`` checksum."""
    chunks_df = tokenize_and_chunk(
        documents_df, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def plan_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document for a 150% mixture with source weights 3, 1, 2, ..."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return plan_mixture(documents_df, TRAINING_MIXTURE).drop("row_key")


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document declares and the uses they permit."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine similarity >= 0.98 within its label."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings_df, threshold=0.98, label_column="label"
    )


def count_sentence_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and per sentence."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return count_section_tokens(
        documents_df, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    scored_df = train_quality_model(documents_df, data_dir).score(documents_df)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(documents_df: DataFrame, data_dir: str) -> QualityModel:
    """Train a document quality classifier on the two thirds of ``labels`` that are not held out."""
    labels_df = read_corpus_table(documents_df.sparkSession, data_dir, "labels")
    return fit_quality_model(documents_df, labels_df.filter(~_is_held_out()))


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector whose id is divisible by 20."""
    index = build_index(
        filter_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    )
    return find_nearest_neighbours(
        index, index.entries.filter(col("id") % 20 == 0), k=20
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
