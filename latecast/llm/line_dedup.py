"""Exact and near-duplicate line removal using a deletion-neighbourhood join in pure Spark SQL.

Two lines are within edit distance 1 if and only if deleting at most one character from each, at
the same position, yields the same text. Each deletion variant is hashed into a join key. All lines
that share a key are within one edit of each other, so each is compared only with the earliest.

A line has twice as many variants as characters, so two coarser joins prune candidates first. They
delete half of a line, and then a block of about the square root of its length. These filters have
no false negatives, and retain only the blocks in which a line can differ from a near duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from latecast.llm.skew import salted_join, with_group_summary
from latecast.llm.staging import keep, staging

_WHITESPACE_CHARS = " \t\v\f\r"
_DOCUMENT_KEYS = ["id", "text_key"]


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` of an earlier line in the corpus.

    Lines are split on line feeds and trimmed before comparison. They are ordered by document ID,
    then line number, and an earlier line counts even if it is itself removed. An edit inserts,
    deletes or replaces one character. ``max_edits`` must be 0 or 1; for larger values, the number
    of variants would grow polynomially with line length.

    Every row is returned with its remaining text and three counts: ``n_lines``, ``n_exact_removed``
    and ``n_near_removed``. These overwrite input columns of the same names; others are preserved.

    Blank lines are never removed. A null text stays null and has zero lines, and a text with all
    lines removed becomes empty. There is no line length limit. Rows with a null ID are returned
    unchanged. Duplicate rows are treated as one document and each gets the same result; different
    texts with the same ID are ordered by hash. Empty input returns an empty DataFrame.
    """
    if max_edits not in (0, 1):
        raise ValueError(f"max_edits must be 0 or 1, not {max_edits}")
    keyed_df = documents.select(
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_key"),
        struct("*").alias("row"),
    )
    text = col("row")[text_column].cast("string")
    texts_df = keyed_df.select(*_DOCUMENT_KEYS, text.alias("text")).filter(
        "id IS NOT NULL"
    )
    annotated_df = keyed_df.join(
        _find_lines_to_remove(texts_df, max_edits), _DOCUMENT_KEYS, "left"
    )
    annotated_df = annotated_df.withColumn("lines", split(text, "\n"))

    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), array_size(lines) - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: lines[index]), "\n"
    )
    output_columns = {
        text_column: when(isnull("removed"), text).otherwise(deduplicated_text),
        "n_lines": zeroifnull(array_size(lines)).cast("long"),
        "n_exact_removed": zeroifnull("n_exact"),
        "n_near_removed": zeroifnull("n_near"),
    }
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(f"`{name}`", value)
    return annotated_df.select(row.alias("row")).select("row.*")


def _find_lines_to_remove(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the line numbers to remove and exact/near-duplicate counts per affected document."""
    with staging(texts_df.sparkSession, "line-dedup") as materialize:
        hashed_df = materialize(_hash_lines(texts_df))
        # The two half-line hashes together form a 128-bit line fingerprint.
        grouped_df = with_group_summary(hashed_df, ["right_half", "left_half"], "place")
        is_first = col("place") == col("first")
        lines_df = materialize(
            grouped_df.withColumn("is_first", is_first).drop("first", "size")
        )
        duplicates_df = lines_df.filter("NOT is_first").select(
            "place", lit(True).alias("exact")
        )
        if max_edits:
            candidate_keys_df = materialize(
                _find_candidate_lines(lines_df.filter("is_first"))
            )
            candidates_df = materialize(_fetch_lines(texts_df, candidate_keys_df))
            blocks_df = with_group_summary(
                materialize(_generate_block_deletions(candidates_df)),
                ["key"],
                "place",
                2,
            )
            near_duplicates_df = _verify_matches(
                materialize(
                    _find_earliest_matches(_generate_character_deletions(blocks_df))
                ),
                candidates_df,
            )
            duplicates_df = duplicates_df.union(
                near_duplicates_df.select("place", lit(False))
            )
        by_document = duplicates_df.select("place.*", "exact").groupBy(*_DOCUMENT_KEYS)
        removals_df = by_document.agg(
            collect_list("number").alias("removed"),
            count_if("exact").alias("n_exact"),
            count_if(~col("exact")).alias("n_near"),
        )
        return keep(removals_df, "repeated-lines")


def _with_line_positions(lines_df: DataFrame, line: Column) -> DataFrame:
    """Return the corpus position (``place``), trimmed ``line`` and ``length`` of non-blank lines."""
    trimmed_df = lines_df.select(
        struct(*_DOCUMENT_KEYS, "number").alias("place"),
        btrim(line, lit(_WHITESPACE_CHARS)).alias("line"),
    )
    return trimmed_df.filter("line != ''").withColumn("length", length("line"))


def _block_deletion_columns(
    base_length: Column, block_index: Column, num_blocks: Column
) -> dict[str, Column]:
    """Build the columns for deleting one of ``num_blocks`` equal-sized blocks from a line.

    ``head`` and ``tail`` are the remaining prefix and suffix lengths, and ``key`` is the join key.
    ``base_length`` is the length of the shorter line in a pair. Both lines are split using it, the
    prefix from the left and the suffix from the right, so an extra character falls in the deleted
    block.
    """
    prefix_length = floor(block_index.cast("long") * base_length / num_blocks).cast(
        "int"
    )
    suffix_length = base_length - floor(
        (block_index.cast("long") + 1) * base_length / num_blocks
    ).cast("int")
    join_key = xxhash64(
        base_length,
        block_index,
        left("line", prefix_length),
        right("line", suffix_length),
    )
    return {"head": prefix_length, "tail": suffix_length, "key": join_key}


def _extract_middle(line_column: str) -> Column:
    """Return a line without its first ``head`` and last ``tail`` characters."""
    return substring(
        line_column, col("head") + 1, length(line_column) - col("head") - col("tail")
    )


def _hash_lines(texts_df: DataFrame) -> DataFrame:
    lines_df = texts_df.select(
        *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("number", "line")
    )

    def hash_without_half(half_index: int, length_delta: int) -> Column:
        return _block_deletion_columns(
            col("length") - length_delta, lit(half_index), lit(2)
        )["key"]

    return _with_line_positions(lines_df, col("line")).select(
        "place",
        hash_without_half(0, 0).alias("right_half"),
        hash_without_half(1, 0).alias("left_half"),
        hash_without_half(0, 1).alias("shorter_right"),
        hash_without_half(1, 1).alias("shorter_left"),
    )


def _find_candidate_lines(distinct_lines_df: DataFrame) -> DataFrame:
    """Return, per document, the ``numbers`` of lines that share a half-line hash with another."""
    half_hashes = array("right_half", "left_half", "shorter_right", "shorter_left")
    keys_df = distinct_lines_df.select("place", explode(half_hashes).alias("key"))
    matched_df = with_group_summary(keys_df, ["key"], "place", at_least=2).select(
        "place.*"
    )
    return matched_df.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set("number").alias("numbers")
    )


def _fetch_lines(texts_df: DataFrame, candidate_keys_df: DataFrame) -> DataFrame:
    split_df = texts_df.join(candidate_keys_df, _DOCUMENT_KEYS).withColumn(
        "lines", split("text", "\n")
    )
    exploded_df = split_df.withColumn("number", explode("numbers"))
    return _with_line_positions(exploded_df, col("lines")[col("number")])


def _generate_block_deletions(lines_df: DataFrame) -> DataFrame:
    base_lengths_df = lines_df.withColumn(
        "base", explode(array(col("length") - 1, "length"))
    )
    num_blocks = greatest(ceil(sqrt("base")), lit(1)).cast("int")
    blocks_df = base_lengths_df.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    deletions_df = blocks_df.withColumns(
        _block_deletion_columns(col("base"), col("block"), num_blocks)
    )
    return deletions_df.select(
        "place", "key", "head", "tail", _extract_middle("line").alias("content")
    )


def _generate_character_deletions(blocks_df: DataFrame) -> DataFrame:
    """Generate join keys for deleting zero or one character at each position in a block."""
    block_length = length("content")
    offset = col("at")
    num_deleted = col("deleted")
    variants_df = blocks_df.withColumn("deleted", explode(array(lit(0), lit(1))))
    variants_df = variants_df.withColumn("at", explode(sequence(lit(0), block_length)))
    suffix_length = block_length - offset - num_deleted
    return variants_df.filter(suffix_length >= 0).select(
        "place",
        xxhash64(
            "key", offset, left("content", offset), right("content", suffix_length)
        ).alias("key"),
        (col("head") + offset).alias("head"),
        (col("tail") + suffix_length).alias("tail"),
    )


def _find_earliest_matches(variants_df: DataFrame) -> DataFrame:
    """Pair each line with the earliest line for every variant key it shares.

    Distinct lines with the same key differ in one character, so the alphabet size bounds each
    window partition.
    """
    earliest_position = F.min("place").over(Window.partitionBy("key"))
    matches_df = variants_df.withColumn("earlier", earliest_position).filter(
        "earlier < place"
    )
    return matches_df.select("place", "earlier", "head", "tail").distinct()


def _verify_matches(matches_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the positions of lines confirmed to be within one edit of their earlier match.

    The common prefix and suffix are compared directly, because ``levenshtein`` takes quadratic time.
    """
    earlier_lines_df = lines_df.select(
        col("place").alias("earlier"), col("line").alias("other")
    )
    pairs_df = salted_join(
        matches_df, earlier_lines_df, "earlier", spread_by="place"
    ).join(lines_df, "place")
    same_prefix = left("line", "head") == left("other", "head")
    same_suffix = right("line", "tail") == right("other", "tail")
    edit_distance = when(
        same_prefix & same_suffix,
        levenshtein(_extract_middle("line"), _extract_middle("other")),
    )
    return pairs_df.filter(edit_distance <= 1).select("place").distinct()
