"""Pack tokenised documents into training sequences with the minimum bin slack heuristic.

Bin packing depends only on chunk lengths, and the number of distinct lengths is bounded by the
sequence capacity. Bins are therefore planned on the length histogram, whose size is independent of
the corpus, and each chunk is assigned to a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from latecast.llm.skew import with_salted_rank
from latecast.llm.staging import keep
from latecast.llm.tasks import broadcast, utf8
from latecast.llm.tokenizing import TOKEN_ID_DTYPE, IdEncoder
from latecast.session import create_local_df

SEQUENCE_TOKENS = 2048

_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, per_bin long, first_bin long, "
    "first_offset long"
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``eos_token_id``, and split those longer than ``capacity``.

    Returns one row per chunk: the id, ``piece`` (zero-based chunk index), ``start`` (token offset
    in the document), ``length`` and ``ids`` (token ids as little-endian uint32).

    Null or empty text yields only the EOS token. Every row is treated as a separate document,
    including duplicates and rows with a null id. Other columns are ignored. Empty input returns
    no rows.
    """
    encoder_bc = broadcast(documents.sparkSession, IdEncoder(tokenizer_path))
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    token_bytes = TOKEN_ID_DTYPE.itemsize

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encoder_bc.value.encode(texts)

    tokens = concat(encode_texts(utf8(text_column)), lit(eos_bytes))
    tokenized = documents.select(
        col(id_column).cast("long").alias("id"), tokens.alias("tokens")
    )
    byte_offsets = sequence(lit(0), F.length("tokens") - 1, lit(capacity * token_bytes))
    chunks = tokenized.select(
        "*", posexplode(byte_offsets).alias("piece", "first_byte")
    )
    ids = substring("tokens", col("first_byte") + 1, lit(capacity * token_bytes))
    return chunks.select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length(ids) / token_bytes).cast("long").alias("length"),
        ids.alias("ids"),
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack chunks by ``length``, adding ``sequence_id`` and the ``offset`` in that sequence.

    Sequences are contiguous from 0 and hold at most ``capacity`` tokens. Chunks of equal length are
    ordered by row hash, which also shuffles the corpus. Duplicate rows each get their own slot.
    Existing columns with the two output names are overwritten; all others are preserved. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    df = chunks.select(col("length").cast("long"), struct("*").alias("row"))
    df = keep(df.withColumn("draw", xxhash64("row")), "pieces")
    length = col("length")
    counts = dict(
        df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = create_local_df(
        chunks.sparkSession, _generate_slots(plan_bins(counts, capacity)), _SLOT_SCHEMA
    )

    rank = col("rank")
    slot_index = col("rank") - col("first_rank")
    per_bin = col("per_bin")
    join_condition = (
        (length == col("slot_length")) & (slot_index >= 0) & (rank < col("end_rank"))
    )
    assigned = with_salted_rank(df, ["length"], "draw").join(
        F.broadcast(slots), join_condition
    )
    return assigned.select(
        "row.*",
        (col("first_bin") + call_function("div", slot_index, per_bin)).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % per_bin * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and chunk ``lengths`` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths), each with the number of bins that use it.

    Each bin starts with the longest remaining chunk and is filled with the subset of the others
    that minimises slack (Fleszar and Hindi, 2002). A pattern stays optimal while enough of its
    chunks remain, so it is applied as many times as possible in one step. Each step reduces some
    length to fewer than ``capacity`` chunks and under half its previous count, which bounds the
    number of steps by roughly ``capacity * log(capacity)``.
    """
    remaining = Counter(counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        free_space = capacity - longest
        candidates = (
            length
            for length in reversed(lengths[: bisect_right(lengths, free_space)])
            for _ in range(
                min(remaining[length] - (length == longest), free_space // length)
            )
        )
        pattern = Counter([longest, *solve_subset_sum(candidates, free_space)])
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, num_bins


def solve_subset_sum(lengths: Iterable[int], max_sum: int) -> list[int]:
    """Return the subset of ``lengths`` with the largest sum not exceeding ``max_sum``.

    Ties go to the subset that ends earliest in the input. ``reachable`` is a bitset in which bit s
    is set if some subset of the lengths seen so far sums to s.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in lengths:
        history.append((length, reachable))
        reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    subset, remaining = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            subset.append(length)
            remaining -= length
    return subset


def _generate_slots(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield the rank range, first bin and offset for each length in each packing pattern."""
    next_rank, first_bin = Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * per_bin, per_bin, first_bin, offset
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        first_bin += num_bins
