"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours across the corpus. Words are hashed into a fixed number of buckets, so
the table size is independent of the corpus. Word shapes (the character classes at the start and
end of a word) are embedded the same way, which provides a signal for rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from latecast.llm.tasks import Records, map_groups, map_rows, utf8

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACE_BYTE = ord(" ")
# Character classes for word shapes. Two more classes cover other ASCII and non-ASCII bytes.
_CHAR_CLASSES = (" ", ascii_lowercase, ascii_uppercase, digits, ".,;:", "!?", "'\"()-")
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2

_BLOCK_ROWS = 256
_BLOCKS_PER_BATCH = 32
_PARTITIONS_PER_SUM = 1024
_WORDS_AT_ONCE = 65_536


@dataclass(frozen=True)
class RandomIndex:
    """Word hashing and sparse random index vectors, generated deterministically from the seed."""

    word_buckets: int = 2**16
    dimensions: int = 32
    nonzeros: int = 4
    seed: int = 42

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of the embedding table, with one row per word bucket and per word shape."""
        return self.word_buckets + _NUM_CHAR_CLASSES**3, self.dimensions

    def rows(self, text: bytes) -> np.ndarray:
        """Return a (2, n) array of table row indices for the text's n words and their shapes."""
        data = np.frombuffer(
            b" " + text.translate(_WHITESPACE_TO_SPACE) + b" ", np.uint8
        )
        is_space = data == _SPACE_BYTE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        if not len(boundaries):
            return np.empty((2, 0), np.int64)
        starts = boundaries[::2] + 1
        ends = boundaries[1::2]
        bigrams = data[:-1].astype(np.uint16) << 8 | data[1:]
        word_ids = (
            np.add.reduceat(self._pair_codes.take(bigrams), starts) % self.word_buckets
        )
        first, penultimate, last = (
            self._kinds.take(data[pos]) for pos in (starts, ends - 1, ends)
        )
        shape_ids = (first * _NUM_CHAR_CLASSES + penultimate) * _NUM_CHAR_CLASSES + last
        return np.stack([word_ids, self.word_buckets + shape_ids])

    def add_index_vectors(
        self, table: np.ndarray, target_rows: np.ndarray, source_rows: np.ndarray
    ):
        """Add the index vectors of ``source_rows`` to ``target_rows`` of ``table``, in place."""
        positions, signs = self._index_vectors
        flat_indices = (target_rows * self.dimensions)[..., None] + positions.take(
            source_rows, axis=0
        )
        np.add.at(
            table.reshape(-1),
            flat_indices.ravel(),
            signs.take(source_rows, axis=0).ravel(),
        )

    @cached_property
    def _index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and signs of each vector's +1 or -1 entry in each of ``nonzeros`` segments."""
        rng = np.random.RandomState(self.seed)
        size = (self.shape[0], self.nonzeros)
        segment_width = self.dimensions // self.nonzeros
        positions = rng.randint(segment_width, size=size) + segment_width * np.arange(
            self.nonzeros
        )
        return positions.astype(np.int16), rng.choice(np.array([-1, 1], np.int32), size)

    @cached_property
    def _pair_codes(self) -> np.ndarray:
        """A random code per byte bigram. A word's hash is the sum of its bigram codes."""
        codes = np.random.RandomState(self.seed + 1).randint(
            2**31, size=(256, 256), dtype=np.int64
        )
        codes[_SPACE_BYTE] = 0
        return codes.ravel()

    @cached_property
    def _kinds(self) -> np.ndarray:
        class_ids = np.where(
            np.arange(256) < 128, len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1
        )
        for class_id, characters in enumerate(_CHAR_CLASSES):
            class_ids[list(characters.encode())] = class_id
        return class_ids


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with a unit vector for each row of a ``RandomIndex``."""

    index: RandomIndex
    table: np.ndarray

    @property
    def feature_groups(self) -> list[int]:
        """The width of each feature group in a pooled vector."""
        return [self.index.dimensions, self.index.dimensions, 1]

    def pool(self, text: bytes) -> np.ndarray:
        """Concatenate the mean word vector, mean shape vector and mean cosine of adjacent words."""
        word_ids, shape_ids = self.index.rows(text)
        word_sum = np.zeros(self.index.dimensions)
        cosine_sum = 0.0
        for start in range(0, len(word_ids), _WORDS_AT_ONCE):
            vectors = self.table.take(
                word_ids[start : start + _WORDS_AT_ONCE + 1], axis=0
            )
            word_sum += np.einsum("ij->j", vectors[:_WORDS_AT_ONCE])
            cosine_sum += float(np.vdot(vectors[1:], vectors[:-1]))
        num_buckets = self.index.word_buckets
        shape_counts = np.bincount(
            shape_ids - num_buckets, minlength=len(self.table) - num_buckets
        )
        shape_sum = shape_counts.astype(np.float32) @ self.table[num_buckets:]
        sums = np.concatenate([word_sum, shape_sum, [cosine_sum]])
        return (sums / max(len(word_ids), 1)).astype(np.float32)


def fit_word_vectors(
    documents: DataFrame, index: RandomIndex = RandomIndex(), text_column: str = "text"
) -> WordVectors:
    """Fit word vectors on all documents, using a context window of one word on each side.

    A word's vector is the sum of its L2-normalised context and index vectors. Each task accumulates
    a local table, and these are merged block by block in a two-stage aggregation. The sums are
    integers, so they do not depend on row order or partitioning.
    """
    block_offsets = range(0, index.shape[0], _BLOCK_ROWS)

    def sum_contexts(records: Records) -> Iterator[tuple]:
        table = np.zeros(index.shape, np.int32)
        for record in records:
            rows = index.rows(record.text)
            for start in range(0, rows.shape[1], _WORDS_AT_ONCE):
                batch = rows[:, start : start + _WORDS_AT_ONCE + 1]
                index.add_index_vectors(table, batch[:, 1:], batch[:, :-1])
                index.add_index_vectors(table, batch[:, :-1], batch[:, 1:])
        partition_group = TaskContext.get().partitionId() // _PARTITIONS_PER_SUM
        for block in block_offsets:
            if (sums := table[block : block + _BLOCK_ROWS]).any():
                yield block, partition_group, sums.astype(np.int64).tobytes()

    def merge_partial_sums(records: Records) -> Iterator[tuple]:
        total = 0
        for record in records:
            total = total + np.frombuffer(record.sums, np.int64)
        yield record.block, 0, total.tobytes()

    schema = "block int, group int, sums binary"
    texts = documents.select(utf8(text_column).alias("text"))
    sums = map_rows(texts, sum_contexts, schema, _BLOCKS_PER_BATCH)
    for keys in (["block", "group"], ["block"]):
        sums = map_groups(
            sums, keys, merge_partial_sums, schema, batch_rows=_BLOCKS_PER_BATCH
        )

    contexts = np.zeros(index.shape, np.float32)
    index_vectors = np.zeros(index.shape, np.int32)
    for block, _, total in sums.collect():
        values = np.frombuffer(total, np.int64).reshape(-1, index.dimensions)
        contexts[block : block + _BLOCK_ROWS] = values
    all_rows = np.arange(index.shape[0])
    index.add_index_vectors(index_vectors, all_rows, all_rows)
    return WordVectors(
        index,
        _l2_normalise(
            _l2_normalise(contexts) + _l2_normalise(index_vectors.astype(np.float32))
        ),
    )


def _l2_normalise(table: np.ndarray) -> np.ndarray:
    return table / np.maximum(
        np.linalg.norm(table, axis=1, keepdims=True), np.float32(1e-9)
    )
