"""Word shingling and MinHash signatures for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

# MinHash values are truncated to 16 bits, so distinct values collide with probability 1/65,536.
SIGNATURE_DTYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 256
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class MinHash:
    """The near-duplicate threshold, LSH banding parameters and MinHash hash family.

    Two sets with Jaccard similarity s share a band with probability
    1 - (1 - s ** band_rows) ** bands. With the defaults, the false-negative rate is 2 in 100,000
    at exactly 75% similarity and 1 in 8 million at 80%.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be at least 1")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be above 0 and at most 100")

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values for a candidate pair.

        Set 4.5 standard deviations below the expected count at the similarity threshold.
        """
        threshold = self.threshold_percent / 100
        return math.floor(
            self.hashes * threshold
            - 4.5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles.

        Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than
        ``shingle_words`` yields a single shingle, and a text with no words yields none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        num_shingles = len(word_hashes) - width + 1
        hashes = sum(
            word_hashes[i : i + num_shingles] * self._word_factors[i]
            for i in range(width)
        )
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature using multiply-add-shift, (a x + b mod 2**64) >> 32."""
        multipliers, offsets = self._family
        keys = shingles >> _HALF_WORD_BITS
        min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            values = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
            values += offsets
            np.minimum(min_hashes, values.min(axis=1), out=min_hashes)
        return (min_hashes >> _HALF_WORD_BITS).astype(SIGNATURE_DTYPE).tobytes()

    def similar(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the ``candidates`` that meet the Jaccard threshold with ``shingles``.

        All shingle sets must be non-empty.
        """
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        matches = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersections = np.add.reduceat(
            matches, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersections >= self.threshold_percent * (
            len(shingles) + sizes - intersections
        )

    @cached_property
    def _word_factors(self) -> np.ndarray:
        return self._numbers("word", self.shingle_words) | np.uint64(1)

    @cached_property
    def _family(self) -> np.ndarray:
        return self._numbers("hash", 2 * self.hashes).reshape(2, self.hashes, 1)

    def _numbers(self, namespace: str, count: int) -> np.ndarray:
        keys = (f"{namespace} {index}".encode() for index in range(count))
        return np.array(
            [xxhash.xxh3_64_intdigest(key, self.seed) for key in keys], np.uint64
        )
