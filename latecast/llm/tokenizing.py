"""Tokenizer wrappers for use inside Spark tasks.

The vocabulary file is read once on the driver and then broadcast, so executors need no local copy.
Each Python worker builds the tokenizer lazily and reuses it across tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE. Whitespace runs are split every 500,000 characters
# because the regex engine's stack overflows on runs of a million.
BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,500000}(?!\S)|\s+"

_TEXTS_AT_ONCE = 1024
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 200
_SEPARATOR = "\x01"
_WHITESPACE_PROBE_TEXT = " It's  3.5 km,\tisn't\vit\f?\r\n\nYes - é ok. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _load_untruncated_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _to_binary_array(
    offsets: np.ndarray, data: np.ndarray | pa.Buffer
) -> pa.BinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class IdEncoder:
    """Encodes text as little-endian 32-bit token ids using a ``tokenizers`` JSON file.

    If the tokenizer discards whitespace, a word has the same ids in any context, so each word is
    encoded once and cached, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
        """Yield token ids in batches, without truncation or special tokens. Nulls are not allowed."""
        encode_batch = self._by_words if self._drops_white_space else self._one_by_one
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            yield encode_batch(texts.slice(start, _TEXTS_AT_ONCE))
            pa.default_memory_pool().release_unused()

    def _by_words(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        ends = np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int32)
        return _to_binary_array(
            np.insert(ends, 0, 0)[words.offsets.to_numpy()], ids.buffers()[2]
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._word_ids.nbytes > _MAX_CACHE_BYTES
        ):
            # Evict the newest entries, since words first seen late tend to be the rarest.
            new_size = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:new_size],
                self._word_ids[:new_size],
            )
        # Build the hash table on the few requested words rather than on the much larger cache.
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._together, chunks)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._word_ids.take(indices)

    def _together(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode all words in one tokenizer call and split the result on a separator token.

        Falls back to one call per word if the separator does not delimit them unambiguously.
        """
        ids = self._ids(
            f" {_SEPARATOR} ".encode().join(words.to_pylist()).decode(errors="replace")
        )
        sep_idx = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(sep_idx) != len(words) - 1:
            return self._one_by_one(words)
        ends = np.append(sep_idx, len(ids)) - np.arange(len(words))
        return _to_binary_array(
            np.append(0, ends) * TOKEN_ID_DTYPE.itemsize, np.delete(ids, sep_idx)
        )

    def _one_by_one(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        ids = [
            self._ids(text.as_py().decode(errors="replace")).tobytes() for text in texts
        ]
        return pa.array(ids, pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_untruncated_tokenizer(self._definition)

    @cached_property
    def _separator(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    @cached_property
    def _drops_white_space(self) -> bool:
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _WHITESPACE_PROBE_TEXT.split()]
        )
        return np.array_equal(per_word_ids, self._ids(_WHITESPACE_PROBE_TEXT))


class SpanEncoder:
    """Computes token character spans using a ``.tiktoken`` rank file or a ``tokenizers`` file."""

    def __init__(self, path: str, pattern: str = BYTE_BPE_PATTERN) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._is_rank_file = Path(path).suffix == ".tiktoken"
        self._pattern = pattern

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token.

        A token that contains only part of a multi-byte character spans that whole character.
        """
        if not self._is_rank_file:
            offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
            starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
            return starts, ends
        encoding, bytes_per_token = self._ranked
        byte_lengths = bytes_per_token[
            encoding.encode_to_numpy(text, disallowed_special=())
        ]
        ends = np.cumsum(byte_lengths)
        if text.isascii():
            return ends - byte_lengths, ends
        char_counts = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
        return char_counts[ends - byte_lengths] - 1, char_counts[ends - 1]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = _load_untruncated_tokenizer(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _ranked(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        entries = map(str.split, self._definition.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        bytes_per_token = np.zeros(max(ranks.values()) + 1, np.int64)
        bytes_per_token[list(ranks.values())] = [len(token) for token in ranks]
        encoding = tiktoken.Encoding(
            "ranks", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, bytes_per_token
