"""Text tokenization using a ``tokenizers`` file. Token id sequences are stored as little-endian uint32 bytes."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallygrid.llm.tasks import (
    factorise,
    lookup_sorted,
    lengths_to_offsets,
    expand_ranges,
)
from tallygrid.llm.text import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXTS_PER_BATCH = 2048


class TextEncoder:
    """Encodes whole texts without adding special tokens. Special token strings in the input are treated as text."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text("utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        return self._encode_strings(texts.to_pylist())

    def _encode_strings(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_BATCH], add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), lengths_to_offsets([len(ids) for ids in encoded])


class WordEncoder(TextEncoder):
    """A caching encoder for tokenizers that split on whitespace and discard it.

    Produces the same ids as ``TextEncoder`` several times faster. Each distinct word is encoded once and cached by its
    hash. The cache is cleared once it holds more than ``capacity`` ids or words.
    """

    def __init__(self, tokenizer_path: str, capacity: int = 8_000_000):
        super().__init__(tokenizer_path)
        self._capacity = capacity
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if max(len(self._ids), len(self._hashes)) > self._capacity:
            self._forget()
        words = split_words(texts)
        distinct_hashes, codes = factorise(words.hashes)
        word_indices = np.empty(len(distinct_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        cache_misses = word_indices[~lookup_sorted(self._hashes, distinct_hashes)[1]]
        data = words.data.tobytes()
        bounds = zip(
            words.starts[cache_misses].tolist(), words.ends[cache_misses].tolist()
        )
        self._remember(
            words.hashes[cache_misses],
            *self._encode_strings([data[start:end].decode() for start, end in bounds]),
        )

        cache_indices = np.searchsorted(self._hashes, distinct_hashes)
        starts = self._starts[cache_indices].take(codes)
        lengths = self._lengths[cache_indices].take(codes)
        return (
            self._ids.take(expand_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.text_offsets],
        )

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts, insert_indices, len(self._ids) + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_indices, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, TOKEN_ID_DTYPE)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)
