"""Text utilities shared by the operators. Whitespace handling and lowercasing are ASCII-only."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, replace, translate

from tallygrid.llm.tasks import flatten_bytes

WHITE_SPACE = " \t\n\v\f\r"

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def id_and_text() -> tuple[Column, Column]:
    """Return ``doc_id`` and ``text`` cast to the types that tasks expect. Null text becomes an empty string."""
    return col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacement works on bytes and is several times faster than a regex."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, with each word's byte range in ``data`` and its 64-bit hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on whitespace and hash each word. Only unusually long words require per-word Python objects."""
    data, offsets = flatten_bytes(texts)
    starts, ends = _find_word_boundaries(data, offsets)
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    hashes = splitmix64_mix(lengths.astype(np.uint64))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        indices = np.flatnonzero(lengths > byte_offset) if byte_offset else slice(None)
        chunk = (
            uint64_windows[starts[indices] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - byte_offset, 8)]
        )
        hashes[indices] = splitmix64_mix(hashes[indices] ^ chunk)
    for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return WordBatch(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
