"""Byte-level BPE using ``tiktoken`` rank files, with support for distributing one long text across tasks.

A text is split into overlapping chunks, and each is pre-tokenized independently. A chunk's first boundaries may be
wrong, but once it reaches a boundary that the previous chunk also found, all later boundaries agree. These shared
boundaries are used as split points, and the pieces between them encode to the same token IDs as the full text.
"""

import base64
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    length,
    monotonically_increasing_id,
    substring,
    when,
)

from tallygrid.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    map_text_slices,
    lengths_to_offsets,
    slice_batches,
)
from tallygrid.llm.text import id_and_text
from tallygrid.llm.tokens import TOKEN_ID_DTYPE
from tallygrid.operators.reuse import checkpoint_to_parquet

# GPT-2 pre-tokenization: contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine fails on a match of about a million characters.
_MAX_SAFE_TEXT_LENGTH = 500_000


class ByteBpe:
    """A byte-level BPE tokenizer. The pattern must match every character and must not use lookbehind."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN):
        self._lines = Path(ranks_file).read_bytes()
        self._pattern = pattern

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        encoded_pretokens = (
            self._merging.encode_ordinary(match[0])
            for match in regex.finditer(self._pattern, text)
        )
        return np.fromiter(
            (token for tokens in encoded_pretokens for token in tokens), TOKEN_ID_DTYPE
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each token ID sequence to bytes. These may be invalid UTF-8, since a token can end mid-character."""
        data, offsets = flatten_bytes(ids)
        tokens = self._tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        decoded, token_offsets = flatten_bytes(tokens)
        return to_binary_array(
            decoded, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    def boundaries(self, chunk: str) -> list[int]:
        """Return a chunk's pre-token start offsets, except the last, which may be an artifact of chunking."""
        return [match.start() for match in regex.finditer(self._pattern, chunk)][:-1]

    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._lines.splitlines())
        }

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "merging",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks().items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )


def encode_texts(
    docs: DataFrame, bpe: ByteBpe, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``, with IDs packed as little-endian uint32 and no special tokens.

    Texts that fit in one chunk are encoded without a shuffle. Longer texts are distributed across the cluster.
    If adjacent chunks share no boundary within their ``overlap``, the rest of that text is encoded as one piece, so the
    chunk size never affects the result. Null or empty text produces no tokens. Rows are processed independently, so
    ``doc_id`` may be null or duplicated. Empty input produces empty output.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(bpe)
    texts = docs.select(*id_and_text())
    is_long = length("text") > chunk_chars
    chunks = checkpoint_to_parquet(
        _split_into_chunks(texts.filter(is_long), chunk_chars, overlap)
    )
    pieces = _stitch_chunks(
        chunks,
        _find_overlap_boundaries(chunks, bpe_broadcast, chunk_chars, overlap),
        chunk_chars,
    )
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids")
    encoded_long_texts = (
        _encode_pieces(pieces, bpe_broadcast)
        .groupBy("row", "doc_id")
        .agg(concatenated_ids)
        .drop("row")
    )
    return _encode_pieces(texts.filter(~is_long), bpe_broadcast).unionByName(
        encoded_long_texts
    )


def decode_ids(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's token IDs to raw bytes, returning ``(doc_id, ids, decoded)``.

    Null ``ids`` produce no bytes. Out-of-vocabulary IDs fail the job.
    """
    bpe_broadcast = encoded_df.sparkSession.sparkContext.broadcast(bpe)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("decoded", bpe_broadcast.value.decode(batch["ids"]))

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    schema = "doc_id long, ids binary, decoded binary"
    return map_batches(
        ids_df, lambda batches: map(decode_batch, slice_batches(batches, "ids")), schema
    )


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks.

    ``row`` is a surrogate key that distinguishes duplicate rows. It is stable only once the chunks are checkpointed.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, chunk_indices, chunks = zip(
            *[
                (row_index, chunk_index, text[start : start + chunk_chars + overlap])
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk_index, start in enumerate(range(0, len(text), chunk_chars))
            ]
        )
        keys = {name: batch[name].take(list(row_indices)) for name in ("row", "doc_id")}
        return pa.record_batch(
            {**keys, "chunk": list(chunk_indices), "text": list(chunks)}
        )

    texts_with_row_id = texts.withColumn("row", monotonically_increasing_id())
    return map_text_slices(
        texts_with_row_id, split_batch, "row long, doc_id long, chunk long, text string"
    )


def _find_overlap_boundaries(
    chunks: DataFrame, bpe_broadcast: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Find the pre-token boundaries in each chunk's ``head`` and ``tail`` overlaps, as offsets within each overlap."""

    def find_boundaries(batch: pa.RecordBatch) -> pa.RecordBatch:
        heads, tails = [], []
        for chunk in batch["text"].to_pylist():
            offsets = np.array(bpe_broadcast.value.boundaries(chunk), np.int64)
            heads.append(offsets[offsets < overlap])
            tails.append(
                [
                    offset - chunk_chars
                    for offset in offsets[offsets >= chunk_chars]
                    if _is_safe_boundary(chunk, offset)
                ]
            )
        boundary_arrays = {
            name: pa.array(offset_lists, pa.list_(pa.int64()))
            for name, offset_lists in (("head", heads), ("tail", tails))
        }
        return pa.record_batch(
            {"row": batch["row"], "chunk": batch["chunk"], **boundary_arrays}
        )

    repartitioned = chunks.drop("doc_id").repartition("row", "chunk")
    return map_text_slices(
        repartitioned,
        find_boundaries,
        "row long, chunk long, head array<long>, tail array<long>",
    )


def _is_safe_boundary(chunk: str, boundary: int) -> bool:
    """Check that a boundary neither follows whitespace nor is adjacent to an unassigned code point.

    Whitespace splits differently at the end of a text, and regex engines may disagree on new Unicode characters.
    """
    before, after = chunk[boundary - 1 : boundary + 1]
    return not before.isspace() and "Cn" not in map(
        unicodedata.category, (before, after)
    )


def _stitch_chunks(
    chunks: DataFrame, boundaries: DataFrame, chunk_chars: int
) -> DataFrame:
    """Reassemble chunks into non-overlapping ``(row, doc_id, piece, text)`` rows, split at shared boundaries."""
    chunk_window = Window.partitionBy("row").orderBy("chunk")
    split_point = when(col("chunk") == 0, 0).otherwise(
        array_min(array_intersect("head", lag("tail").over(chunk_window)))
    )
    chunk_ranges = (
        boundaries.select("row", "chunk", split_point.alias("seam"))
        .withColumn("in_step", bool_and(isnotnull("seam")).over(chunk_window))
        .withColumn("start", when(col("in_step"), col("seam")).otherwise(0))
        .withColumn("end", chunk_chars + lead("start", default=0).over(chunk_window))
        .withColumn(
            "piece", F.max(when(col("in_step"), col("chunk"))).over(chunk_window)
        )
    )
    return (
        chunks.join(chunk_ranges, ["row", "chunk"])
        .withColumn(
            "text", substring("text", col("start") + 1, col("end") - col("start"))
        )
        .groupBy("row", "doc_id", "piece")
        .agg(expr("listagg(text) WITHIN GROUP (ORDER BY chunk)").alias("text"))
    )


def _encode_pieces(pieces: DataFrame, bpe_broadcast: Broadcast) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = [
            bpe_broadcast.value.encode(text) for text in batch["text"].to_pylist()
        ]
        ids = to_binary_array(
            np.concatenate(encoded, dtype=TOKEN_ID_DTYPE),
            lengths_to_offsets([len(token_ids) for token_ids in encoded]),
        )
        return batch.drop_columns("text").append_column("ids", ids)

    return map_text_slices(
        pieces, encode_batch, f"{pieces.drop('text').schema.toDDL()}, ids binary"
    )
