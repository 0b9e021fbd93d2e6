"""Pack documents into training sequences for a fixed context window, minimising splits and padding."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    repeat,
    sort_array,
    sqrt,
    unhex,
    when,
    xxhash64,
)

from tallygrid.llm.packing_plan import Pack, plan_extra_splits, plan_packs
from tallygrid.llm.tasks import to_binary_array, map_text_slices, lengths_to_offsets
from tallygrid.llm.text import id_and_text
from tallygrid.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.operators.reuse import checkpoint_to_parquet

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int,
    end_id: int,
    content: Column | str = "ids",
    max_padding: float = 0.02,
) -> DataFrame:
    """Return ``(doc_id, start, length, content, doc_tokens, sequence_id, offset)`` for each packed document chunk.

    Each row is tokenized, terminated with ``end_id`` and split after every full window. If the remainders would force
    padding above ``max_padding``, lengths that pack poorly are split further, which takes a second pass over the texts.
    Sequences are numbered from 0 and filled contiguously from offset 0. ``content`` selects what a chunk retains of its
    ``ids``; pass a digest to avoid shuffling token ids when only the layout is needed.

    A null or empty text yields only ``end_id``, and texts may have any length. Every row produces its own chunks, even
    with a null or duplicate id. Chunks of equal length are assigned to slots by a hash of their columns, so the result
    does not depend on partitioning. Empty input produces empty output.

    Only the length histogram is collected, and only the plan is broadcast. Both are bounded by the window size.
    """

    def build_chunks(
        splits: Mapping[int, Sequence[int]],
    ) -> tuple[DataFrame, dict[int, int]]:
        tokenized = _tokenize_and_split(docs, encoder, window, end_id, splits)
        checkpointed = checkpoint_to_parquet(
            tokenized.select("doc_id", "start", "length", content, "doc_tokens")
        )
        return checkpointed, dict(checkpointed.groupBy("length").count().collect())

    chunks, histogram = build_chunks({})
    if splits := plan_extra_splits(histogram, window, max_padding):
        chunks, histogram = build_chunks(splits)
    slots = _build_slots(docs.sparkSession, plan_packs(histogram, window))

    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    return (
        _rank_within_length(chunks, histogram, window)
        .join(slots, join_condition)
        .select(
            *chunks.columns,
            (
                col("first_sequence")
                + call_function("div", rank_in_slot, col("copies"))
            ).alias("sequence_id"),
            (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunk token ids into ``(sequence_id, n_tokens, offsets, ids)``; ``offsets`` marks each chunk's start.

    Sequences are padded to the window, except those with a power-of-two length, which can be batched at that length.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, window - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return sequences.withColumn("ids", concat("ids", padding))


def _tokenize_and_split(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int,
    end_id: int,
    splits: Mapping[int, Sequence[int]],
) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def get_chunk_lengths(doc_length: int) -> list[int]:
        full_windows, remainder = divmod(doc_length, window)
        return [
            *[window] * full_windows,
            *splits.get(remainder, [remainder] if remainder else []),
        ]

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_lengths = [
            get_chunk_lengths(doc_length) for doc_length in doc_lengths.tolist()
        ]
        doc_indices = np.repeat(
            np.arange(len(batch)), [len(lengths) for lengths in chunk_lengths]
        )
        chunk_offsets = lengths_to_offsets(np.concatenate(chunk_lengths))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1]
                - lengths_to_offsets(doc_lengths)[doc_indices],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(
                    np.insert(token_ids, offsets[1:], end_id), chunk_offsets
                ),
                "doc_tokens": doc_lengths[doc_indices],
            }
        )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_text_slices(docs.select(*id_and_text()), chunk_batch, schema)


def _rank_within_length(
    chunks: DataFrame, histogram: dict[int, int], window: int
) -> DataFrame:
    """Rank the chunks of each length from 0. The n chunks of a given length are sorted in about sqrt(n) shards."""
    row_hash = xxhash64(*chunks.columns)
    sharded = chunks.withColumn(
        "shard", pmod(row_hash, ceil(sqrt(_lookup_length_count(histogram, window))))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy(row_hash)
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("earlier") + row_number - 1
    )


def _lookup_length_count(histogram: dict[int, int], window: int) -> Column:
    counts = ", ".join(str(histogram.get(length, 0)) for length in range(window + 1))
    return get(expr(f"array({counts})"), col("length").cast("int"))


def _build_slots(spark: SparkSession, packs: list[Pack]) -> DataFrame:
    """Build a lookup table that maps each chunk length and rank range to sequence ids and offsets."""
    slots, next_rank, sequence_id = [], {}, 0
    for pack in packs:
        offset = 0
        for length, copies in pack.parts:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pack.repeats
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += pack.repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return broadcast_if_small(
        spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns)))), len(slots)
    )
