"""Exact near-duplicate detection for embeddings, with an int8 prefilter.

Each unit vector ``u`` is quantised to ``scale * codes``, and the norm ``e`` of its quantisation error is recorded. By
the Cauchy-Schwarz inequality, the quantised dot product is then off by at most ``e1 + e2 + e1 * e2``. Only candidate
pairs that could reach the threshold within this bound are recomputed in double precision.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tallygrid.llm.tiles import Tile, merge_components, map_tiles
from tallygrid.operators.graph import connected_components
from tallygrid.operators.joins import skew_safe_join
from tallygrid.operators.reuse import checkpoint_to_parquet

# Allows for rounding error in the few single-precision operations after the exact dot product of the codes.
_ROUNDING_TOLERANCE = 1e-5
_PAIRS_PER_BATCH = 1 << 21
# Each vector is shuffled once per block of its label, so cap the block count and grow the blocks while memory allows.
_FEW_BLOCKS, _BLOCK_NUMBERS = 8, 1 << 21
_FINGERPRINT_COLUMNS = ["hash_a", "hash_b"]


class Quantised(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Quantised":
        return Quantised(*(column[start:stop] for column in self))


def quantise(unit_vectors: np.ndarray) -> Quantised:
    """Quantise unit vectors to int8 codes, with a scale and an error norm per vector."""
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return Quantised(codes.astype(np.int8), scales, errors.astype(np.float32))


def cosine_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair of left and right vectors."""
    # NumPy multiplies float matrices much faster than integer ones. Pick a dtype that holds every partial sum exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    bounds *= np.outer(left.scales, right.scales)
    bounds += np.outer(1 + left.errors, 1 + right.errors) - (1 - _ROUNDING_TOLERANCE)
    return bounds


def find_embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, block_rows: int = 2048
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding, label)``.

    Two vectors with the same label and dimension are linked if they are identical or their cosine similarity is at
    least ``min_cosine``. ``n_links`` counts a vector's direct neighbours, and the smallest id in each connected
    component is kept. A row has no links if its id, label or vector is null, or if its vector is empty, all zeros, or
    contains a null or non-finite value. Duplicate rows count as one vector and all get the same result. Different
    vectors that share an id have separate link counts, but may merge their components. Empty input gives empty output.

    Identical vectors are deduplicated before comparison, and large labels are split across tasks in blocks of
    ``block_rows`` or more. The search is exhaustive, so its cost is quadratic in the number of distinct vectors per
    label: use cluster ids as labels.
    """
    embedding = col("embedding")
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & forall(embedding, lambda value: F.abs(value) < float("inf"))
        & exists(embedding, lambda value: value != 0)
    )
    fingerprint = {
        name: when(col("usable"), xxhash64(lit(name), "label", embedding))
        for name in _FINGERPRINT_COLUMNS
    }
    hashed = vectors.select(
        "vec_id", "label", embedding, is_valid.alias("usable")
    ).withColumns(fingerprint)
    distinct = checkpoint_to_parquet(
        hashed.filter("usable")
        .groupBy(
            *_FINGERPRINT_COLUMNS,
            xxhash64("label", size(embedding)).alias("group"),
            embedding
        )
        .agg(
            F.min("vec_id").cast("long").alias("node"),
            count_distinct("vec_id").alias("copies"),
        )
    )

    num_blocks = greatest(
        least(count("*") / block_rows, lit(_FEW_BLOCKS)),
        F.sum("numbers") / _BLOCK_NUMBERS,
    )
    block_counts = (
        distinct.withColumn("numbers", size(embedding))
        .groupBy("group")
        .agg(ceil(num_blocks).alias("blocks"))
    )
    blocked = skew_safe_join(distinct, block_counts, ["group"]).withColumns(
        {"block": pmod("hash_a", "blocks"), "open_blocks": col("blocks")}
    )
    schema = "hash_a long, hash_b long, node long, root long, links long"
    tile_links = checkpoint_to_parquet(
        map_tiles(blocked, partial(_link_tile, min_cosine=min_cosine), schema)
    )

    components = connected_components(
        tile_links.select(col("node").alias("src"), col("root").alias("dst"))
    )
    duplicate_links = distinct.select(
        *_FINGERPRINT_COLUMNS, "node", (col("copies") - 1).alias("links")
    )
    partial_counts = duplicate_links.unionByName(tile_links.drop("root"))
    degrees = partial_counts.groupBy(*_FINGERPRINT_COLUMNS, "node").agg(
        F.sum("links").alias("links")
    )
    nodes = degrees.join(components, "node", "left")
    component = coalesce("component", "node", "vec_id")
    return skew_safe_join(
        hashed, nodes, _FINGERPRINT_COLUMNS, "left", spread_nulls_by="vec_id"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _link_tile(tile: Tile, min_cosine: float) -> pa.RecordBatch:
    """Return the link count and a root node in the same component for each row that has a link in the tile."""
    rows = tile.rows
    vectors = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    # Scale by a power of two so that squares cannot overflow. This leaves cosine similarities unchanged.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = quantise(vectors / norms[:, None])
    copy_counts = rows["copies"].to_numpy()

    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    batch_size = max(1, _PAIRS_PER_BATCH // len(rows))
    for start in range(0, tile.left_end, batch_size):
        stop = min(start + batch_size, tile.left_end)
        right_start = max(start, tile.right_start)
        is_candidate = (
            cosine_upper_bounds(
                quantised.part(start, stop), quantised.part(right_start)
            )
            >= min_cosine
        )
        if right_start < stop:
            is_candidate = np.triu(is_candidate, 1)
        for row in start + np.flatnonzero(is_candidate.any(axis=1)):
            neighbours = right_start + np.flatnonzero(is_candidate[row - start])
            cosines = np.einsum("ij,j->i", vectors[neighbours], vectors[row]) / (
                norms[neighbours] * norms[row]
            )
            neighbours = neighbours[cosines >= min_cosine]
            link_counts[row] += copy_counts[neighbours].sum()
            link_counts[neighbours] += copy_counts[row]
            merge_components(roots, row, neighbours)
    keys = {name: rows[name] for name in (*_FINGERPRINT_COLUMNS, "node")}
    return pa.record_batch(
        {**keys, "root": rows["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)
