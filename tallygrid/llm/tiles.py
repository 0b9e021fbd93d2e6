"""Tiled pairwise comparison within arbitrarily large groups, without materialising the pairs.

Each group is partitioned into blocks, and a task processes one tile (a single block or a pair of blocks) at a time.
Tasks emit one record per row, such as the root of its connected component, rather than one record per pair.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallygrid.llm.tasks import map_groups
from tallygrid.operators.joins import skew_safe_join
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics

# Takes a tile's rows and returns a function that maps a row index and candidate indices to the matching candidates.
Comparer = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


class Tile(NamedTuple):
    """Rows to compare: each row before ``left_end`` is paired with every later row from ``right_start`` onwards."""

    rows: pa.RecordBatch
    left_end: int
    right_start: int


class Buckets(NamedTuple):
    """Finer-grained, overlapping groups as ``(group, node)`` rows.

    Each node belongs to ``per_node`` buckets, and matching nodes share at least one.
    """

    members: DataFrame
    per_node: int


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64("node"), blocks)


def map_tiles(
    rows: DataFrame, work: Callable[[Tile], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to each tile. Rows must have a ``group``, a ``node``, and a ``block`` less than ``blocks``.

    Two rows of a group are paired in exactly one tile if either has ``block < open_blocks``, and in none otherwise.
    """
    num_partners = when(col("block") < col("open_blocks"), col("blocks")).otherwise(
        col("open_blocks")
    )
    tiled_df = (
        rows.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "blocks", "open_blocks")
    )

    def process_tile(batch: pa.RecordBatch) -> pa.RecordBatch:
        block_ids = batch["block"].to_numpy()
        low = batch["low"][0].as_py()
        high = batch["high"][0].as_py()
        return work(
            Tile(
                batch,
                int(np.searchsorted(block_ids, low, "right")),
                int(np.searchsorted(block_ids, high)),
            )
        )

    return map_groups(
        tiled_df, ["group", "low", "high"], ["block", "node"], process_tile, schema
    )


def merge_components(labels: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the components of ``neighbours`` into the component of ``row``, updating ``labels`` in place."""
    should_merge = np.zeros(len(labels), bool)
    should_merge[labels[neighbours]] = True
    labels[should_merge[labels]] = labels[row]


def find_spanning_edges(
    members: DataFrame,
    payload: DataFrame,
    comparer: Comparer,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return a sparse set of edges ``(src, dst)`` with the same connected components as all within-group matches.

    ``members`` is ``(group, node, weight)``, where the weights in a block sum to about 1. ``payload`` holds the
    columns that the comparer needs, keyed by ``node``.

    The first pass finds the connected components of each block, with one pivot replicated to all blocks of a group.
    Rows connected to the pivot need no further comparison with each other, so a huge group of near-duplicates takes
    linear time. The second pass compares only the remaining rows with the whole group, tile by tile. If that would
    replicate a row to more tiles than it has ``buckets``, as with a long chain of matches, the rows are compared
    within their buckets instead.
    """
    random_node = min_by("node", xxhash64("node"))
    groups_df = (
        members.groupBy("group")
        .agg(
            count("*").alias("size"),
            _count_blocks(True, "blocks"),
            random_node.alias("pivot"),
        )
        .filter(col("size") > 1)
        .drop("size")
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_assign_block(col("blocks")))
    blocked_df = skew_safe_join(members, groups_df, ["group"]).withColumn(
        "block",
        explode(
            when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
        ),
    )

    def find_block_roots(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        pivot = batch["pivot"][0].as_py()
        labels = _merge_tile_components(
            Tile(batch, len(batch), 0), np.arange(len(batch)), comparer
        )
        roots = np.where(
            labels == labels[np.searchsorted(nodes, pivot)], pivot, nodes[labels]
        )
        return batch.select(
            ["group", "node", "weight", "blocks", "pivot"]
        ).append_column("root", pa.array(roots))

    def find_tile_edges(tile: Tile) -> pa.RecordBatch:
        roots, labels = np.unique(tile.rows["root"].to_numpy(), return_inverse=True)
        return pa.record_batch(
            {
                "src": tile.rows["root"],
                "dst": roots[_merge_tile_components(tile, labels, comparer)],
            }
        )

    is_multi_block = col("blocks") > 1
    is_unresolved = col("root") != col("pivot")
    schema = "group long, node long, weight double, blocks long, pivot long, root long"
    roots_df, unresolved_count = checkpoint_with_metrics(
        map_groups(
            blocked_df.join(payload, "node"),
            ["group", "block"],
            ["node"],
            find_block_roots,
            schema,
        ),
        count_if(is_multi_block & is_unresolved),
    )
    edges_df = roots_df.select(col("node").alias("src"), col("root").alias("dst"))
    if not unresolved_count:
        return edges_df

    open_blocks = col("open_blocks")
    closed_blocks = col("closed_blocks")
    pending_df, max_open_blocks = checkpoint_with_metrics(
        _filter_unresolved_groups(roots_df.filter(is_multi_block), is_unresolved),
        F.max(open_blocks),
    )
    if buckets and (max_open_blocks or 0) > buckets.per_node:
        is_oversized = open_blocks > buckets.per_node
        oversized_df = (
            pending_df.filter(is_oversized)
            .select("node", "weight", "pivot", "root")
            .distinct()
        )
        bucketed_df = checkpoint_to_parquet(oversized_df.join(buckets.members, "node"))
        pending_df = pending_df.filter(~is_oversized).unionByName(
            _filter_unresolved_groups(bucketed_df, is_unresolved)
        )
    block = when(is_unresolved, _assign_block(open_blocks)).otherwise(
        open_blocks + _assign_block(closed_blocks)
    )
    reblocked_df = pending_df.withColumns(
        {"block": block, "blocks": open_blocks + closed_blocks}
    )
    return edges_df.union(
        map_tiles(
            reblocked_df.join(payload, "node"), find_tile_edges, "src long, dst long"
        )
    )


def _filter_unresolved_groups(rows: DataFrame, is_unresolved: Column) -> DataFrame:
    """Keep groups that may still gain an edge, adding block counts for unresolved (open) and resolved (closed) rows."""
    group_stats_df = rows.groupBy("group").agg(
        _count_blocks(is_unresolved, "open_blocks"),
        _count_blocks(~is_unresolved, "closed_blocks"),
        (F.min("root") < F.max("root")).alias("divided"),
    )
    unresolved_groups_df = group_stats_df.filter(
        col("divided") & (col("open_blocks") > 0)
    ).drop("divided")
    return skew_safe_join(rows.drop("blocks"), unresolved_groups_df, ["group"])


def _count_blocks(condition: Column | bool, name: str) -> Column:
    return ceil(F.sum(when(lit(condition), col("weight")).otherwise(0))).alias(name)


def _merge_tile_components(
    tile: Tile, labels: np.ndarray, comparer: Comparer
) -> np.ndarray:
    """Merge the components of matching rows and return the updated labels. Already connected pairs are skipped."""
    find_matches = comparer(tile.rows)
    for row in range(min(tile.left_end, len(labels) - 1)):
        start = max(row + 1, tile.right_start)
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merge_components(labels, row, matches)
    return labels
