"""Graph algorithms on an edge table ``(src, dst)``.

Each iteration is a join and an aggregation with map-side combine, so a node's neighbours are never collected in one
place. State is checkpointed after every iteration to keep query plans short and limit the cost of executor loss to
one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tallygrid.operators.joins import broadcast_if_small, skew_safe_join, union_all
from tallygrid.operators.partitioning import repartition_by_row_count
from tallygrid.operators.reuse import (
    cached,
    checkpoint_to_parquet,
    checkpoint_with_metrics,
    written_with,
)
from tallygrid.sources.workspace import fresh_folder

EDGES_PER_SHARD = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another node. The component ID is its smallest node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which roughly halve path lengths each iteration. Edges always point from the larger ID to the smaller.
    """
    oriented_df = edges_df.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    links_df = checkpoint_to_parquet(
        oriented_df.filter(col("src") != col("dst")).distinct()
    )
    while True:
        bidirectional_df = links_df.union(links_df.select("dst", "src"))
        nodes_df, unconverged_count = checkpoint_with_metrics(
            bidirectional_df.groupBy(col("src").alias("node")).agg(
                F.min(least("src", "dst")).alias("component"),
                F.count("*").alias("degree"),
            ),
            count_if((col("component") < col("node")) & (col("degree") > 1)),
        )
        if not unconverged_count:
            return nodes_df.select("node", "component")
        large_star_df = links_df.join(nodes_df, col("dst") == col("node")).select(
            "src", col("component").alias("dst")
        )
        links_df = checkpoint_to_parquet(_small_star(large_star_df))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to its smallest neighbour."""
    min_neighbours_df = links.groupBy("src").agg(F.min("dst").alias("lowest"))
    new_src = when(col("dst") == col("lowest"), col("src")).otherwise(col("dst"))
    return (
        skew_safe_join(links, min_neighbours_df, ["src"])
        .select(new_src.alias("src"), col("lowest").alias("dst"))
        .distinct()
    )


def find_nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` for the nodes in ``sources_df`` and all nodes reachable from them.

    ``source`` is the nearest source, with ties going to the smallest ID. Runs a multi-source breadth-first search, one
    hop per iteration, until the frontier is empty. New nodes are appended to a single table, so each is written once.
    """
    distinct_edges_df = checkpoint_to_parquet(edges_df.select("src", "dst").distinct())
    visited_path = fresh_folder(edges_df.sparkSession, "reached")
    new_nodes_df = sources_df.distinct().select(
        "node", lit(0).alias("hops"), col("node").alias("source")
    )
    for hops in count():
        visited_df, new_node_count = written_with(
            new_nodes_df, visited_path, "append", F.count("*")
        )
        if not new_node_count:
            return visited_df
        frontier_df = broadcast_if_small(
            visited_df.filter(col("hops") == hops), new_node_count
        )
        new_nodes_df = (
            distinct_edges_df.join(frontier_df, col("src") == col("node"))
            .groupBy(col("dst").alias("node"), lit(hops + 1).cast("int").alias("hops"))
            .agg(F.min("source").alias("source"))
            .join(visited_df.select("node"), "node", "left_anti")
        )


def page_rank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct ``(src, dst, weight)`` edges, returning ``(node, score)``. Scores sum to 1.

    Rank not propagated along an edge, including the rank of dangling nodes, is redistributed uniformly.
    Edges are partitioned once and cached, so only scores move between iterations. Scores are shuffled because a
    broadcast would collect them on the driver at every iteration. The edges of a node with very high out-degree are
    salted into shards, and its score is replicated to each shard.
    """
    endpoints_df = union_all(
        [
            edges_df.select(col("src").alias("node"), "weight"),
            edges_df.select(col("dst").alias("node")),
        ]
    )
    nodes_df, node_count, edge_count = checkpoint_with_metrics(
        endpoints_df.groupBy("node")
        .agg(F.sum("weight").alias("sent"), F.count("weight").alias("degree"))
        .withColumn("shards", floor(col("degree") / EDGES_PER_SHARD) + 1),
        F.count("*"),
        F.sum("degree"),
    )
    if not node_count:
        return nodes_df.select("node", lit(0.0).alias("score"))

    transitions_df = edges_df.join(
        nodes_df.hint("merge"), col("src") == col("node")
    ).selectExpr(
        "node", "pmod(xxhash64(dst), shards) AS shard", "dst", "weight / sent AS share"
    )
    # Zero-weight self-loops keep every node and its shard count in the output of each iteration.
    self_loops_df = nodes_df.selectExpr(
        "node", "0 AS shard", "node AS dst", "0 AS share", "shards"
    )
    scores_df = nodes_df.select("node", "shards", lit(1 / node_count).alias("score"))
    join_key = ["node", "shard"]
    links_df = repartition_by_row_count(
        union_all([transitions_df, self_loops_df]), edge_count + node_count, *join_key
    ).sortWithinPartitions(*join_key)
    scores_dir = fresh_folder(edges_df.sparkSession, "scores")
    with cached(links_df):
        for iteration in range(iterations):
            sharded_scores_df = scores_df.select(
                "node",
                "score",
                explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
            )
            # Each iteration only reads the previous one, so alternate between two output paths.
            inflows_df, total_inflow = written_with(
                links_df.join(sharded_scores_df.hint("merge"), join_key)
                .groupBy(col("dst").alias("node"))
                .agg(
                    F.sum(col("share") * col("score")).alias("inflow"),
                    F.max("shards").alias("shards"),
                ),
                f"{scores_dir}/{iteration % 2}",
                "overwrite",
                F.sum("inflow"),
            )
            base_score = (1 - damping * total_inflow) / node_count
            scores_df = inflows_df.select(
                "node", "shards", (base_score + damping * col("inflow")).alias("score")
            )
    return scores_df.select("node", "score")
