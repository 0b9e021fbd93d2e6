"""Bar balances and graph analytics on accounts linked by gifts or shared receipts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date

from tallygrid.functions.labels import is_paid
from tallygrid.operators.graph import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from tallygrid.operators.joins import skew_safe_join, union_all
from tallygrid.operators.reuse import checkpoint_to_parquet

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def compute_bar_balances(checkouts: DataFrame, gifts: DataFrame) -> DataFrame:
    """Compute bars bought and spent, the running balance and its running minimum per account and active day."""

    def select_ledger_entries(
        df: DataFrame, account_id: Column, amount_alias: str
    ) -> DataFrame:
        bars = col("amountbars").alias(amount_alias)
        return (
            df.select("transactionid", account_id.alias("userid"), "datecreated", bars)
            .dropna()
            .distinct()
        )

    credits = select_ledger_entries(
        checkouts.filter(is_paid()), coalesce("touserid", "userid"), "bars_in"
    )
    debits = select_ledger_entries(gifts, col("fromuserid"), "bars_out")
    cumulative_window = (
        Window.partitionBy("userid")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([credits, debits])
        .groupBy("userid", to_date("datecreated").alias("day"))
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("bars_in", "bars_out")
            ]
        )
        .withColumn(
            "balance", F.sum(col("bars_in") - col("bars_out")).over(cumulative_window)
        )
        .withColumn("lowest_balance", F.min("balance").over(cumulative_window))
    )


def find_receipt_clusters(checkouts: DataFrame) -> DataFrame:
    """Find connected components of accounts that submitted the same receipt.

    Each account is linked only to the receipt's minimum user id, so the edge count is linear rather than quadratic
    in the number of accounts per receipt.
    """
    receipt_id = col("exttransactionid")
    submissions = checkouts.filter(
        (receipt_id != "") & col("userid").isNotNull()
    ).select(receipt_id, "userid")
    shared_receipts = (
        submissions.groupBy(receipt_id)
        .agg(F.min("userid").alias("dst"), F.max("userid").alias("highest"))
        .filter(col("dst") < col("highest"))
    )
    shared_submissions = skew_safe_join(
        submissions, shared_receipts, ["exttransactionid"]
    ).distinct()
    edges = checkpoint_to_parquet(
        shared_submissions.select(col("userid").alias("src"), "dst")
    )

    members = connected_components(edges).toDF("userid", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    receipt_counts = edges.groupBy(col("src").alias("userid")).agg(
        count("*").alias("shared_receipts")
    )
    members_with_size = skew_safe_join(
        members.join(receipt_counts, "userid"), cluster_sizes, ["cluster_id"]
    )
    return members_with_size.select(
        "userid", "cluster_id", "cluster_size", "shared_receipts"
    )


def build_gift_edges(gifts: DataFrame) -> DataFrame:
    """Build one edge per sender and recipient, weighted by bars spent and excluding self-loops."""
    return (
        gifts.filter((col("amountbars") > 0) & (col("fromuserid") != col("touserid")))
        .groupBy(col("fromuserid").alias("src"), col("touserid").alias("dst"))
        .agg(F.sum("amountbars").alias("weight"))
    )


def compute_gift_pagerank(gifts: DataFrame) -> DataFrame:
    """Score accounts by PageRank weighted by gifted bars, so gifts from high-scoring senders count for more."""
    edges = checkpoint_to_parquet(build_gift_edges(gifts))
    recipient_totals = edges.groupBy(col("dst").alias("userid")).agg(
        F.sum("weight").alias("bars_received"), count("*").alias("supporters")
    )
    scores = page_rank(edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING).toDF(
        "userid", "score"
    )
    return scores.join(recipient_totals, "userid", "left").fillna(0)


def find_reachable_from_closed_accounts(
    gifts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find accounts reachable from a closed account in the gift graph, with the hop count and nearest source."""
    closed_accounts = accounts.filter(col("terminated") != 0).select(
        col("userid").alias("node")
    )
    return (
        find_nearest_sources(build_gift_edges(gifts), closed_accounts)
        .filter(col("hops") > 0)
        .toDF("userid", "hops", "source_userid")
    )
