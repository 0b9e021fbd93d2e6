"""Maintain one current row per checkout by merging duplicate deliveries and status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bitwise_not, col, lit, min_by, struct

from tallygrid.functions.periods import truncate_to_month, interval_since_year_one
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sources.stored_table import StoredTable

# Tie-break order for rows with the same load timestamp; unlisted statuses rank after these.
STATUS_PRECEDENCE = (
    "REFUNDED",
    "CANCELLED",
    "FAILED",
    "COMPLETED",
    "AUTHORIZED",
    "PENDING",
)


def get_checkout_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the checkout table, partitioned by first load month so that inserts leave older partitions untouched."""
    return StoredTable(spark, path, ["month"])


def current_checkouts(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each checkout. The output is valid input for a later merge."""
    status = col("status")
    amount = col("amountdollars")
    user_id = col("userid")
    sort_key = struct(
        -interval_since_year_one(col("last_loaded")),
        status.isNull(),
        -array_position(lit(list(reversed(STATUS_PRECEDENCE))), status),
        status,
        amount.isNull(),
        -amount,
        user_id.isNull(),
        bitwise_not(user_id),
    )
    merged = versions.groupBy("transactionid").agg(
        min_by(struct(user_id, amount, status, "last_loaded"), sort_key).alias(
            "winner"
        ),
        F.min("first_loaded").alias("first_loaded"),
        F.sum("deliveries").alias("deliveries"),
    )
    month = truncate_to_month("first_loaded").alias("month")
    return merged.select(
        "transactionid", "winner.*", "first_loaded", "deliveries", month
    )


def merge_checkouts(table: StoredTable, batch: DataFrame, load_id: str) -> None:
    """Upsert a batch of checkouts. A ``load_id`` that has already been merged is skipped."""
    merged_load_ids = table.progress.get("loads", [])
    if load_id in merged_load_ids:
        return
    loaded_at = col("dateloaded")
    versions = batch.withColumns(
        {"first_loaded": loaded_at, "last_loaded": loaded_at, "deliveries": lit(1)}
    )
    incoming = current_checkouts(versions)
    if not table.exists():
        table.replace(incoming, loads=[load_id])
        return
    transaction_ids = checkpoint_to_parquet(batch.select("transactionid").distinct())
    existing = checkpoint_to_parquet(
        table.read().join(transaction_ids, "transactionid", "left_semi")
    )
    merged = current_checkouts(existing.unionByName(incoming))
    table.upsert(
        merged, ["transactionid"], retired=existing, loads=[*merged_load_ids, load_id]
    )
