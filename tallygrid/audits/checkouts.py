"""Checkout-level audits: double charges, approval rates and audit sampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    lag,
    posexplode,
    sequence,
)

from tallygrid.functions.labels import first_matching_label
from tallygrid.functions.money import safe_divide
from tallygrid.functions.periods import micros_between, truncate_to_month, time_bucket
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.operators.reuse import checkpoint_with_metrics
from tallygrid.operators.series import with_running_totals
from tallygrid.reports.payments import purchases

DOUBLE_CHARGE_WINDOW = timedelta(seconds=60)
SAMPLES_PER_MONTH = 100

_CHARGE_BUCKET_DURATION = timedelta(hours=1)
_SAMPLE_BUCKET_DURATION = timedelta(minutes=10)


def find_double_charges(checkouts: DataFrame) -> DataFrame:
    """Find charges made within a minute after another checkout with the same buyer, product and amount.

    The window is partitioned by hourly bucket to avoid skew from high-volume buyers such as resellers. Charges in the
    last minute of an hour are replicated to the next bucket so that pairs spanning the boundary are detected.
    """
    charge_cols = [
        "transactionid",
        "userid",
        "productid",
        "amountdollars",
        "datecreated",
    ]
    created_at = col("datecreated")
    charges = (
        purchases(checkouts)
        .filter(col("productid").isNotNull())
        .select(*charge_cols)
        .distinct()
    )
    buckets = sequence(
        time_bucket(created_at, _CHARGE_BUCKET_DURATION),
        time_bucket(created_at + DOUBLE_CHARGE_WINDOW, _CHARGE_BUCKET_DURATION),
    )
    bucket_window = Window.partitionBy(
        "userid", "productid", "amountdollars", "slot"
    ).orderBy(created_at, "transactionid")
    return (
        charges.select(*charge_cols, posexplode(buckets).alias("slots_ahead", "slot"))
        .withColumns(
            {
                "previous_transactionid": lag("transactionid").over(bucket_window),
                "gap_micros": micros_between(
                    lag(created_at).over(bucket_window), created_at
                ),
            }
        )
        .filter(col("slots_ahead") == 0)
        .filter(col("previous_transactionid") != col("transactionid"))
        .filter(col("gap_micros") <= DOUBLE_CHARGE_WINDOW // timedelta(microseconds=1))
        .drop("slots_ahead", "slot")
    )


def compute_approval_rates(checkouts: DataFrame) -> DataFrame:
    """Compute checkout counts by outcome, and approval and refund rates, per month and store.

    A checkout's outcome is derived from all of its status rows.
    """

    def has_any_status(*statuses: str) -> Column:
        return bool_or(col("status").isin(*statuses))

    outcome = first_matching_label(
        {
            "refunded": has_any_status("REFUNDED"),
            "failed": has_any_status("FAILED", "CANCELLED")
            & ~has_any_status("COMPLETED"),
            "paid": has_any_status("COMPLETED", "AUTHORIZED"),
        },
        "unsettled",
    )
    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("paid", "refunded", "failed", "unsettled")
    ]
    approved_count = col("paid") + col("refunded")
    return (
        checkouts.groupBy(
            truncate_to_month("datecreated").alias("month"),
            "storename",
            "transactionid",
        )
        .agg(outcome.alias("outcome"))
        .groupBy("month", "storename")
        .agg(count("*").alias("checkouts"), *outcome_counts)
        .withColumn(
            "approval_rate", safe_divide(approved_count, approved_count + col("failed"))
        )
        .withColumn("refund_rate", safe_divide(col("refunded"), approved_count))
    )


def sample_by_dollar_unit(
    checkouts: DataFrame, num_draws: int = SAMPLES_PER_MONTH
) -> DataFrame:
    """Sample each month's purchases at ``num_draws`` evenly spaced points of the cumulative dollar amount.

    To avoid sorting a whole month, a running total over ten-minute buckets identifies the buckets that contain a
    draw, and only the purchases in those buckets are sorted.
    """

    def with_draws(intervals: DataFrame) -> DataFrame:
        """Filter to the cumulative-amount intervals that contain a draw and add an array of their draw numbers."""

        def count_draws_up_to(dollars: Column) -> Column:
            month_total = col("month_dollars")
            return call_function(
                "div", dollars * 2 * num_draws + month_total, month_total * 2
            ).cast("int")

        first_draw = count_draws_up_to(col("before")) + 1
        last_draw = count_draws_up_to(col("before") + col("dollars"))
        return intervals.filter(first_draw <= last_draw).withColumn(
            "draws", sequence(first_draw, last_draw)
        )

    bucket_keys = ["month", "slot"]
    created_at = col("datecreated")
    bucketed_purchases = purchases(checkouts).withColumns(
        {
            "month": truncate_to_month(created_at),
            "slot": time_bucket(created_at, _SAMPLE_BUCKET_DURATION),
        }
    )
    month_window = Window.partitionBy("month")
    bucket_totals = (
        bucketed_purchases.groupBy(*bucket_keys)
        .agg(F.sum("amountdollars").alias("dollars"))
        .withColumn(
            "before",
            F.sum("dollars").over(month_window.orderBy("slot")) - col("dollars"),
        )
        .withColumn("month_dollars", F.sum("dollars").over(month_window))
    )
    sampled_buckets, bucket_count = checkpoint_with_metrics(
        with_draws(bucket_totals).select(*bucket_keys, "before", "month_dollars"),
        count("*"),
    )
    bucket_lookup = broadcast_if_small(sampled_buckets, bucket_count)

    purchase_keys = ["datecreated", "transactionid", "amountdollars"]
    candidates = bucketed_purchases.join(bucket_lookup, bucket_keys).groupBy(
        *bucket_lookup.columns, *purchase_keys
    )
    running_totals = with_running_totals(
        candidates.agg(F.sum("amountdollars").alias("dollars")),
        bucket_keys,
        purchase_keys,
        ["dollars"],
    )
    return with_draws(
        running_totals.withColumn("before", col("before") + col("dollars_below"))
    ).select(
        "month",
        explode("draws").alias("draw_no"),
        "transactionid",
        "datecreated",
        "amountdollars",
        col("month_dollars").cast("double"),
    )
