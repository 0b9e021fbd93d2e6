"""Approximate aggregations using bounded-size sketches.

Distinct buyers are counted with theta sketches, which support both union and intersection. They are exact up to
16,384 buyers, accurate to about 1% above that, and unaffected by row order or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from tallygrid.functions.periods import truncate_to_month
from tallygrid.reports.payments import purchases

SKETCH_LG_NOM_ENTRIES = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000

# Accounts with at least 0.5% of a month's gifts must be reported and those under 0.25% must not, so the threshold is
# the midpoint. Tracking 3,000 accounts bounds the error of each count to 0.09% of the month's gifts.
HEAVY_HITTER_MIN_SHARE = 0.00375
HEAVY_HITTER_CANDIDATES = 400
MAX_ITEMS_TRACKED = 3000


def build_buyer_sketches(checkouts: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``purchases`` and build a ``buyers`` sketch per group. ``group_cols`` may include ``day`` and ``month``."""
    return (
        purchases(checkouts)
        .withColumn("month", truncate_to_month("day"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("purchases"),
            theta_sketch_agg("userid", SKETCH_LG_NOM_ENTRIES).alias("buyers"),
        )
    )


def estimate_buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily per-store sketches into purchase counts and estimated distinct buyers by day, week and month."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": truncate_to_month("day"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            ["storename", "purchases", "buyers"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("storename", "grain", "period_start")
        .agg(
            F.sum("purchases").alias("purchases"),
            theta_sketch_estimate(
                theta_union_agg("buyers", SKETCH_LG_NOM_ENTRIES)
            ).alias("payers"),
        )
    )


def estimate_buyer_overlap(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the buyer overlap between each month and every later month by intersecting their sketches."""

    def select_with_suffix(suffix: str) -> DataFrame:
        columns = {
            "month": col("month"),
            "buyers": col("buyers"),
            "payers": theta_sketch_estimate("buyers"),
        }
        return monthly_sketches.select(
            *[column.alias(f"{name}_{suffix}") for name, column in columns.items()]
        )

    last_month = monthly_sketches.select(F.max("month")).scalar()
    overlap_estimate = theta_sketch_estimate(theta_intersection("buyers_a", "buyers_b"))
    return (
        select_with_suffix("a")
        .withColumn("last_month", last_month)
        .withColumn(
            "month_b",
            explode(sequence("month_a", "last_month", expr("INTERVAL 1 MONTH"))),
        )
        .filter(col("month_a") < col("month_b"))
        .join(select_with_suffix("b"), "month_b")
        .withColumn("shared_payers", least(overlap_estimate, "payers_a", "payers_b"))
        .select("month_a", "month_b", "payers_a", "payers_b", "shared_payers")
    )


def estimate_spend_quantiles(checkouts: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of daily spend per buyer for each month and store."""
    spend = F.sum("amountdollars").cast("double").alias("spend")
    daily_spend = purchases(checkouts).groupBy("userid", "day", "storename").agg(spend)
    summary = daily_spend.groupBy(
        truncate_to_month("day").alias("month"), "storename"
    ).agg(
        count("*").alias("spends"),
        F.max("spend").alias("top_spend"),
        percentile_approx("spend", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def find_heavy_hitters(gifts: DataFrame) -> DataFrame:
    """Find each month's most frequent gift senders and recipients in one pass, using a frequent-items sketch."""
    participants = (
        gifts.withColumnsRenamed({"fromuserid": "sender", "touserid": "recipient"})
        .withColumn("month", truncate_to_month("datecreated"))
        .unpivot("month", ["sender", "recipient"], "side", "userid")
        .dropna()
    )
    top_k = call_function(
        "approx_top_k",
        col("userid"),
        lit(HEAVY_HITTER_CANDIDATES),
        lit(MAX_ITEMS_TRACKED),
    )
    return (
        participants.groupBy("month", "side")
        .agg(count("*").alias("total_gifts"), top_k.alias("leaders"))
        .select(
            "month", "side", "total_gifts", inline("leaders").alias("userid", "gifts")
        )
        .filter(col("gifts") >= col("total_gifts") * HEAVY_HITTER_MIN_SHARE)
        .select("month", "side", "userid", "total_gifts", "gifts")
    )
