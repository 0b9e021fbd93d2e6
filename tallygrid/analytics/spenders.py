"""Buyer rankings: RFM scores, top payers and spend concentration.

Ranks are derived from a histogram of buyers per distinct value, which avoids a global sort of all buyers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from tallygrid.functions.money import safe_divide, total
from tallygrid.functions.periods import date_literal, truncate_to_month
from tallygrid.operators.joins import null_safe_join
from tallygrid.operators.series import with_running_totals
from tallygrid.reports.payments import aggregate_daily_purchases

TOP_N = 10
SCORE_LEVELS = 5

# Maps each score column to its source metric and the sign that makes higher values better.
RFM_SCORES = {
    "r_score": ("recency_days", -1),
    "f_score": ("pay_days", 1),
    "m_score": ("dollars", 1),
}


def build_buyer_profiles(checkouts: DataFrame, report_date: date) -> DataFrame:
    """Compute each buyer's recency, frequency and spend from purchases before the report date."""
    as_of_date = date_literal(report_date)
    return (
        aggregate_daily_purchases(checkouts)
        .filter(col("day") < as_of_date)
        .groupBy("userid")
        .agg(
            datediff(as_of_date, F.max("day")).alias("recency_days"),
            count("*").alias("pay_days"),
            F.sum("dollars").alias("dollars"),
        )
    )


def with_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 to the output of ``build_buyer_profiles``.

    Each score is based on the share of buyers who rank strictly lower, so ties get the same score. Only the lower
    bound of each score level (at most 15 rows in total) is collected to the driver.
    """
    signed_metrics = {
        score: col(metric) * sign for score, (metric, sign) in RFM_SCORES.items()
    }
    histogram = (
        profiles.withColumns(signed_metrics)
        .unpivot([], list(signed_metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("buyers"))
    )
    level = (
        call_function("div", col("buyers_below") * SCORE_LEVELS, col("buyers_total"))
        + 1
    )
    thresholds = (
        with_running_totals(histogram, ["score"], ["merit"], ["buyers"])
        .groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )
    score_cols = dict.fromkeys(signed_metrics, lit(1))
    for row in sorted(thresholds):
        score_cols[row.score] = when(
            signed_metrics[row.score] >= row.lowest, row.level
        ).otherwise(score_cols[row.score])
    return profiles.withColumns(score_cols)


def rank_top_payers(payer_days: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top payers per month and region, with their share of its gross revenue.

    The rank filter lets Spark keep only each task's top rows before the shuffle (window group limit).
    """
    group_cols = ["month", "region"]
    monthly_gross = (
        payer_days.filter(col("day").isNotNull())
        .groupBy(
            truncate_to_month("day").alias("month"),
            col("locale").alias("region"),
            "userid",
        )
        .agg(total("gross_rev").alias("gross"))
        .filter(col("gross") > 0)
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("gross"), "userid")
    )
    top_payers = monthly_gross.withColumn("place", rank).filter(col("place") <= top_n)
    totals = monthly_gross.groupBy(*group_cols).agg(
        total("gross").alias("market_gross")
    )
    share = safe_divide(col("gross"), col("market_gross"))
    return null_safe_join(top_payers, totals, group_cols).select(
        *group_cols, "place", "userid", "gross", share.alias("share")
    )


def compute_spend_concentration(monthly_purchases: DataFrame) -> DataFrame:
    """Compute monthly top 1% and 10% spend shares, the fewest buyers covering half of spend, and the Gini index."""
    spend = col("spend")
    buyers = col("buyers")
    dollars = col("dollars")
    histogram = monthly_purchases.groupBy("month", dollars.alias("spend")).agg(
        count("*").alias("buyers")
    )
    weighted_histogram = histogram.withColumn("dollars", spend * buyers)
    cumulative_histogram = with_running_totals(
        weighted_histogram, ["month"], ["spend"], ["buyers", "dollars"]
    )
    buyers_above = col("buyers_total") - col("buyers_below") - buyers
    dollars_above = col("dollars_total") - col("dollars_below") - dollars

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
            "int"
        )

    def clamp_to_bucket_size(buyers_needed: Column) -> Column:
        """Clamp ``buyers_needed`` between 0 and the number of buyers with this spend."""
        return least(greatest(buyers_needed, lit(0)), buyers)

    def compute_top_share(num_quantiles: int) -> Column:
        buyers_needed = ceil_div(col("buyers_total"), lit(num_quantiles)) - buyers_above
        return safe_divide(
            F.sum(spend * clamp_to_bucket_size(buyers_needed)), F.sum(dollars)
        )

    pairwise_diff_sum = buyers * (spend * col("buyers_below") - col("dollars_below"))
    return cumulative_histogram.groupBy("month").agg(
        F.sum(buyers).alias("payers"),
        F.sum(dollars).alias("dollars"),
        compute_top_share(100).alias("top_1pct_share"),
        compute_top_share(10).alias("top_10pct_share"),
        F.sum(
            clamp_to_bucket_size(
                ceil_div(col("dollars_total") - dollars_above * 2, spend * 2)
            )
        ).alias("payers_for_half"),
        safe_divide(F.sum(pairwise_diff_sum), F.sum(buyers) * F.sum(dollars)).alias(
            "gini"
        ),
    )
