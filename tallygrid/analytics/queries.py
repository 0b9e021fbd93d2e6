"""Entry points that run the analytics queries on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.analytics import crowns, networks, retention, sketches, spenders, trends
from tallygrid.functions.money import cast_decimals_to_double
from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.reports.payers import aggregate_payer_days
from tallygrid.reports.payments import (
    get_paid_payments,
    aggregate_daily_purchases,
    aggregate_monthly_purchases,
)
from tallygrid.sources.published import publish
from tallygrid.sources.schemas import ACCOUNTS, CHECKOUTS, GIFTS
from tallygrid.sources.tables import Tables, read_table
from tallygrid.sources.workspace import fresh_folder


def _load_payer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_payer_days(Tables.from_parquet(spark, data_dir))


def payer_lapse_daily(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count each day's payers who pay again within a week, return later, or do not return."""
    return cast_decimals_to_double(
        retention.compute_daily_lapses(
            _load_payer_days(spark, data_dir), report_window(report_date)
        )
    )


def external_payer_lifecycle(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the payer lifecycle for cash payments only, including conversions from diamonds to cash."""
    return retention.compute_cash_lifecycle(
        _load_payer_days(spark, data_dir), report_window(report_date)
    )


def rolling_active_payers(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count exact daily, weekly and monthly active payers per region and day."""
    return retention.count_rolling_payers(
        _load_payer_days(spark, data_dir), report_window(report_date)
    )


def payer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each buyer's purchase history into spells of continuous activity."""
    return cast_decimals_to_double(
        retention.sessionize_purchase_days(
            aggregate_daily_purchases(read_table(spark, data_dir, CHECKOUTS))
        )
    )


def payer_cohort_value(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute buyer retention and cumulative value by month of first purchase."""
    return cast_decimals_to_double(
        retention.compute_cohort_metrics(
            read_table(spark, data_dir, CHECKOUTS), report_date
        )
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion counts and time to first purchase by sign-up month."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    checkouts = read_table(spark, data_dir, CHECKOUTS)
    return retention.compute_signup_conversion(accounts, checkouts)


def payer_rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    profiles = checkpoint_to_parquet(
        spenders.build_buyer_profiles(
            read_table(spark, data_dir, CHECKOUTS), report_date
        )
    )
    return cast_decimals_to_double(spenders.with_rfm_scores(profiles))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payers by gross revenue per month and region."""
    return cast_decimals_to_double(
        spenders.rank_top_payers(_load_payer_days(spark, data_dir))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's cash revenue is among the top buyers."""
    return cast_decimals_to_double(
        spenders.compute_spend_concentration(
            aggregate_monthly_purchases(read_table(spark, data_dir, CHECKOUTS))
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue and distinct payers by month, store and payment type, with all subtotals."""
    return cast_decimals_to_double(
        trends.build_revenue_cube(
            get_paid_payments(Tables.from_parquet(spark, data_dir))
        )
    )


def revenue_period_comparison(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each region's daily gross week over week, and its month-to-date gross month over month."""
    return cast_decimals_to_double(
        trends.compare_periods(
            Tables.from_parquet(spark, data_dir), report_window(report_date)
        )
    )


def revenue_anomaly_days(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Flag days on which a region's gross revenue is an outlier against its baseline for that weekday."""
    return cast_decimals_to_double(
        trends.detect_revenue_anomalies(
            Tables.from_parquet(spark, data_dir), report_window(report_date)
        )
    )


def monthly_revenue_bridge(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Split each month's change in cash revenue into new, reactivation, expansion, contraction and churn."""
    return cast_decimals_to_double(
        trends.build_revenue_bridge(read_table(spark, data_dir, CHECKOUTS), report_date)
    )


def crown_tier_transitions(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count gift senders' month-over-month transitions between crown tiers."""
    return crowns.compute_tier_transitions(
        crowns.get_known_daily_levels(read_table(spark, data_dir, GIFTS)), report_date
    )


def purchase_crown_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's crown level as of the purchase time."""
    return crowns.join_crown_level_asof(
        read_table(spark, data_dir, CHECKOUTS), read_table(spark, data_dir, GIFTS)
    )


def bar_balance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance of bars bought and spent, including overdrafts."""
    return networks.compute_bar_balances(
        read_table(spark, data_dir, CHECKOUTS), read_table(spark, data_dir, GIFTS)
    )


def shared_receipt_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of accounts linked by submitting the same receipts."""
    return networks.find_receipt_clusters(read_table(spark, data_dir, CHECKOUTS))


def gift_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank on the gift graph, weighted by bars."""
    return networks.compute_gift_pagerank(read_table(spark, data_dir, GIFTS))


def terminated_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that received gifts from closed accounts, directly or transitively."""
    return networks.find_reachable_from_closed_accounts(
        read_table(spark, data_dir, GIFTS), read_table(spark, data_dir, ACCOUNTS)
    )


def approx_unique_payers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a buyer sketch per store and day, and estimate distinct buyers per day, week and month."""
    daily_sketches = sketches.build_buyer_sketches(
        read_table(spark, data_dir, CHECKOUTS), "storename", "day"
    )
    return sketches.estimate_buyers_per_period(
        publish(daily_sketches, output or fresh_folder(spark, "daily_buyer_sketches"))
    )


def approx_payer_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a buyer sketch per month, and estimate the buyer overlap for each pair of months."""
    monthly_sketches = sketches.build_buyer_sketches(
        read_table(spark, data_dir, CHECKOUTS), "month"
    )
    return sketches.estimate_buyer_overlap(
        publish(
            monthly_sketches, output or fresh_folder(spark, "monthly_buyer_sketches")
        )
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily spend per buyer for each month and store."""
    return sketches.estimate_spend_quantiles(read_table(spark, data_dir, CHECKOUTS))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy hitters among gift senders and recipients."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, GIFTS))
