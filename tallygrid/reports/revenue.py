"""The revenue report: daily gross revenue and payer counts per region, by payment type and crown tier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date

from tallygrid.functions.labels import (
    crown_tier,
    gift_crown_level,
    language_segment,
    account_crown_level,
)
from tallygrid.functions.money import multiply_dollars, total
from tallygrid.reports.payments import get_active_accounts, get_paid_payments
from tallygrid.sources.schemas import ACCOUNTS, GIFTS
from tallygrid.sources.tables import Tables

# Report breakdowns as (dimension column, dimension value, revenue metric, payer metric).
# Sheets reference the metrics by name, so the misspelling 'interanl_payers' must be preserved.
REVENUE_BREAKDOWNS = (
    ("txn_type", "external", "external_rev", "external_payers"),
    ("txn_type", "internal", "internal_rev", "interanl_payers"),
    ("tier", "golden", "golden_crown_rev", "golden_payers"),
    ("tier", "pla", "pla_crown_rev", "pla_payers"),
    ("tier", "red", "red_crown_rev", "red_payers"),
    ("tier", "no_crown", "no_crown_rev", "no_crown_payers"),
)


def get_daily_crown_levels(gifts: DataFrame) -> DataFrame:
    """Return each sender's highest crown level per day."""
    day = to_date("datecreated").alias("day")
    return gifts.groupBy("fromuserid", day).agg(
        F.max(gift_crown_level()).alias("crown_levels")
    )


def aggregate_daily_spend(payments: DataFrame) -> DataFrame:
    """Sum gross revenue per payer, day and payment type. This aggregation runs before any join on the account."""
    return payments.groupBy("userid", "day", "txn_type").agg(
        total("gross").alias("gross")
    )


def get_account_profiles(accounts: DataFrame) -> DataFrame:
    """Return active accounts with their locale, default crown level (``standing``) and language segment."""
    return get_active_accounts(
        accounts,
        "locale",
        account_crown_level().alias("standing"),
        language_segment().alias("segment"),
    )


def enrich_spend(
    daily_spend: DataFrame, crown_levels: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich ``aggregate_daily_spend`` output with the payer's locale, language segment and daily crown level."""
    crown_level = coalesce("crown_levels", "standing").alias("crown_levels")
    return (
        daily_spend.join(
            crown_levels.withColumnRenamed("fromuserid", "userid"),
            ["userid", "day"],
            "left",
        )
        .join(profiles, "userid")
        .groupBy("day", "userid", "locale", crown_level, "txn_type", "segment")
        .agg(
            total(multiply_dollars("gross", "account_rows")).alias("dollars"),
            lit(1).cast("long").alias("payers_ct"),
        )
    )


def build_revenue_detail(tables: Tables, date_filter: Column) -> DataFrame:
    """Build the report's detail rows. ``date_filter`` is a predicate on ``day`` that also limits the gifts scan."""
    daily_spend = aggregate_daily_spend(get_paid_payments(tables).filter(date_filter))
    return enrich_spend(
        daily_spend,
        get_daily_crown_levels(tables[GIFTS]).filter(date_filter),
        get_account_profiles(tables[ACCOUNTS]),
    )


def summarize_revenue(detail: DataFrame) -> DataFrame:
    """Compute the 13 revenue and payer metrics per day and region.

    Payer metrics count detail rows, so a user who paid with both cash and diamonds on the same day is counted
    twice in their tier. Payers with a null tier are included in the total but not in any tier metric.
    """
    # Pre-aggregate the detail rows with two sums so the 13 metrics are computed over far fewer rows.
    tier = crown_tier(col("crown_levels")).alias("tier")
    subtotals = detail.groupBy(
        col("day").alias("dt"), col("locale").alias("region"), "txn_type", tier
    ).agg(total("dollars").alias("dollars"), F.sum("payers_ct").alias("payers"))
    revenue_aggs, payer_aggs = [], []
    for column, label, revenue_metric, payer_metric in REVENUE_BREAKDOWNS:
        revenue_aggs.append(
            total(expr(f"if({column} = '{label}', dollars, 0)")).alias(revenue_metric)
        )
        payer_aggs.append(
            F.sum(expr(f"if({column} = '{label}', payers, 0)")).alias(payer_metric)
        )
    return subtotals.groupBy("dt", "region").agg(
        total("dollars").alias("total_gross"), *revenue_aggs, *payer_aggs
    )


def compute_revenue_kpis(tables: Tables, date_filter: Column) -> DataFrame:
    return summarize_revenue(build_revenue_detail(tables, date_filter))


def aggregate_segment_revenue(tables: Tables, date_filter: Column) -> DataFrame:
    """Aggregate payment count, distinct payers, gross revenue and cash revenue per day and language segment."""
    per_payer = (
        get_paid_payments(tables)
        .filter(date_filter)
        .groupBy("userid", "day")
        .agg(
            F.sum("payments").alias("payments"),
            total("gross").alias("gross"),
            total("cash").alias("cash"),
        )
    )
    return (
        per_payer.join(
            get_active_accounts(tables[ACCOUNTS], language_segment().alias("segment")),
            "userid",
        )
        .groupBy(col("day").alias("dt"), "segment")
        .agg(
            F.sum(col("payments") * col("account_rows")).alias("payments"),
            count("*").alias("payers"),
            total(multiply_dollars("gross", "account_rows")).alias("gross"),
            total(multiply_dollars("cash", "account_rows")).alias("cash"),
        )
    )
