"""Reconciliation checks for overcounting, excluded rows and discrepancies between reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from tallygrid.functions.labels import (
    first_matching_label,
    has_diamond_receipt,
    has_value,
    is_paid,
)
from tallygrid.functions.money import diamond_dollars, multiply_dollars, total
from tallygrid.functions.periods import DayRange, truncate_to_month
from tallygrid.operators.joins import null_safe_join, union_all
from tallygrid.reports.facts import REPORT_KEY
from tallygrid.reports.payers import SUBSCRIPTION_STATUSES
from tallygrid.reports.payments import (
    get_active_accounts,
    aggregate_booking_totals,
    filter_paid_bookings,
    get_paid_payments,
    purchases,
    with_booking_totals,
)
from tallygrid.reports.revenue import compute_revenue_kpis
from tallygrid.sources.schemas import ACCOUNTS, BOOKINGS, CHECKOUTS
from tallygrid.sources.tables import Tables


def reconcile_receipts(checkouts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count paid checkouts and paid bookings per receipt and label whether they match.

    The two inputs are unioned so that a single aggregation covers both.
    """
    paid_checkouts = checkouts.filter(is_paid() & col("exttransactionid").isNotNull())
    combined = union_all(
        [
            paid_checkouts.select("exttransactionid", lit(False).alias("is_booking")),
            filter_paid_bookings(bookings).select(
                "exttransactionid", lit(True).alias("is_booking"), "totaldiamonds"
            ),
        ]
    )
    store_rows = col("store_rows")
    diamond_rows = col("diamond_rows")
    match_status = first_matching_label(
        {
            "no_checkout": store_rows == 0,
            "no_booking": diamond_rows == 0,
            "matched": store_rows + diamond_rows == 2,
        },
        "multiple",
    )
    return (
        combined.groupBy("exttransactionid")
        .agg(
            count_if(~col("is_booking")).alias("store_rows"),
            count_if("is_booking").alias("diamond_rows"),
            diamond_dollars(coalesce(F.sum("totaldiamonds"), lit(0))).alias(
                "diamond_dollars"
            ),
        )
        .filter((diamond_rows > 0) | has_diamond_receipt())
        .withColumn("verdict", match_status)
    )


def compute_overcounted_cash(tables: Tables) -> DataFrame:
    """Compute daily purchase cash and the excess from join fan-out on multiple bookings and duplicate account rows."""
    booking_fanout = coalesce("bookings", lit(1))
    buyer_totals = (
        with_booking_totals(
            purchases(tables[CHECKOUTS]), aggregate_booking_totals(tables[BOOKINGS])
        )
        .groupBy("userid", "day")
        .agg(
            count("*").alias("purchases"),
            count_if(booking_fanout > 1).alias("rebooked"),
            F.sum("amountdollars").alias("cash"),
            F.sum(col("amountdollars") * booking_fanout).alias("booked_cash"),
        )
    )
    account_fanout = col("account_rows")
    booked_cash = col("booked_cash")
    return (
        buyer_totals.join(get_active_accounts(tables[ACCOUNTS]), "userid")
        .groupBy(col("day").alias("dt"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(
                when(account_fanout > 1, col("purchases")).otherwise(col("rebooked"))
            ).alias("multiplied"),
            F.sum("cash").alias("cash"),
            F.sum(booked_cash - col("cash")).alias("diamond_excess"),
            F.sum(booked_cash * (account_fanout - 1)).alias("account_excess"),
            F.sum(booked_cash * account_fanout).alias("reported_cash"),
        )
    )


def count_exclusions_by_reason(checkouts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count checkout rows per month and exclusion reason. Rows included in the reports are labelled 'counted'."""
    row_exclusion_reason = first_matching_label(
        {
            "no_value": ~has_value().eqNullSafe(True),
            "unpaid": ~is_paid().eqNullSafe(True),
        }
    )
    buyer_totals = checkouts.groupBy(
        "userid",
        truncate_to_month("datecreated").alias("month"),
        row_exclusion_reason.alias("row_fault"),
    ).agg(count("*").alias("row_count"), F.sum("amountdollars").alias("dollars"))
    account_status = accounts.groupBy("userid").agg(
        bool_or(col("terminated").eqNullSafe(0)).alias("is_open")
    )
    fallback_reason = first_matching_label(
        {
            "unknown_user": isnull("is_open"),
            "closed_user": ~col("is_open"),
            "undated": isnull("month"),
        },
        "counted",
    )
    return (
        buyer_totals.join(account_status, "userid", "left")
        .groupBy("month", coalesce("row_fault", fallback_reason).alias("reason"))
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce(F.sum("dollars"), lit(0)).alias("dollars"),
            count("userid").alias("buyers"),
        )
    )


def compute_truncation_losses(tables: Tables, window: DayRange) -> DataFrame:
    """Compare exact gross per day and region with the gross after truncating each diamond amount to whole dollars.

    A warehouse that stores diamonds as integers truncates this way through integer division. The result shows how
    far its figures would deviate from the exact ones.
    """

    def compute_gross(source_tables: Tables, output_col: str) -> DataFrame:
        return compute_revenue_kpis(source_tables, window.holds("day")).select(
            *REPORT_KEY, col("total_gross").alias(output_col)
        )

    exact_df = compute_gross(tables, "total_gross")
    truncated_df = compute_gross(tables.with_whole_dollar_diamonds(), "truncated_gross")
    return null_safe_join(exact_df, truncated_df, REPORT_KEY).withColumn(
        "lost_dollars", expr("total_gross - truncated_gross")
    )


def reconcile_reports(tables: Tables, window: DayRange) -> DataFrame:
    """Reconcile gross and payer counts between the revenue and payers reports, per day and region.

    Gross differs by the gift subscriptions that are authorized but not completed. Payer counts differ because the
    revenue report counts a user once per payment type, level and segment.
    """
    date_filter = window.holds("day")
    in_both_reports = ~col("is_subscription") | col("status").isin(
        *SUBSCRIPTION_STATUSES
    )
    amount_exprs = {
        "total_gross": col("gross"),
        "payers_gross": when(in_both_reports, col("gross")),
        "authorized_gift_dollars": coalesce(
            when(~in_both_reports, col("gross")), lit(0)
        ),
    }
    payer_totals = (
        get_paid_payments(tables)
        .filter(date_filter)
        .groupBy("userid", "day")
        .agg(
            *[total(amount).alias(name) for name, amount in amount_exprs.items()],
            bool_or(in_both_reports).alias("in_both"),
        )
    )
    region_totals = (
        payer_totals.join(get_active_accounts(tables[ACCOUNTS], "locale"), "userid")
        .groupBy(col("day").alias("dt"), col("locale").alias("region"))
        .agg(
            *[
                total(multiply_dollars(name, "account_rows")).alias(name)
                for name in amount_exprs
            ],
            count("*").alias("distinct_payers"),
            count_if("in_both").alias("payers"),
        )
    )
    typed_payers = (col("external_payers") + col("interanl_payers")).alias(
        "typed_payers"
    )
    comparison = null_safe_join(
        region_totals,
        compute_revenue_kpis(tables, date_filter).select(*REPORT_KEY, typed_payers),
        REPORT_KEY,
    )
    return comparison.select(
        *REPORT_KEY, *amount_exprs, "typed_payers", "distinct_payers", "payers"
    )
