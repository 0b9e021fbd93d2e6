"""Audit queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.audits.checkouts import (
    compute_approval_rates,
    sample_by_dollar_unit,
    find_double_charges,
)
from tallygrid.audits.profiles import compute_arrival_delays, profile_columns
from tallygrid.audits.reconciliation import (
    reconcile_reports,
    count_exclusions_by_reason,
    reconcile_receipts,
    compute_overcounted_cash,
    compute_truncation_losses,
)
from tallygrid.functions.money import cast_decimals_to_double
from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.sources.schemas import (
    ACCOUNTS,
    BOOKINGS,
    CHECKOUTS,
    LEDGERS,
    WAREHOUSE_TABLES,
)
from tallygrid.sources.tables import Tables, read_table


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the ledger and account tables."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays, in days, for each ledger."""
    return compute_arrival_delays(
        {name: read_table(spark, data_dir, name) for name in LEDGERS}
    )


def diamond_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile checkouts with diamond bookings by receipt, flagging missing, orphaned and multiple bookings."""
    return cast_decimals_to_double(
        reconcile_receipts(
            read_table(spark, data_dir, CHECKOUTS),
            read_table(spark, data_dir, BOOKINGS),
        )
    )


def join_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cash that the reports overcount because of join fan-out."""
    return cast_decimals_to_double(
        compute_overcounted_cash(Tables.from_parquet(spark, data_dir))
    )


def excluded_payment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all checkout rows into those included in the reports and those excluded, by reason."""
    checkouts = read_table(spark, data_dir, CHECKOUTS)
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return cast_decimals_to_double(count_exclusions_by_reason(checkouts, accounts))


def report_gross_reconciliation(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Reconcile gross revenue and payer counts between the revenue and payers reports."""
    return cast_decimals_to_double(
        reconcile_reports(
            Tables.from_parquet(spark, data_dir), report_window(report_date)
        )
    )


def diamond_truncation_audit(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the gross revenue lost when a warehouse converts diamonds to dollars with integer division."""
    return cast_decimals_to_double(
        compute_truncation_losses(
            Tables.from_parquet(spark, data_dir), report_window(report_date)
        )
    )


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat charges for the same buyer, product and amount within a minute."""
    return find_double_charges(read_table(spark, data_dir, CHECKOUTS))


def store_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and refund rates per store and month, counting each checkout once."""
    return compute_approval_rates(read_table(spark, data_dir, CHECKOUTS))


def payment_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic monthly sample of purchases, weighted by dollar amount."""
    return sample_by_dollar_unit(read_table(spark, data_dir, CHECKOUTS))
