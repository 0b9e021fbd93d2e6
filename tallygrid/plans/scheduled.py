"""Scheduler entry points for the table maintenance jobs. Every run of a job must use the same ``output`` path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.periods import report_window
from tallygrid.plans.account_changes import RestatedReports
from tallygrid.plans.backfill import backfill, kpi_history
from tallygrid.plans.checkout_status import get_checkout_table, merge_checkouts
from tallygrid.plans.incremental import (
    payer_history,
    update_payers_report,
    update_revenue_report,
)
from tallygrid.plans.tier_history import TierHistory
from tallygrid.sources.schemas import ACCOUNT_CHANGES, CHECKOUTS, GIFTS
from tallygrid.sources.stored_table import StoredTable
from tallygrid.sources.tables import Tables, read_table


def update_revenue(
    spark: SparkSession, data_dir: str, output: str, report_date: date
) -> DataFrame:
    """Create or incrementally update the stored revenue report."""
    report = StoredTable(spark, output)
    update_revenue_report(
        Tables.from_parquet(spark, data_dir), report, report_window(report_date)
    )
    return report.read()


def update_payers(
    spark: SparkSession, data_dir: str, output: str, report_date: date
) -> DataFrame:
    """Create or incrementally update the stored payer history and payers report."""
    history = payer_history(spark, f"{output}/history")
    report = StoredTable(spark, f"{output}/report")
    update_payers_report(
        Tables.from_parquet(spark, data_dir),
        history,
        report,
        report_window(report_date),
    )
    return report.read()


def backfill_history(
    spark: SparkSession, data_dir: str, output: str, report_date: date
) -> DataFrame:
    """Backfill the months missing from the stored history of both reports."""
    history = kpi_history(spark, output)
    backfill(Tables.from_parquet(spark, data_dir), history, report_date)
    return history.read()


def merge_checkout_load(
    spark: SparkSession, load_dir: str, load_id: str, output: str
) -> DataFrame:
    """Merge one load of checkouts into the table of current checkouts."""
    table = get_checkout_table(spark, output)
    merge_checkouts(table, read_table(spark, load_dir, CHECKOUTS), load_id)
    return table.read()


def merge_gift_load(spark: SparkSession, load_dir: str, output: str) -> DataFrame:
    """Merge one load of gifts into the crown tier history."""
    history = TierHistory(spark, output)
    history.merge(read_table(spark, load_dir, GIFTS))
    return history.read()


def merge_account_load(
    spark: SparkSession, data_dir: str, load_dir: str, output: str, report_date: date
) -> DataFrame:
    """Ingest one load of account changes, then create or restate both stored reports."""
    reports = RestatedReports(spark, output)
    reports.take_in(read_table(spark, load_dir, ACCOUNT_CHANGES))
    reports.update(Tables.from_parquet(spark, data_dir), report_window(report_date))
    return reports.facts()
