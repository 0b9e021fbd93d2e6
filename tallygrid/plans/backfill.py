"""Historical backfill of the revenue and payers reports, in batches of months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallygrid.functions.periods import (
    DayRange,
    date_literal,
    is_in_dates,
    truncate_to_month,
    month_start,
)
from tallygrid.reports.facts import build_kpi_reports, unpivot_reports
from tallygrid.reports.payments import get_paid_payments
from tallygrid.sources.stored_table import StoredTable
from tallygrid.sources.tables import Tables

# Each batch scans all earlier payments once: larger batches scan less overall, smaller ones lose less work on failure.
MONTHS_PER_STEP = 12


def kpi_history(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ["sql_key", "month"])


def _get_month_cutoff(month: date, report_date: date) -> date:
    return min(month_start(month, 1), report_date)


def get_pending_months(
    tables: Tables, history_table: StoredTable, report_date: date
) -> list[date]:
    """Return the months with payments that are missing from the history table or were built with a different cutoff."""
    completed_cutoffs = history_table.progress.get("finished", {})
    payments_df = get_paid_payments(tables).filter(
        col("day") < date_literal(report_date)
    )
    months = sorted(
        row.month
        for row in payments_df.select(truncate_to_month("day").alias("month"))
        .distinct()
        .collect()
    )
    return [
        month
        for month in months
        if completed_cutoffs.get(str(month))
        != str(_get_month_cutoff(month, report_date))
    ]


def rebuild_months(
    tables: Tables,
    history_table: StoredTable,
    months: Sequence[date],
    report_date: date,
) -> None:
    """Overwrite only the partitions for ``months`` and mark those months as finished. Null metrics are preserved."""
    reports = build_kpi_reports(
        tables, DayRange(min(months), _get_month_cutoff(max(months), report_date))
    )
    facts_df = unpivot_reports(reports, keep_nulls=True).select(
        "sql_key",
        "dt",
        "region",
        "column_name",
        truncate_to_month("dt").alias("month"),
        "metric_value",
    )
    month_cutoffs = {
        str(month): str(_get_month_cutoff(month, report_date)) for month in months
    }
    history_table.replace_partitions(
        facts_df.filter(is_in_dates("month", months)),
        {(sql_key, month) for sql_key in reports for month in month_cutoffs},
        finished=history_table.progress.get("finished", {}) | month_cutoffs,
    )


def backfill(
    tables: Tables,
    history_table: StoredTable,
    report_date: date,
    months_per_step: int = MONTHS_PER_STEP,
) -> None:
    """Backfill the pending months, oldest first. Rerun to resume after an interruption."""
    pending_months = get_pending_months(tables, history_table, report_date)
    if not pending_months and not history_table.exists():
        pending_months = [month_start(report_date)]
    for offset in range(0, len(pending_months), months_per_step):
        rebuild_months(
            tables,
            history_table,
            pending_months[offset : offset + months_per_step],
            report_date,
        )
