"""Queries that run the table maintenance jobs on a directory of Parquet tables.

The merge and resume queries run a job's full cycle: an initial or interrupted run, followed by a catch-up run.
A scheduler instead calls the jobs in the sibling modules once per run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from tallygrid.functions.labels import first_matching_label
from tallygrid.functions.money import cast_decimals_to_double
from tallygrid.functions.periods import REPORT_DATE, date_literal, report_window
from tallygrid.operators.joins import null_safe_join
from tallygrid.plans.account_changes import RestatedReports
from tallygrid.plans.backfill import (
    backfill,
    kpi_history,
    get_pending_months,
    rebuild_months,
)
from tallygrid.plans.checkout_status import get_checkout_table, merge_checkouts
from tallygrid.plans.incremental import (
    PAYER_DAY_KEY,
    merge_payer_days,
    payer_history,
    update_payers_report,
    update_revenue_report,
)
from tallygrid.plans.tier_history import TierHistory
from tallygrid.reports.facts import REPORT_KEY
from tallygrid.reports.payments import filter_payments_to_days
from tallygrid.sheets.alignment import align_results
from tallygrid.sheets.audits import compare_grids, summarize_run_outcomes
from tallygrid.sheets.grid import CELL_KEY, filled_cells
from tallygrid.sheets.settings import SheetSettings
from tallygrid.sources.schemas import (
    ACCOUNT_CHANGES,
    CHECKOUTS,
    GIFTS,
    REPORT_FILES,
    REPORT_ROWS,
    REQUESTS,
    SHEET_CELLS,
)
from tallygrid.sources.stored_table import StoredTable
from tallygrid.sources.tables import Tables, read_table
from tallygrid.sources.workspace import fresh_folder

# Date of the initial run, and the start dates of the second load of ledger rows and of account changes.
EARLIER_REPORT_DATE = date(2025, 5, 31)
SECOND_LOAD_FROM = date(2025, 6, 1)
SECOND_CHANGES_FROM = date(2025, 6, 18)


def _join_previous_metric(
    current: DataFrame, previous: DataFrame, metric: str
) -> DataFrame:
    previous_metric = previous.select(
        *REPORT_KEY,
        lit(True).alias("was_stored"),
        col(metric).alias(f"stored_{metric}"),
    )
    return cast_decimals_to_double(
        null_safe_join(current, previous_metric, REPORT_KEY, "left").fillna(
            {"was_stored": False}
        )
    )


def revenue_report_incremental(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    earlier_date: date = EARLIER_REPORT_DATE,
) -> DataFrame:
    """Store the revenue report as of ``earlier_date``, update it, and return each row with its previous gross."""
    tables = Tables.from_parquet(spark, data_dir)
    report = StoredTable(spark, fresh_folder(spark, "revenue_report"))
    update_revenue_report(
        tables.loaded_before(earlier_date), report, report_window(earlier_date)
    )
    previous = report.read()
    update_revenue_report(tables, report, report_window(report_date))
    return _join_previous_metric(report.read(), previous, "total_gross")


def payers_report_incremental(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    earlier_date: date = EARLIER_REPORT_DATE,
) -> DataFrame:
    """Store the payers report as of ``earlier_date``, update it, and return each row with its previous new payer count."""
    tables = Tables.from_parquet(spark, data_dir)
    base_dir = fresh_folder(spark, "payers_report")
    history = payer_history(spark, f"{base_dir}/history")
    report = StoredTable(spark, f"{base_dir}/report")
    update_payers_report(
        tables.loaded_before(earlier_date), history, report, report_window(earlier_date)
    )
    previous = report.read()
    update_payers_report(tables, history, report, report_window(report_date))
    return _join_previous_metric(report.read(), previous, "new_payers")


def user_day_revenue_merge(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Store the payer history, merge the second load into it, and label each payer day with its merge action."""
    tables = Tables.from_parquet(spark, data_dir)
    history = payer_history(spark, fresh_folder(spark, "payer_history"))
    merge_payer_days(tables.loaded_before(second_load_from), history)
    metrics = struct("gross_rev", "external_rev")
    previous = history.read().select(*PAYER_DAY_KEY, metrics.alias("stored"))
    merge_payer_days(tables, history)
    action = first_matching_label(
        {"inserted": col("stored").isNull(), "unchanged": col("stored") == metrics},
        "updated",
    )
    compared = null_safe_join(
        history.read(), previous, PAYER_DAY_KEY, "left"
    ).withColumn("merge_action", action)
    return cast_decimals_to_double(compared.drop("month", "stored"))


def kpi_history_backfill(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Backfill both reports for all past months, stopping halfway and then resuming."""
    tables = Tables.from_parquet(spark, data_dir)
    history = kpi_history(spark, fresh_folder(spark, "kpi_history"))
    months = get_pending_months(tables, history, report_date)
    if first_half := months[: len(months) // 2]:
        rebuild_months(tables, history, first_half, report_date)
    backfill(tables, history, report_date)
    return history.read()


def _split_into_loads(
    ledger: DataFrame, second_load_from: date
) -> dict[str, DataFrame]:
    is_first_load = col("dateloaded") < date_literal(second_load_from)
    return {
        f"before-{second_load_from}": ledger.filter(is_first_load),
        f"from-{second_load_from}": ledger.filter(~is_first_load),
    }


def store_status_merge(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Merge the checkouts in two consecutive loads and return the current row for each checkout."""
    table = get_checkout_table(spark, fresh_folder(spark, "current_checkouts"))
    for load_id, batch in _split_into_loads(
        read_table(spark, data_dir, CHECKOUTS), second_load_from
    ).items():
        merge_checkouts(table, batch, load_id)
    return table.read().drop("month")


def crown_tier_history(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Merge the gifts in two consecutive loads and return each sender's crown tier periods."""
    history = TierHistory(spark, fresh_folder(spark, "tier_history"))
    for batch in _split_into_loads(
        read_table(spark, data_dir, GIFTS), second_load_from
    ).values():
        history.merge(batch)
    return history.read()


def account_change_restatement(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    second_load_from: date = SECOND_CHANGES_FROM,
) -> DataFrame:
    """Store both reports, restate them after each of two account change loads, and return old and new metric values."""
    tables = Tables.from_parquet(spark, data_dir)
    window = report_window(report_date)
    reports = RestatedReports(spark, fresh_folder(spark, "restated_reports"))
    payments = filter_payments_to_days(tables, window.holds("day"))
    reports.update(tables, window, payments=payments)
    join_keys = ["sql_key", *REPORT_KEY, "column_name"]
    previous = reports.facts().select(
        *join_keys,
        lit(True).alias("was_stored"),
        col("metric_value").alias("stored_value"),
    )
    ledger_increment = reports.ledger_loads(tables, window)
    for batch in _split_into_loads(tables[ACCOUNT_CHANGES], second_load_from).values():
        reports.take_in(batch)
        reports.update(tables, window, ledger_increment, payments)
    return null_safe_join(reports.facts(), previous, join_keys, "left").fillna(
        {"was_stored": False}
    )
