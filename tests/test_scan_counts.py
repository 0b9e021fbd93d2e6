"""Tests for how many times a job scans its large inputs, inferred from the records read after adding padding rows."""

from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.plans.account_changes import RestatedReports
from tallygrid.sources.schemas import ACCOUNT_CHANGES, SHEET_CELLS
from tallygrid.sources.tables import Tables
from tests.builders import (
    account,
    booking,
    account_change,
    checkout,
    make_df,
    values,
    write_tables,
)
from tests.test_batch_costs import sum_stage_metric

PADDING_ROW_COUNT = 10_000


def make_padding_checkouts():
    """Return zero-amount checkouts. They share Parquet pages with paid ones, so no scan can skip them."""
    return [
        checkout(2, "2024-01-01", 0, exttransactionid=receipt_id)
        for receipt_id in ("a", "z") * (PADDING_ROW_COUNT // 2)
    ]


def count_scans(spark, action):
    return (
        sum_stage_metric(spark, action, lambda stage: stage.inputRecords())
        // PADDING_ROW_COUNT
    )


def test_restated_reports_share_one_scan_for_late_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        store_transaction=[
            checkout(1, "2025-04-01", dateloaded="2025-04-01"),
            *make_padding_checkouts(),
        ],
        diamond_transactions=[booking("card", -10000)],
        users_data=[account(1)],
    )
    tables = Tables.from_parquet(spark, data_dir)
    window = report_window(REPORT_DATE)
    reports = RestatedReports(spark, str(tmp_path / "reports"))
    reports.update(tables, window)
    reports.take_in(
        make_df(spark, ACCOUNT_CHANGES, [account_change(1, 1, locale="de")])
    )
    assert 0 < count_scans(spark, lambda: reports.update(tables, window)) <= 4
    assert values(reports.revenue.read(), "region", "total_gross") == [("de", 6.0)]
    assert values(reports.payers.read(), "region", "payers_gross") == [("de", 6.0)]
