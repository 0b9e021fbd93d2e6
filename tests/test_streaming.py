"""Streaming job tests: process an initial batch, fail partway through a late batch, then restart."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.sheets.grid import filled_cells
from tallygrid.sources.csv_exports import write_export
from tallygrid.sources.schemas import (
    ACCOUNTS,
    BOOKINGS,
    CHECKOUTS,
    TABLE_SCHEMAS,
    GIFTS,
    MOVEMENTS,
    REPORT_ROWS,
    SHEET_CELLS,
)
from tallygrid.sources.tables import read_stream, read_table
from tallygrid.streaming.checkouts import (
    CheckoutDedup,
    FailedPaymentAlerts,
    PayerLifecycle,
)
from tallygrid.streaming.diamond_matching import DiamondMatching
from tallygrid.streaming.export_ingest import ExportIngest
from tallygrid.streaming.gifts import CurrentCrowns, GiftSessions
from tallygrid.streaming.launch import follow, ingest_exports
from tallygrid.streaming.revenue import LiveRevenueReport
from tallygrid.streaming.sheet_updates import SheetUpdates
from tests import builders
from tests.builders import (
    account,
    booking,
    checkout,
    gift,
    result,
    sheet_row,
    subscription,
    values,
)
from tests.stopping import fail_before_commit


@pytest.fixture
def run(spark, tmp_path):
    def stage_batch(batch_name, rows_by_table):
        for table, rows in rows_by_table.items():
            builders.write_rows(tmp_path / table / f"{batch_name}.parquet", table, rows)
        return [
            read_stream(spark, str(tmp_path / table), table) for table in rows_by_table
        ]

    def run_job(job_factory, first_batch, late_batch):
        job = job_factory(spark, str(tmp_path / "job"))
        job.catch_up(*stage_batch("first", first_batch))
        streams = stage_batch("late", late_batch)
        with fail_before_commit(job.result):
            job.catch_up(*streams)
        resumed_job = job_factory(spark, job.folder)
        resumed_job.catch_up(*streams)

        # Check idempotency: deleting the checkpoint commit file makes Spark replay an already written batch.
        committed_dirs = resumed_job.result.folders()
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "job/checkpoint/commits" / commit_file).unlink()
        resumed_job.catch_up(*streams)
        assert resumed_job.result.folders() == committed_dirs
        return resumed_job

    return run_job


def test_deduplicates_resent_checkouts_and_keeps_status_changes(run):
    first = [checkout(1, "2024-01-01"), checkout(None, None), checkout(None, None)]
    late = [row | {"dateloaded": "2025-06-03"} for row in first] + [
        checkout(1, "2024-01-01", status="REFUNDED")
    ]
    job = run(CheckoutDedup, {CHECKOUTS: first}, {CHECKOUTS: late})
    assert values(job.read(), "userid", "status") == [
        (None, "COMPLETED"),
        (1, "COMPLETED"),
        (1, "REFUNDED"),
    ]


def test_late_purchase_updates_payer_class_of_next_purchase_day(run):
    first = [checkout(1, "2025-03-02"), checkout(1, "2025-03-10")]
    job = run(
        PayerLifecycle,
        {CHECKOUTS: first},
        {CHECKOUTS: [checkout(1, "2025-02-23"), checkout(1, "2025-03-10")]},
    )
    assert values(job.read(), "day", "dollars", "payer_class") == [
        ("2025-02-23", 5.0, "new"),
        ("2025-03-02", 5.0, "continuing"),
        ("2025-03-10", 10.0, "reactivated"),
    ]


def test_counts_failed_payments_across_batches_and_month_boundaries(run):
    times = [
        "2025-03-31 23:55:00",
        "2025-03-31 23:59:00",
        "2025-04-01 00:04:59",
        "2025-04-01 00:05:00",
    ]
    failed = [
        checkout(1, time, status="FAILED", transactionid=index)
        for index, time in enumerate(times)
    ]
    job = run(FailedPaymentAlerts, {CHECKOUTS: failed[:2] * 2}, {CHECKOUTS: failed[1:]})
    assert values(job.read()) == [(1, times[0], 3, times[0], times[2])]


def test_out_of_order_gift_updates_max_level_but_not_current_level(run):
    first = [
        gift(1, "2025-03-05", 2),
        gift(1, "2025-03-05", 3),
        gift(2, "2025-03-05", -1),
    ]
    job = run(
        CurrentCrowns,
        {GIFTS: first},
        {GIFTS: [gift(1, "2025-03-02", 9), gift(1, "2025-03-01", 9)]},
    )
    assert values(job.read()) == [
        (1, "2025-03-05 00:00:00", 3, 9, "2025-03-01 00:00:00"),
        (2, "2025-03-05 00:00:00", 0, 0, "2025-03-05 00:00:00"),
    ]


def test_late_gift_merges_sessions_across_month_boundary(run):
    first = [
        gift(1, "2025-03-31 23:30"),
        gift(1, "2025-04-01 00:30"),
        gift(1, "2025-04-01 01:00:00.000001"),
    ]
    job = run(
        GiftSessions,
        {GIFTS: first},
        {GIFTS: [gift(1, "2025-04-01 00:00", amountbars=None)]},
    )
    assert values(job.read()) == [
        (1, "2025-03-31 23:30:00", "2025-04-01 00:30:00", 3, 20),
        (1, "2025-04-01 01:00:00.000001", "2025-04-01 01:00:00.000001", 1, 10),
    ]


def test_joins_checkouts_and_bookings_regardless_of_arrival_order(run):
    def make_checkout(receipt_id):
        return checkout(1, "2025-04-01 00:00", 0, exttransactionid=receipt_id)

    def make_booking(receipt_id, time):
        return booking(receipt_id, -20000, datecreated=time)

    first = {
        CHECKOUTS: [make_checkout("diamond1"), make_checkout("diamond3")],
        BOOKINGS: [make_booking("diamond2", "2025-03-31 23:00")],
    }
    late = {
        CHECKOUTS: [make_checkout("diamond2")],
        BOOKINGS: [
            make_booking("diamond1", "2025-04-01 01:00"),
            make_booking("diamond3", "2025-04-01 01:00:00.000001"),
        ],
    }
    assert values(
        run(DiamondMatching, first, late).read(),
        "exttransactionid",
        "diamond_dollars",
        "lag_micros",
    ) == [
        ("diamond1", 2.0, 3_600_000_000),
        ("diamond2", 2.0, -3_600_000_000),
        ("diamond3", None, None),
    ]


def test_counts_distinct_payers_across_batches_and_defers_report_date_rows(spark, run):
    tables = builders.make_tables(
        spark, gifts=[gift(1, "2025-04-01", 12)], accounts=[account(1), account(2)]
    )
    first = {
        CHECKOUTS: [checkout(1, "2025-04-01"), checkout(1, REPORT_DATE)],
        MOVEMENTS: [],
    }
    late = {
        CHECKOUTS: [checkout(1, "2025-04-01"), checkout(2, "2025-04-01")],
        MOVEMENTS: [subscription(1, "2025-04-01", -10000)],
    }
    job = run(
        partial(LiveRevenueReport, tables=tables, window=report_window(REPORT_DATE)),
        first,
        late,
    )
    assert values(
        job.read(),
        "total_gross",
        "golden_crown_rev",
        "external_payers",
        "golden_payers",
    ) == [(16, 11, 2, 2)]
    next_day_job = LiveRevenueReport(
        spark, job.folder, tables, report_window(REPORT_DATE + timedelta(days=1))
    )
    assert values(next_day_job.read(), "dt") == [("2025-04-01",), ("2025-06-15",)]


def test_revenue_report_includes_late_arriving_accounts_and_bookings(spark, tmp_path):
    checkouts = [
        checkout(1, "2025-04-01", 10),
        checkout(2, "2025-04-01", 4, exttransactionid="r"),
    ]
    data_dir = builders.write_tables(
        tmp_path, store_transaction=checkouts, users_data=[account(1)]
    )
    refresh_report = partial(
        follow, spark, "revenue_report", data_dir, str(tmp_path / "job"), REPORT_DATE
    )
    assert values(refresh_report(), "total_gross", "external_payers") == [(10.0, 1)]
    builders.write_rows(
        tmp_path / f"{ACCOUNTS}.parquet" / "late.parquet", ACCOUNTS, [account(2)]
    )
    builders.write_rows(
        tmp_path / f"{BOOKINGS}.parquet" / "late.parquet",
        BOOKINGS,
        [booking("r", -10000)],
    )
    assert values(refresh_report(), "total_gross", "external_payers") == [(15.0, 2)]


def test_keeps_highest_result_id_per_cell_regardless_of_arrival_order(spark, run):
    cells = sheet_row(2, 11, "3/31/2025", "4/1/2025", "2025-04-01") + sheet_row(
        3, 8, "r", "en", "n"
    )
    first = [result(5, "r", "2025-03-31", n="5"), result(1, "r", "2025-04-01", n="1")]
    late = [
        result(4, "r", "2025-03-31", n="4"),
        result(2, "r", "2025-04-01 09:00", n="2"),
        result(9, "r", None, n="9"),
    ]
    job_factory = partial(
        SheetUpdates, cells=filled_cells(builders.make_df(spark, SHEET_CELLS, cells))
    )
    job = run(job_factory, {REPORT_ROWS: first}, {REPORT_ROWS: late})
    assert values(job.read(), "col_no", "result_id", "cell_number") == [
        (11, 5, 5.0),
        (12, 2, 2.0),
        (13, 2, 2.0),
    ]
    assert values(job.quarantine.read(), "result_id", "reason") == [(9, "null_dt")]


def test_duplicate_null_and_empty_report_rows_yield_one_row_per_cell(spark, run):
    cells = (
        sheet_row(2, 11, "2025-03-31", None, "2025-04-01")
        + sheet_row(3, 8, "r", None, "n") * 2
    )
    late = [
        result(2, "r", "2025-03-31", "", n="2"),
        result(3, "r", "2025-03-31", "", n=None),
    ] * 2
    late += [
        result(4, "r", "2025-04-01", "", n="4"),
        result(5, "r", "2025-04-01", None, n="5"),
    ]
    late += [
        result(6, "r", "2025-04-01", ""),
        result(7, "r", "2025-04-01", "") | {"metrics": None},
    ]
    job_factory = partial(
        SheetUpdates, cells=filled_cells(builders.make_df(spark, SHEET_CELLS, cells))
    )
    job = run(
        job_factory,
        {REPORT_ROWS: [result(1, "r", None, "", n="1")]},
        {REPORT_ROWS: late},
    )
    assert values(job.read(), "col_no", "result_id", "cell_number") == [
        (11, 3, 0.0),
        (13, 4, 4.0),
    ]


def test_rejects_export_with_mismatched_header(spark, tmp_path):
    mismatched_df = builders.make_df(
        spark, CHECKOUTS, [checkout(1, "2025-04-01")]
    ).withColumnRenamed("userid", "sellerid")
    write_export(mismatched_df, str(tmp_path / "exports"))
    with pytest.raises(StreamingQueryException, match="header does not conform"):
        ingest_exports(spark, str(tmp_path / "exports"), str(tmp_path / "job"))


def test_export_round_trip_preserves_values_and_ingests_each_file_once(
    spark, odd_dir, tmp_path
):
    checkouts_df = read_table(spark, odd_dir, CHECKOUTS)
    export_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "job")
    write_export(checkouts_df, str(export_dir))
    ingest_exports(spark, str(export_dir), output_dir)
    # Synthetic malformed records for this test.
    malformed_lines = ["7,not a number,,,,,,,,,", "8,1"]
    (export_dir / "damaged.csv").write_text(
        "\n".join([",".join(TABLE_SCHEMAS[CHECKOUTS]), *malformed_lines, ""])
    )
    ingest_exports(spark, str(export_dir), output_dir)

    job = ExportIngest(spark, output_dir)
    valid_condition = "userid IS NOT NULL AND datecreated IS NOT NULL"
    assert values(job.read()) == values(checkouts_df.filter(valid_condition))
    quarantined_df = job.quarantine.read()
    invalid_df = checkouts_df.filter(f"NOT ({valid_condition})")
    assert values(
        quarantined_df.filter("reason != 'unparsable'"), *checkouts_df.columns
    ) == values(invalid_df)
    assert [
        line.strip()
        for (line,) in values(
            quarantined_df.filter("reason = 'unparsable'"), "raw_line"
        )
    ] == malformed_lines
