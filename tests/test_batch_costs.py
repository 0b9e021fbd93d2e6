"""Check that a small batch reads and writes about the same number of rows regardless of stored history size."""

from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, expr

from tallygrid.functions.periods import REPORT_DATE, DayRange, month_start
from tallygrid.plans.incremental import merge_payer_days, payer_history
from tallygrid.plans.tier_history import TierHistory
from tallygrid.reports.payers import aggregate_payer_days
from tallygrid.sheets.grid import filled_cells
from tallygrid.sources.schemas import (
    CHECKOUTS,
    GIFTS,
    MOVEMENTS,
    REPORT_ROWS,
    SHEET_CELLS,
)
from tallygrid.sources.tables import read_stream
from tallygrid.streaming.checkouts import PayerLifecycle
from tallygrid.streaming.gifts import CurrentCrowns, GiftSessions
from tallygrid.streaming.revenue import LiveRevenueReport
from tallygrid.streaming.sheet_updates import SheetUpdates
from tests.builders import (
    account,
    booking,
    checkout,
    make_df,
    gift,
    make_tables,
    result,
    sheet_row,
    values,
    write_rows,
)

ROWS_PER_MONTH = 20_000
NEW_ROWS = {
    CHECKOUTS: [checkout(7, "2025-06-10")],
    GIFTS: [gift(7, "2025-06-10", 12)],
    MOVEMENTS: [],
}


def history(spark, table, months):
    """Generate ``months`` months of history, with a distinct account per row, ending before the month of NEW_ROWS."""
    created_at = expr(
        f"TIMESTAMP_NTZ '2025-05-01' - make_ym_interval(0, int(id div {ROWS_PER_MONTH}))"
    )
    ids = expr(f"explode(sequence(0L, {months * ROWS_PER_MONTH - 1}))")
    overrides = {
        "fromuserid" if table == GIFTS else "userid": col("id"),
        "datecreated": created_at,
    }
    return (
        make_df(spark, table, NEW_ROWS[table])
        .withColumn("id", ids)
        .withColumns(overrides)
        .drop("id")
    )


def count_rows_read_and_written(spark, action):
    return sum_stage_metric(
        spark, action, lambda stage: stage.inputRecords() + stage.outputRecords()
    )


def sum_stage_metric(spark, action, get_metric):
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    total = 0
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # Spark evicts skipped stages from the status store first. They do no I/O, so they are safe to ignore.
        with suppress(Py4JJavaError):
            total += get_metric(context.statusStore().lastStageAttempt(stage_id))
    return total


def make_live_revenue_job(spark, folder):
    tables = make_tables(spark, bookings=[booking("other", -1)], accounts=[account(7)])
    return LiveRevenueReport(
        spark, folder, tables, DayRange(month_start(REPORT_DATE, -12), REPORT_DATE)
    )


@pytest.mark.parametrize(
    "new_job, tables",
    [
        (CurrentCrowns, [GIFTS]),
        (GiftSessions, [GIFTS]),
        (PayerLifecycle, [CHECKOUTS]),
        (make_live_revenue_job, [CHECKOUTS, MOVEMENTS]),
    ],
)
def test_micro_batch_io_does_not_scale_with_history(spark, tmp_path, new_job, tables):
    def measure_io(months):
        folder = tmp_path / str(months)
        for table in tables:
            history(spark, table, months).write.parquet(str(folder / table / "history"))
        streams = [read_stream(spark, str(folder / table), table) for table in tables]
        job = new_job(spark, str(folder / "job"))
        job.catch_up(*streams)
        for table in tables:
            write_rows(folder / table / "new.parquet", table, NEW_ROWS[table])
        return count_rows_read_and_written(spark, lambda: job.catch_up(*streams))

    assert 0 < measure_io(10) < measure_io(1) + 100


def test_gift_merge_io_does_not_scale_with_history(spark, tmp_path):
    def measure_io(months):
        tier_history = TierHistory(spark, str(tmp_path / str(months)))
        tier_history.merge(history(spark, GIFTS, months))
        return count_rows_read_and_written(
            spark, lambda: tier_history.merge(make_df(spark, GIFTS, NEW_ROWS[GIFTS]))
        )

    # A sender lookup reads one Parquet page per file, and pages reach full size at four months of history.
    assert 0 < measure_io(40) < 1.5 * measure_io(4)


def test_account_change_shuffles_unaffected_payer_days_only_for_rewrite(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = DayRange(month_start(REPORT_DATE, -3), REPORT_DATE).days()
    checkouts = [checkout(userid, day) for userid in range(100) for day in days]
    checkouts.append(checkout(1, "2025-06-10", dateloaded="2025-06-10"))
    other_accounts = [account(userid) for userid in range(1, 100)]
    history_table = payer_history(session, str(tmp_path))
    merge_payer_days(
        make_tables(session, checkouts, accounts=[account(0), *other_accounts]),
        history_table,
    )

    updated_tables = make_tables(
        session, checkouts, accounts=[account(0, locale="de"), *other_accounts]
    )
    shuffled_rows = sum_stage_metric(
        spark,
        lambda: merge_payer_days(updated_tables, history_table),
        lambda s: s.shuffleWriteRecords(),
    )
    assert values(history_table.read().drop("month")) == values(
        aggregate_payer_days(updated_tables)
    )
    assert shuffled_rows < 1.5 * len(checkouts)


def test_report_batch_shuffles_cells_once_and_skips_other_months(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = [str(day) for day in DayRange(month_start(REPORT_DATE), REPORT_DATE).days()]
    headers = sheet_row(
        2,
        11,
        *days,
        *[str(month_start(REPORT_DATE, -months_ago)) for months_ago in range(1, 13)],
    )
    layout = [
        cell
        for row_no in range(3, 103)
        for cell in sheet_row(row_no, 8, "r", "en", "n")
    ]
    job = SheetUpdates(
        session,
        str(tmp_path),
        filled_cells(make_df(session, SHEET_CELLS, headers + layout)),
    )

    batch = make_df(
        session,
        REPORT_ROWS,
        [result(result_id, "r", day, n="1") for result_id, day in enumerate(days)],
    )
    shuffled_rows = sum_stage_metric(
        spark, lambda: job.merge(batch, 0), lambda s: s.shuffleWriteRecords()
    )
    assert job.read().count() == 100 * len(days)
    assert shuffled_rows < 1.5 * 100 * len(days)
