"""Tests for incremental jobs: late-arriving data, idempotent reruns and failure recovery."""

from datetime import date

import pytest

from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.plans.account_changes import RestatedReports
from tallygrid.plans.backfill import (
    backfill,
    kpi_history,
    get_pending_months,
    rebuild_months,
)
from tallygrid.plans.checkout_status import get_checkout_table, merge_checkouts
from tallygrid.plans.incremental import (
    merge_payer_days,
    payer_history,
    update_payers_report,
    update_revenue_report,
)
from tallygrid.plans.tier_history import TierHistory
from tallygrid.reports.facts import build_kpi_reports, unpivot_reports
from tallygrid.sources.schemas import ACCOUNT_CHANGES, CHECKOUTS, GIFTS
from tallygrid.sources.stored_table import StoredTable
from tests.builders import (
    account,
    booking,
    account_change,
    checkout,
    make_df,
    gift,
    make_tables,
    subscription,
    values,
)
from tests.stopping import fail_before_commit

EARLIER_REPORT_DATE = date(2025, 5, 31)
LATE_ARRIVAL = {"dateloaded": "2025-06-10"}


def test_late_rows_restate_only_days_within_report_window(spark, tmp_path):
    tables = make_tables(
        spark,
        checkouts=[
            checkout(1, "2025-02-10"),
            checkout(1, "2025-02-10", **LATE_ARRIVAL),
            checkout(1, "2025-03-10", exttransactionid="r"),
            checkout(1, "2025-03-11"),
            checkout(1, "2025-06-02"),
            checkout(1, "2025-05-01", dateloaded="2025-05-01"),
        ],
        bookings=[booking("r", -10000, **LATE_ARRIVAL)],
        gifts=[gift(1, "2025-03-11", 12, **LATE_ARRIVAL)],
        accounts=[account(1)],
    )
    report = StoredTable(spark, str(tmp_path))
    update_revenue_report(
        tables.loaded_before(EARLIER_REPORT_DATE),
        report,
        report_window(EARLIER_REPORT_DATE),
    )
    for _ in range(2):
        update_revenue_report(tables, report, report_window(REPORT_DATE))
        assert values(report.read(), "dt", "total_gross", "golden_payers") == [
            ("2025-02-10", 5.0, 0),
            ("2025-03-10", 6.0, 0),
            ("2025-03-11", 5.0, 1),
            ("2025-05-01", 5.0, 0),
            ("2025-06-02", 5.0, 0),
        ]
    assert report.progress["read_through"][GIFTS] == "2025-06-10 00:00:00"


def test_late_historical_payment_reclassifies_new_payer_after_failed_commit(
    spark, tmp_path
):
    tables = make_tables(
        spark,
        [checkout(1, "2025-04-01"), checkout(1, "2023-01-01", **LATE_ARRIVAL)],
        accounts=[account(1)],
    )
    history = payer_history(spark, str(tmp_path / "history"))
    report = StoredTable(spark, str(tmp_path / "report"))
    update_payers_report(
        tables.loaded_before(EARLIER_REPORT_DATE),
        history,
        report,
        report_window(EARLIER_REPORT_DATE),
    )
    with fail_before_commit(report):
        update_payers_report(tables, history, report, report_window(REPORT_DATE))
    assert values(report.read(), "new_payers", "reactivated_payers") == [(1, 0)]
    update_payers_report(tables, history, report, report_window(REPORT_DATE))
    assert values(report.read(), "new_payers", "reactivated_payers") == [(0, 1)]


def test_payer_history_rewrites_only_changed_month_partitions(spark, tmp_path):
    checkouts = [
        checkout(1, "2024-01-05", exttransactionid="r"),
        checkout(1, "2024-02-05"),
        checkout(1, None, **LATE_ARRIVAL),
    ]
    tables = make_tables(
        spark, checkouts, [booking("r", -10000, **LATE_ARRIVAL)], accounts=[account(1)]
    )
    history = payer_history(spark, str(tmp_path))
    merge_payer_days(tables.loaded_before(EARLIER_REPORT_DATE), history)
    february_folders = history.folders([("2024-02-01",)])

    merge_payer_days(tables, history)
    assert values(history.read(), "day", "gross_rev") == [
        (None, 5.0),
        ("2024-01-05", 6.0),
        ("2024-02-05", 5.0),
    ]
    assert history.folders([("2024-02-01",)]) == february_folders
    merged_folders = history.folders()
    merge_payer_days(tables, history)
    assert history.folders() == merged_folders


def test_recomputed_day_drops_stale_account_locale(spark, tmp_path):
    checkouts = [checkout(1, "2025-04-01"), checkout(1, "2025-04-01", **LATE_ARRIVAL)]
    history = payer_history(spark, str(tmp_path / "history"))
    report = StoredTable(spark, str(tmp_path / "report"))
    initial_tables = make_tables(
        spark, checkouts, accounts=[account(1, locale="en")]
    ).loaded_before(EARLIER_REPORT_DATE)
    for tables in (
        initial_tables,
        make_tables(spark, checkouts, accounts=[account(1, locale="de")]),
    ):
        update_payers_report(tables, history, report, report_window(REPORT_DATE))
    assert values(report.read(), "region", "payers_gross") == [("de", 10.0)]


def test_update_matches_full_recompute_with_future_load_time_and_changed_accounts(
    spark, tmp_path
):
    checkouts = [checkout(userid, f"2025-04-0{userid}") for userid in range(1, 5)]
    checkouts += [
        checkout(1, "2025-05-01", dateloaded=load_time)
        for load_time in ("2025-05-01", "2099-01-01")
    ]
    reports = RestatedReports(spark, str(tmp_path))
    window = report_window(REPORT_DATE)
    reports.update(
        make_tables(
            spark, checkouts, accounts=[account(userid) for userid in range(1, 4)]
        ),
        window,
    )
    accounts = [
        account(1),
        account(2, terminated=1),
        account(3, locale="de"),
        account(4),
    ]
    updated_tables = make_tables(
        spark,
        [*checkouts, checkout(1, "2025-04-01", **LATE_ARRIVAL)],
        accounts=accounts,
    )
    reports.update(updated_tables, window)
    assert values(reports.facts()) == values(
        unpivot_reports(build_kpi_reports(updated_tables, window), keep_nulls=True)
    )


def test_account_changes_can_be_reingested_after_failed_commit(spark, tmp_path):
    tables = make_tables(spark, [checkout(1, "2025-04-01")], accounts=[account(1)] * 2)
    reports = RestatedReports(spark, str(tmp_path))
    window = report_window(REPORT_DATE)
    reports.update(tables, window)
    changes = [
        account_change(1, 1, "2025-06-17", locale="ja"),
        account_change(2, 1, locale="de"),
        account_change(3, None),
        account_change(4, 1, None),
    ]
    changes_df = make_df(spark, ACCOUNT_CHANGES, changes)
    reports.take_in(changes_df)
    with fail_before_commit(reports.revenue):
        reports.update(tables, window)
    reports.take_in(changes_df)
    reports.update(tables, window)
    assert values(reports.revenue.read(), "region", "total_gross") == [("ja", 5.0)]
    assert values(reports.payers.read(), "region", "payers_gross") == [("ja", 5.0)]
    assert values(reports.quarantine.current(), "change_id", "reason") == [
        (3, "no_userid"),
        (4, "no_changed_at"),
    ]


@pytest.mark.parametrize("behind", ["revenue", "_history"])
def test_lagging_table_catches_up_on_late_rows_after_failed_commit(
    spark, tmp_path, behind
):
    edge_case_checkouts = [
        checkout(None, "2025-04-02"),
        checkout(1, None),
        *[checkout(2, "2025-04-02", exttransactionid=None)] * 2,
    ]
    missed_load = {"dateloaded": "2025-06-05"}
    tables = make_tables(
        spark,
        checkouts=[
            checkout(1, "2025-04-01", exttransactionid="r"),
            checkout(1, "2025-05-01", dateloaded="2025-05-01"),
            *[row | missed_load for row in edge_case_checkouts],
            checkout(1, "2025-06-10", **LATE_ARRIVAL),
        ],
        bookings=[
            *[booking("r", -10000, **missed_load)] * 2,
            booking(None, -10000, **LATE_ARRIVAL),
        ],
        subscriptions=[
            subscription(2, "2025-04-03", None, **missed_load),
            subscription(None, None, -10000, **LATE_ARRIVAL),
        ],
        accounts=[account(1), *[account(2, locale=None)] * 2],
    )
    reports = RestatedReports(spark, str(tmp_path))
    window = report_window(REPORT_DATE)
    reports.update(tables.loaded_before(EARLIER_REPORT_DATE), window)
    with fail_before_commit(getattr(reports, behind)):
        reports.update(tables, window)
    reports.update(tables, window)
    assert values(reports.facts()) == values(
        unpivot_reports(build_kpi_reports(tables, window), keep_nulls=True)
    )


def test_merge_checkouts_is_idempotent_and_order_independent(spark, tmp_path):
    loads = {
        "june": [
            checkout(1, None, status="COMPLETED", **LATE_ARRIVAL),
            checkout(None, None, None, status="REFUNDED", **LATE_ARRIVAL),
        ],
        "january": [
            checkout(1, None, status="PENDING"),
            checkout(2, None, transactionid=2),
        ],
    }
    table = get_checkout_table(spark, str(tmp_path))
    merge_checkouts(table, make_df(spark, CHECKOUTS, loads["june"]), "june")
    with fail_before_commit(table):
        merge_checkouts(table, make_df(spark, CHECKOUTS, loads["january"]), "january")
    assert values(table.read(), "deliveries") == [(2,)]

    for load_id in ("january", "january", "june"):
        merge_checkouts(table, make_df(spark, CHECKOUTS, loads[load_id]), load_id)
    assert values(
        table.read(), "transactionid", "userid", "status", "month", "deliveries"
    ) == [
        (1, None, "REFUNDED", "2025-01-01", 3),
        (2, 2, "COMPLETED", "2025-01-01", 1),
    ]


def test_late_gifts_split_and_merge_tier_periods(spark, tmp_path):
    initial_gifts = [gift(1, "2025-01-01", 1), gift(1, "2025-01-05", 2)]
    initial_gifts += [
        gift(2, "2025-01-01", 7),
        gift(2, "2025-01-02", 1),
        gift(2, "2025-01-03", 6),
    ]
    late_gifts_df = make_df(
        spark, GIFTS, [gift(1, "2025-01-03", 11), gift(2, "2025-01-02", 9)]
    )
    history = TierHistory(spark, str(tmp_path))
    history.merge(make_df(spark, GIFTS, initial_gifts))
    with fail_before_commit(history.periods):
        history.merge(late_gifts_df)
    for _ in range(2):
        history.merge(late_gifts_df)
        assert values(history.read()) == [
            (1, "2025-01-01", "2025-01-03", "red", 1, 1),
            (1, "2025-01-03", "2025-01-05", "golden", 1, 11),
            (1, "2025-01-05", None, "red", 1, 2),
            (2, "2025-01-01", None, "pla", 3, 9),
        ]


@pytest.fixture
def two_months(spark):
    checkouts = [
        checkout(1, day) for day in ("2025-05-31", "2025-06-01", "2025-06-20", None)
    ]
    return make_tables(spark, checkouts, accounts=[account(1)])


def test_backfill_resumes_and_overwrites_individual_months(spark, two_months, tmp_path):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    history = kpi_history(spark, str(tmp_path))
    rebuild_months(two_months, history, [may], REPORT_DATE)
    may_folders = history.folders()
    assert get_pending_months(two_months, history, REPORT_DATE) == [june]

    backfill(two_months, history, REPORT_DATE, months_per_step=1)
    assert get_pending_months(two_months, history, REPORT_DATE) == []
    backfill(two_months, history, date(2025, 7, 1))
    continuing_gross_df = history.read().filter(
        "column_name = 'continuing_payers_gross'"
    )
    assert values(continuing_gross_df, "dt", "metric_value") == [
        ("2025-05-31", None),
        ("2025-06-01", 5.0),
        ("2025-06-20", None),
    ]
    assert set(may_folders) < set(history.folders())
