"""Tests for physical plan properties the jobs need to scale, with auto-broadcast disabled to simulate large tables."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id, spark_partition_id

from tallygrid.analytics import queries as analytics
from tallygrid.analytics.trends import build_revenue_cube
from tallygrid.audits import queries as audits
from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.models import queries as models
from tallygrid.plans.incremental import (
    compute_revenue_for_days,
    filter_ledger_to_payer_days,
)
from tallygrid.reports import queries as reports
from tallygrid.reports.payers import compute_payer_kpis
from tallygrid.reports.payments import aggregate_booking_totals, with_booking_totals
from tallygrid.sheets import queries as sheets
from tallygrid.sheets.alignment import get_layout_row_months
from tallygrid.sheets.grid import filled_cells
from tallygrid.sources.schemas import BOOKINGS, CHECKOUTS, SHEET_CELLS
from tallygrid.sources.tables import Tables
from tests.builders import booking, checkout, make_df, sheet_row, values


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_scans(df, table_name):
    """Return ``(pushed filters, read schema)`` for each scan of the table in the physical plan."""
    return re.findall(
        rf"/{table_name}\.parquet.*PushedFilters: (.*), ReadSchema: (.*)",
        get_physical_plan(df),
    )


def test_report_window_is_pushed_down_to_checkout_subscription_and_gift_scans(
    session, sample_dir
):
    revenue_base_df = reports.revenue_base(session, sample_dir)
    for table_name in (
        "store_transaction",
        "diamond_transactions_est",
        "goodie_transaction",
    ):
        [(filters, columns)] = get_table_scans(revenue_base_df, table_name)
        assert (
            "GreaterThanOrEqual(datecreated,2025-03-01" in filters
            and "LessThan(datecreated,2025-06-15" in filters
        )
        assert not re.search(
            "touserid|storename|productid|amountbars|dateloaded", columns
        )


def test_history_before_report_window_is_not_joined_with_bookings(session, sample_dir):
    report_df = compute_payer_kpis(
        Tables.from_parquet(session, sample_dir), report_window(REPORT_DATE)
    )
    assert len(get_table_scans(report_df, "store_transaction")) == 2
    assert len(get_table_scans(report_df, "diamond_transactions")) == 1


def test_rolling_active_payers_does_not_scan_bookings(session, sample_dir):
    assert (
        get_table_scans(
            analytics.rolling_active_payers(session, sample_dir), "diamond_transactions"
        )
        == []
    )


def test_payer_timeline_reuses_account_join_shuffle(session, sample_dir):
    user_days_df = reports.user_day_revenue(session, sample_dir)
    timeline_df = reports.payer_timeline(session, sample_dir)
    assert get_physical_plan(timeline_df).count("Exchange") == get_physical_plan(
        user_days_df
    ).count("Exchange")


def test_layout_column_filter_is_pushed_down_to_cell_scan(session, sample_dir):
    [(filters, _)] = get_table_scans(
        sheets.sheet_layout_rows(session, sample_dir), "sheet_cells"
    )
    assert (
        "GreaterThanOrEqual(col_no,8)" in filters
        and "LessThanOrEqual(col_no,10)" in filters
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.kpi_long_facts,
        sheets.aligned_series,
        sheets.sheet_layout_audit,
        audits.double_charge_suspects,
        analytics.top_spenders,
        analytics.revenue_concentration,
        analytics.revenue_rollup,
        analytics.revenue_anomaly_days,
        analytics.revenue_period_comparison,
        analytics.rolling_active_payers,
        analytics.payer_cohort_value,
        models.revenue_forecast,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    session, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python",
        get_physical_plan(query(session, sample_dir)),
    )


def test_revenue_cube_counts_distinct_payers_exactly_without_exploding_user_rows(
    session,
):
    payments_df = session.range(600).selectExpr(
        "nullif(id % 97, 0) AS userid",
        "add_months(DATE '2025-01-01', nullif(pmod(hash(id, 1), 4), 0)) AS day",
        "if(id = 0, 'anonymous', string(nullif(pmod(hash(id, 2), 4), 0))) AS storename",
        "string(nullif(pmod(hash(id, 3), 3), 0)) AS txn_type",
        "id % 2 + 1 AS payments",
        "CAST(nullif(id % 5, 0) AS decimal(27,8)) AS gross",
    )
    cube_df = build_revenue_cube(payments_df)
    [generate_node] = re.findall("Generate .*", get_physical_plan(cube_df))
    assert "userid" not in generate_node
    expected_df = payments_df.cube("day", "storename", "txn_type").agg(
        grouping_id(), F.sum("payments"), count_distinct("userid"), F.sum("gross")
    )
    columns = (
        "month",
        "storename",
        "txn_type",
        "rolled_up",
        "payments",
        "payers",
        "gross",
    )
    assert values(cube_df, *columns) == values(expected_df)


def test_top_spenders_applies_group_limit_before_shuffle(session, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(analytics.top_spenders(session, sample_dir)),
    )


def test_restatement_pushes_down_date_range_and_semi_joins_bookings_before_aggregation(
    session, sample_dir
):
    restated_df = compute_revenue_for_days(
        Tables.from_parquet(session, sample_dir), {date(2025, 4, 2), date(2025, 4, 9)}
    )
    for table_name in (
        "store_transaction",
        "diamond_transactions_est",
        "goodie_transaction",
    ):
        for filters, _ in get_table_scans(restated_df, table_name):
            assert "GreaterThanOrEqual(datecreated,2025-04-02" in filters
            assert "LessThan(datecreated,2025-04-10" in filters
    assert re.search(
        r"partial_sum\(totaldiamonds.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(restated_df),
    )


def test_merge_pushes_down_affected_months_to_scan(session, sample_dir):
    affected_days_df = session.range(1).selectExpr(
        "id AS userid", "DATE '2024-02-10' AS day"
    )
    filtered_df = filter_ledger_to_payer_days(
        Tables.from_parquet(session, sample_dir)[CHECKOUTS],
        affected_days_df,
        [("2024-02-01",), (None,)],
    )
    [(filters, _)] = get_table_scans(filtered_df, "store_transaction")
    assert (
        "GreaterThanOrEqual(datecreated,2024-02-01" in filters
        and "LessThan(datecreated,2024-03-01" in filters
    )


def count_rows_per_partition(df):
    df.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()


def test_checkouts_with_null_join_key_are_spread_across_partitions(session):
    checkouts = [
        checkout(1, f"2025-04-01 00:00:00.{microsecond:06}", exttransactionid=None)
        for microsecond in range(1000)
    ]
    booking_totals_df = aggregate_booking_totals(
        make_df(session, BOOKINGS, [booking("r", -1)])
    )
    counts = count_rows_per_partition(
        with_booking_totals(make_df(session, CHECKOUTS, checkouts), booking_totals_df)
    )
    assert sum(counts) == 1000
    assert max(counts) < 1000 / 2


def test_long_sheet_alignment_is_spread_across_partitions(session):
    layout_cells = [
        cell
        for row_no in range(3, 5000)
        for cell in sheet_row(row_no, 8, "r", "en", "n")
    ]
    cells_df = filled_cells(
        make_df(session, SHEET_CELLS, layout_cells + sheet_row(2, 11, "2025-03-01"))
    )
    counts = count_rows_per_partition(get_layout_row_months(cells_df))
    assert sum(counts) == 4997
    assert max(counts) < 4997 / 2
