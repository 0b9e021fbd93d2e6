"""Tests for the business rules of the revenue and payers reports, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallygrid.analytics.queries import monthly_revenue_bridge
from tallygrid.audits.queries import join_overcount_audit, report_gross_reconciliation
from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.reports.facts import unpivot_reports
from tallygrid.reports.payers import (
    aggregate_payer_days,
    compute_payer_kpis,
    with_adjacent_pay_days,
)
from tallygrid.reports.payments import build_payment_ledger
from tallygrid.reports.queries import payers_report, revenue_report
from tallygrid.reports.revenue import compute_revenue_kpis
from tallygrid.sources.schemas import SchemaError
from tests.builders import (
    account,
    booking,
    checkout,
    gift,
    make_tables,
    subscription,
    values,
)

WINDOW = report_window(REPORT_DATE)
DAY = "2025-04-01"


def revenue(tables):
    return compute_revenue_kpis(tables, WINDOW.holds("day"))


def test_checkout_is_counted_once_per_paid_booking_and_account_row(spark):
    tables = make_tables(
        spark,
        checkouts=[
            checkout(1, DAY, 2, exttransactionid="r"),
            checkout(1, DAY, 1, exttransactionid=None),
        ],
        bookings=[
            booking("r", -5000),
            booking("r", None),
            booking("r", -9000, status="FAILED"),
            booking(None, -9000),
        ],
        accounts=[account(1), account(1), account(1, terminated=1)],
    )
    assert values(build_payment_ledger(tables), "total_amountdollars") == [
        (1.0,),
        (2.0,),
        (2.5,),
    ]
    assert values(aggregate_payer_days(tables)) == [(1, DAY, "en", 11.0, 10.0, 1.0)]
    assert values(
        aggregate_payer_days(tables.with_whole_dollar_diamonds()), "gross_rev"
    ) == [(10.0,)]


def test_only_revenue_report_includes_authorized_subscriptions(spark):
    subscriptions = [
        subscription(1, DAY, -10000),
        subscription(1, DAY, -20000, status="AUTHORIZED"),
    ]
    tables = make_tables(spark, subscriptions=subscriptions, accounts=[account(1)])
    assert values(revenue(tables), "total_gross") == [(3.0,)]
    assert values(compute_payer_kpis(tables, WINDOW), "payers_gross") == [(1.0,)]


def test_tier_uses_same_day_gifts_and_falls_back_to_account_rank(spark):
    tables = make_tables(
        spark,
        checkouts=[checkout(userid, DAY, 10**userid) for userid in range(1, 6)],
        subscriptions=[subscription(1, DAY, -10000)],
        gifts=[
            gift(1, DAY, 3),
            gift(1, DAY, 11),
            gift(2, DAY, -1),
            gift(3, DAY, -2),
            gift(4, "2025-04-02", 15),
        ],
        accounts=[
            account(userid, globalspenderrank=rank)
            for userid, rank in {1: 0, 2: 7, 3: 7, 4: 7, 5: None}.items()
        ],
    )
    tier_revenue = (11.0, 10000.0, 0.0, 100.0)
    tier_payers = (2, 1, 0, 1)
    assert values(revenue(tables)) == [
        (DAY, "en", 111111.0, 111110.0, 1.0, *tier_revenue, 5, 1, *tier_payers)
    ]


def test_revenue_split_is_null_only_if_all_payments_match_and_have_null_amounts(spark):
    tables = make_tables(
        spark,
        subscriptions=[subscription(1, DAY, None)],
        accounts=[account(1, locale=None)],
    )
    metrics = values(
        revenue(tables),
        "region",
        "total_gross",
        "internal_rev",
        "external_rev",
        "interanl_payers",
    )
    assert metrics == [(None, None, None, 0.0, 1)]


def test_payer_classification_uses_history_before_report_window(spark):
    pay_days_by_user = {
        1: ["2025-02-22", "2025-03-01"],
        2: ["2025-02-21 23:59:59", "2025-03-01"],
        3: [None, "2025-06-14 23:59:59.999999"],
    }
    checkouts = [
        checkout(userid, day, userid)
        for userid in pay_days_by_user
        for day in pay_days_by_user[userid]
    ] + [checkout(3, "2025-06-15")]
    report_df = compute_payer_kpis(
        make_tables(
            spark, checkouts, accounts=[account(userid) for userid in pay_days_by_user]
        ),
        WINDOW,
    )
    assert values(report_df) == [
        ("2025-03-01", "en", 1, 1, 0, 2, 2.0, 1.0, None, 3.0),
        ("2025-06-14", "en", 0, 0, 1, 1, None, None, 3.0, 3.0),
    ]


def test_previous_external_pay_day_is_null_after_diamond_only_day(spark):
    tables = make_tables(
        spark,
        checkouts=[checkout(1, "2025-04-01"), checkout(1, "2025-04-03")],
        subscriptions=[subscription(1, "2025-04-02", -1)],
        accounts=[account(1)],
    )
    assert values(
        with_adjacent_pay_days(aggregate_payer_days(tables)),
        "day",
        "previous_external_pay_day",
    ) == [
        ("2025-04-01", None),
        ("2025-04-02", "2025-04-01"),
        ("2025-04-03", None),
    ]


def test_unpivot_coerces_metrics_of_any_type_and_name_to_numbers(spark):
    report_df = spark.sql(
        """SELECT TIMESTAMP_NTZ '2025-04-01 09:00' AS DT, 'en' AS region, 7 AS `a.b`, 1.50 AS n, '12.5' AS n,
                  ' 1 ' AS padded, NULL AS unknown, true AS flag, DATE '2025-01-01' AS day"""
    )
    expected = [
        ("a.b", 7),
        ("day", 0),
        ("flag", 0),
        ("n", 1.5),
        ("n", 12.5),
        ("padded", 0),
        ("unknown", 0),
    ]
    assert values(unpivot_reports({"r": report_df})) == [
        ("r", DAY, "en", *fact) for fact in expected
    ]


def test_unpivot_requires_region_column_and_non_null_dates(spark):
    with pytest.raises(SchemaError, match="lacks region"):
        unpivot_reports({"r": spark.sql("SELECT current_date() AS dt")})
    with pytest.raises(PySparkException, match="without dt in report r"):
        unpivot_reports(
            {"r": spark.sql("SELECT CAST(NULL AS DATE) AS dt, '' AS region, 1 AS n")}
        ).collect()


@pytest.mark.parametrize(
    "query, whole, parts",
    [
        (revenue_report, "total_gross", "external_rev + internal_rev"),
        (
            payers_report,
            "payers",
            "new_payers + continuing_payers + reactivated_payers",
        ),
        (
            report_gross_reconciliation,
            "total_gross",
            "payers_gross + authorized_gift_dollars",
        ),
        (
            join_overcount_audit,
            "reported_cash",
            "cash + diamond_excess + account_excess",
        ),
        (
            monthly_revenue_bridge,
            "dollars - lag(dollars, 1, 0) OVER (ORDER BY month)",
            "new_dollars + returned_dollars + expansion - contraction - lost_dollars",
        ),
    ],
)
def test_components_sum_to_total(spark, odd_dir, query, whole, parts):
    totals, component_sums = zip(
        *query(spark, odd_dir).fillna(0).selectExpr(whole, parts).collect()
    )
    assert component_sums == pytest.approx(totals, abs=1e-8)


def test_rerun_overwrites_stored_report_in_date_order(spark, odd_dir, tmp_path):
    payers_report(spark, odd_dir, output=str(tmp_path))
    payers_report(spark, odd_dir, date(2025, 3, 1), output=str(tmp_path))
    days = [row.dt for row in spark.read.parquet(str(tmp_path)).collect()]
    assert days == sorted(days)
    assert (days[0], days[-1]) == (date(2025, 1, 31), date(2025, 2, 28))
