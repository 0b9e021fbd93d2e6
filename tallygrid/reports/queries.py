"""Entry points for the KPI reports and their intermediate datasets, read from a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.functions.money import cast_decimals_to_double
from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.reports.facts import REPORT_KEY, build_kpi_reports, unpivot_reports
from tallygrid.reports.payers import (
    aggregate_payer_days,
    compute_payer_kpis,
    with_adjacent_pay_days,
)
from tallygrid.reports.payments import build_payment_ledger
from tallygrid.reports.revenue import (
    get_daily_crown_levels,
    build_revenue_detail,
    compute_revenue_kpis,
    aggregate_segment_revenue,
)
from tallygrid.sources.published import publish
from tallygrid.sources.schemas import GIFTS
from tallygrid.sources.tables import Tables, read_table
from tallygrid.sources.workspace import fresh_folder


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish daily revenue and payer counts per region, by payment type and crown tier."""
    report = compute_revenue_kpis(
        Tables.from_parquet(spark, data_dir), report_window(report_date).holds("day")
    )
    return _publish_report(report, output or fresh_folder(spark, "revenue_report"))


def payers_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish daily new, continuing and reactivated payers and their gross revenue per region."""
    report = compute_payer_kpis(
        Tables.from_parquet(spark, data_dir), report_window(report_date)
    )
    return _publish_report(report, output or fresh_folder(spark, "payers_report"))


def _publish_report(report: DataFrame, path: str) -> DataFrame:
    return publish(cast_decimals_to_double(report).orderBy(*REPORT_KEY), path)


def kpi_long_facts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Unpivot the revenue and payer reports into one long-format fact table."""
    return unpivot_reports(
        build_kpi_reports(
            Tables.from_parquet(spark, data_dir), report_window(report_date)
        )
    )


def adjusted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single ledger of cash checkouts, diamond checkouts and gift subscriptions, in dollars."""
    ledger = build_payment_ledger(Tables.from_parquet(spark, data_dir))
    return ledger.withColumn(
        "total_amountdollars", col("total_amountdollars").cast("double")
    )


def user_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, cash and diamond revenue per active account and day, over the full history."""
    return cast_decimals_to_double(
        aggregate_payer_days(Tables.from_parquet(spark, data_dir))
    )


def payer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's payment dates, each with the previous and next payment date."""
    return with_adjacent_pay_days(user_day_revenue(spark, data_dir))


def daily_crown_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gift sender's highest crown level per day."""
    return get_daily_crown_levels(read_table(spark, data_dir, GIFTS))


def revenue_base(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return revenue per payer and day with crown level, payment type and language segment."""
    return cast_decimals_to_double(
        build_revenue_detail(
            Tables.from_parquet(spark, data_dir),
            report_window(report_date).holds("day"),
        )
    )


def language_segment_revenue(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return daily revenue and distinct payer counts per language segment."""
    return cast_decimals_to_double(
        aggregate_segment_revenue(
            Tables.from_parquet(spark, data_dir),
            report_window(report_date).holds("day"),
        )
    )
