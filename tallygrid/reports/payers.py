"""The payers report: new, continuing and reactivated payers per day and region."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    when,
)

from tallygrid.functions.labels import PAYER_CLASSES, payer_class
from tallygrid.functions.money import multiply_dollars, total
from tallygrid.functions.periods import DayRange, date_literal
from tallygrid.reports.payments import get_active_accounts, get_paid_payments
from tallygrid.sources.schemas import ACCOUNTS
from tallygrid.sources.tables import Tables

# Unlike the revenue report, this report excludes gift subscriptions that are only authorized.
SUBSCRIPTION_STATUSES = ("COMPLETED",)


def get_payer_payments(tables: Tables) -> DataFrame:
    return get_paid_payments(tables, SUBSCRIPTION_STATUSES)


def aggregate_payer_days(tables: Tables) -> DataFrame:
    """Aggregate gross, cash and diamond revenue per active account, day and locale."""
    revenue_aggs = total("gross").alias("gross"), total("cash").alias("cash")
    daily_totals = (
        get_payer_payments(tables).groupBy("userid", "day").agg(*revenue_aggs)
    )
    return (
        daily_totals.join(get_active_accounts(tables[ACCOUNTS], "locale"), "userid")
        .select(
            "userid",
            "day",
            "locale",
            multiply_dollars("gross", "account_rows").alias("gross_rev"),
            multiply_dollars("cash", "account_rows").alias("external_rev"),
        )
        .withColumn("internal_rev", col("gross_rev") - col("external_rev"))
    )


def _pay_day_window() -> WindowSpec:
    return Window.partitionBy("userid").orderBy(
        asc_nulls_last("day"), asc_nulls_first("locale")
    )


def with_adjacent_pay_days(payer_days: DataFrame) -> DataFrame:
    """Add the day of each payer's previous and next row. The external columns are null unless that row has cash revenue."""
    window_spec = _pay_day_window()
    cash_day = when(col("external_rev") > 0, col("day"))
    return payer_days.drop("internal_rev").withColumns(
        {
            "previous_gross_pay_day": lag("day").over(window_spec),
            "next_gross_pay_day": lead("day").over(window_spec),
            "previous_external_pay_day": lag(cash_day).over(window_spec),
            "next_external_pay_day": lead(cash_day).over(window_spec),
        }
    )


def summarize_payers(
    payer_days: DataFrame, history: DataFrame, window: DayRange
) -> DataFrame:
    """Compute the eight payer metrics per region and day in ``window`` from ``aggregate_payer_days`` rows.

    ``history`` is any table with a ``(userid, day)`` row for every earlier pay day. Only each payer's latest such
    day matters, so years of history are pre-aggregated to one row per payer before the shuffle.
    """
    prior_history = history.filter(col("day") < date_literal(window.start))
    classified_days = (
        payer_days.filter(window.holds("day"))
        .join(
            prior_history.groupBy("userid").agg(F.max("day").alias("last_before")),
            "userid",
            "left",
        )
        .withColumn(
            "previous_day", coalesce(lag("day").over(_pay_day_window()), "last_before")
        )
        .withColumn("payer_class", payer_class(col("day"), col("previous_day")))
    )
    class_totals = classified_days.groupBy(
        col("day").alias("dt"), col("locale").alias("region"), "payer_class"
    ).agg(count("*").alias("payers"), total("gross_rev").alias("gross"))
    count_aggs, gross_aggs = [], []
    for name in PAYER_CLASSES:
        count_aggs.append(
            F.sum(expr(f"if(payer_class = '{name}', payers, 0)")).alias(
                f"{name}_payers"
            )
        )
        gross_aggs.append(
            total(expr(f"if(payer_class = '{name}', gross, NULL)")).alias(
                f"{name}_payers_gross"
            )
        )
    return class_totals.groupBy("dt", "region").agg(
        *count_aggs,
        F.sum("payers").alias("payers"),
        *gross_aggs,
        total("gross").alias("payers_gross"),
    )


def compute_payer_kpis(
    tables: Tables, window: DayRange, history: Tables | None = None
) -> DataFrame:
    """Compute the payers report. ``history`` must contain the payments before ``window`` if ``tables`` does not."""
    return summarize_payers(
        aggregate_payer_days(tables), get_payer_payments(history or tables), window
    )
