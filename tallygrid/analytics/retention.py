"""Payer retention metrics: lapses, purchase spells, rolling counts, cohorts and conversion."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    percentile,
    sequence,
    to_date,
    when,
)

from tallygrid.functions.labels import CONTINUING_GAP_DAYS, PAYER_CLASSES, payer_class
from tallygrid.functions.money import safe_divide, total
from tallygrid.functions.periods import (
    DayRange,
    date_literal,
    truncate_to_month,
    month_start,
    calendar_months_between,
)
from tallygrid.operators.series import fill_missing_periods
from tallygrid.reports.payers import with_adjacent_pay_days
from tallygrid.reports.payments import aggregate_monthly_purchases, purchases

ROLLING_WINDOW_DAYS = (1, 7, 30)
CONVERSION_WINDOW_DAYS = (1, 7, 30)


def compute_daily_lapses(payer_days: DataFrame, window: DayRange) -> DataFrame:
    """Count each day's payers who pay again within a week, return later, or do not return before the window ends.

    The last week of the window is excluded because its payers have not been observed for a full week.
    """
    days_to_next_payment = datediff("next_gross_pay_day", "day")
    is_retained = days_to_next_payment <= CONTINUING_GAP_DAYS
    mature_range = DayRange(
        window.start, window.end - timedelta(days=CONTINUING_GAP_DAYS)
    )
    return (
        with_adjacent_pay_days(payer_days.filter(window.holds("day")))
        .filter(mature_range.holds("day"))
        .groupBy(col("day").alias("dt"), col("locale").alias("region"))
        .agg(
            count("*").alias("payers"),
            count_if(is_retained).alias("retained"),
            count_if(~is_retained).alias("returned_later"),
            count_if(days_to_next_payment.isNull()).alias("not_returned"),
            coalesce(
                total(when(is_retained, 0).otherwise(col("gross_rev"))), lit(0)
            ).alias("lapsed_gross"),
        )
    )


def compute_cash_lifecycle(payer_days: DataFrame, window: DayRange) -> DataFrame:
    """Count new, continuing and reactivated cash payers per day, and new ones who previously paid in diamonds."""
    day, paid_cash = col("day"), col("paid_cash")
    prior_days_window = (
        Window.partitionBy("userid")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cash_days = (
        payer_days.filter(day < date_literal(window.end))
        .groupBy("userid", day)
        .agg(bool_or(col("external_rev") > 0).alias("paid_cash"))
        .withColumn("previous_day", F.max(when(paid_cash, day)).over(prior_days_window))
        .withColumn("earlier_days", count("*").over(prior_days_window))
        .filter(paid_cash & window.holds("day"))
        .withColumn("payer_class", payer_class(day, col("previous_day")))
    )
    return cash_days.groupBy(day.alias("dt")).agg(
        *[
            count_if(col("payer_class") == name).alias(f"{name}_payers")
            for name in reversed(PAYER_CLASSES)
        ],
        count("*").alias("cash_payers"),
        count_if((col("payer_class") == "new") & (col("earlier_days") > 0)).alias(
            "converted_payers"
        ),
    )


def count_rolling_payers(payer_days: DataFrame, window: DayRange) -> DataFrame:
    """Count exact distinct payers per region over trailing 1, 7 and 30-day windows.

    Each payment day counts only until the payer's next one, so a payer is counted at most once per date.
    Rows are pre-aggregated by the number of days they cover (``reach``) before being exploded to one row per day.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    days_to_next_payment = datediff(
        lead("day").over(Window.partitionBy("userid", "locale").orderBy("day")), "day"
    )
    interval_counts = (
        payer_days.filter(window.reaching_back(max_window_days - 1).holds("day"))
        .withColumn("reach", least(days_to_next_payment, lit(max_window_days)))
        .groupBy("locale", "day", "reach")
        .agg(count("*").alias("payers"))
    )
    age, payers = col("age"), col("payers")
    rolling_counts = [
        F.sum(when(age < num_days, payers).otherwise(0)).alias(f"payers_{num_days}d")
        for num_days in ROLLING_WINDOW_DAYS
    ]
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", age).alias("dt"), col("locale").alias("region"))
        .agg(*rolling_counts)
        .filter(window.holds("dt"))
        .withColumn("stickiness", col("payers_1d") / col(f"payers_{max_window_days}d"))
    )


def sessionize_purchase_days(daily_purchases: DataFrame) -> DataFrame:
    """Sessionize each buyer's purchase days into spells, using the payers report's reactivation gap."""
    buyer_window = Window.partitionBy("userid").orderBy("day")
    gap_days = datediff("day", lag("day").over(buyer_window))
    return (
        daily_purchases.withColumn(
            "days_away", when(gap_days > CONTINUING_GAP_DAYS, gap_days)
        )
        .withColumn("spell_no", (count("days_away").over(buyer_window) + 1).cast("int"))
        .groupBy("userid", "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("pay_days"),
            F.sum("dollars").alias("dollars"),
            F.max("days_away").alias("days_away"),
        )
    )


def compute_cohort_metrics(checkouts: DataFrame, report_date: date) -> DataFrame:
    """Compute retention and cumulative value by first-purchase month and cohort age, up to the report date."""
    cohort = col("cohort")
    cohort_activity = (
        aggregate_monthly_purchases(
            checkouts.filter(col("datecreated") < date_literal(report_date))
        )
        .withColumn("cohort", F.min("month").over(Window.partitionBy("userid")))
        .groupBy(
            cohort, calendar_months_between(cohort, col("month")).alias("months_since")
        )
        .agg(count("*").alias("active_payers"), F.sum("dollars").alias("dollars"))
    )
    last_month = date_literal(month_start(report_date - timedelta(days=1)))
    cumulative_window = Window.partitionBy(cohort).orderBy("months_since")
    cohort_size = first("active_payers").over(cumulative_window)
    month_offsets = sequence(lit(0), calendar_months_between(cohort, last_month))
    return fill_missing_periods(
        cohort_activity, ["cohort"], "months_since", month_offsets
    ).select(
        cohort,
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_payers",
        "dollars",
        safe_divide(col("active_payers"), cohort_size).alias("retention"),
        safe_divide(F.sum("dollars").over(cumulative_window), cohort_size).alias(
            "value_per_payer"
        ),
    )


def compute_signup_conversion(accounts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Compute conversion counts and median days to first purchase per sign-up month."""
    signups = (
        accounts.filter("datecreated IS NOT NULL")
        .groupBy("userid")
        .agg(F.min("datecreated").alias("signed_up"))
    )
    # A day counts as a conversion if its last purchase is at or after sign-up, so one row per buyer and day is enough.
    purchase_days = (
        purchases(checkouts)
        .groupBy("userid", "day")
        .agg(F.max("datecreated").alias("last_purchase"))
    )
    days_since_signup = when(
        col("last_purchase") >= col("signed_up"), datediff("day", to_date("signed_up"))
    )
    conversion_histogram = (
        signups.join(purchase_days, "userid", "left")
        .groupBy("userid", truncate_to_month("signed_up").alias("signup_month"))
        .agg(F.min(days_since_signup).alias("wait"))
        .groupBy("signup_month", "wait")
        .agg(count("*").alias("accounts"))
    )
    days_to_convert = col("wait")
    conditions = {
        "converted": days_to_convert.isNotNull(),
        **{
            f"within_{num_days}d": days_to_convert <= num_days
            for num_days in CONVERSION_WINDOW_DAYS
        },
    }
    return conversion_histogram.groupBy("signup_month").agg(
        F.sum("accounts").alias("signups"),
        *[
            F.sum(when(condition, col("accounts")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
        percentile(days_to_convert, 0.5, col("accounts")).alias("median_wait"),
    )
