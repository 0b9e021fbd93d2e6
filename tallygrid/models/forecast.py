"""Daily cash revenue forecasting per store."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    dayofweek,
    greatest,
    lit,
    median,
    size,
    sort_array,
    try_divide,
    when,
)

from tallygrid.functions.periods import DayRange, date_literal
from tallygrid.operators.series import fill_missing_periods
from tallygrid.reports.payments import purchases

DAYS_PER_WEEK = 7
FORECAST_DAYS = 14
PROFILE_WEEKS = 8
LEVEL_WEEKS = 2

# Fraction of the recent deviation from the weekday baseline that carries over into the forecast.
LEVEL_PERSISTENCE = 0.5


def forecast_revenue(checkouts_df: DataFrame, cutoff: date) -> DataFrame:
    """Return actual, seasonal naive and forecast revenue per store and day for the two weeks starting at ``cutoff``.

    The forecast is the store's weekday baseline, partially adjusted by the ratio of actual to baseline revenue over
    the last two weeks. The baseline is a trimmed mean that drops the weekday's highest and lowest value, and the ratio
    is a median, so promotions and outages are not projected forward. Days before a store's first sale are excluded.
    """
    forecast_range = DayRange(cutoff, cutoff + timedelta(days=FORECAST_DAYS))
    model_range = forecast_range.reaching_back(PROFILE_WEEKS * DAYS_PER_WEEK)
    # Earlier sales are bucketed into the day before the model range; they only indicate that the store was open.
    padded_range = model_range.reaching_back(1)
    daily_df = (
        purchases(checkouts_df)
        .filter(col("day") < date_literal(model_range.end))
        .groupBy(
            "storename", greatest("day", date_literal(padded_range.start)).alias("dt")
        )
        .agg(F.sum("amountdollars").cast("double").alias("dollars"))
    )
    store_window = Window.partitionBy("storename")
    weekday_window = Window.partitionBy("storename", dayofweek("dt"))
    dollars = col("dollars")

    def when_in_lookback(weeks: int, value: Column) -> Column:
        return when(
            DayRange(cutoff, cutoff).reaching_back(weeks * DAYS_PER_WEEK).holds("dt"),
            value,
        )

    level_ratio = median(
        when_in_lookback(LEVEL_WEEKS, try_divide(dollars, "usual"))
    ).over(store_window)
    return (
        fill_missing_periods(daily_df, ["storename"], "dt", padded_range.as_array())
        .withColumn("opened", F.min(when(dollars > 0, col("dt"))).over(store_window))
        .filter((col("opened") < date_literal(cutoff)) & (col("dt") >= col("opened")))
        .withColumn(
            "weeks",
            collect_list(when_in_lookback(PROFILE_WEEKS, dollars)).over(weekday_window),
        )
        .withColumn(
            "any_weekday",
            median(when_in_lookback(PROFILE_WEEKS, dollars)).over(store_window),
        )
        .withColumn("usual", coalesce(_trimmed_mean(col("weeks")), "any_weekday"))
        .select(
            "storename",
            "dt",
            dollars.alias("actual_dollars"),
            coalesce(
                F.max(when_in_lookback(1, dollars)).over(weekday_window), lit(0.0)
            ).alias("naive_dollars"),
            (
                col("usual")
                * (1 + LEVEL_PERSISTENCE * (coalesce(level_ratio, lit(1.0)) - 1))
            ).alias("forecast_dollars"),
        )
        .filter(forecast_range.holds("dt"))
    )


def _trimmed_mean(values: Column) -> Column:
    """Return an array's mean, dropping the minimum and maximum if it has more than two values. Null if it is empty."""
    trimmed = when(
        size(values) > 2, F.slice(sort_array(values), 2, size(values) - 2)
    ).otherwise(values)
    return try_divide(
        aggregate(trimmed, lit(0.0), lambda acc, x: acc + x), size(trimmed)
    )
