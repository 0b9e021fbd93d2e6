"""Crown level and tier history, derived from the gift ledger."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lag, lead, max_by, when

from tallygrid.functions.labels import crown_tier, gift_crown_level
from tallygrid.functions.periods import date_literal, truncate_to_month, month_start
from tallygrid.operators.as_of import as_of_join
from tallygrid.reports.payments import purchases
from tallygrid.reports.revenue import get_daily_crown_levels


def filter_gifts_with_level(gifts: DataFrame) -> DataFrame:
    """Return gifts with a non-null sender, timestamp and crown level."""
    return gifts.filter(
        "fromuserid IS NOT NULL AND datecreated IS NOT NULL AND reserved_int_5 IS NOT NULL"
    )


def get_known_daily_levels(gifts: DataFrame) -> DataFrame:
    return get_daily_crown_levels(filter_gifts_with_level(gifts))


def build_tier_history(daily_levels: DataFrame) -> DataFrame:
    """Build each sender's tier history (SCD Type 2). A row is valid until the next starts; the last is open-ended."""
    sender_window = Window.partitionBy("fromuserid").orderBy("day")
    change_date = when(
        ~lag("tier").over(sender_window).eqNullSafe(col("tier")), col("day")
    )
    return (
        daily_levels.withColumn("tier", crown_tier(col("crown_levels")))
        .withColumns(
            {"changed_on": change_date, "next_day": lead("day").over(sender_window)}
        )
        .withColumn("valid_from", F.max("changed_on").over(sender_window))
        .groupBy("fromuserid", "valid_from", "tier")
        .agg(
            max_by("next_day", "day").alias("valid_to"),
            count("*").alias("gift_days"),
            F.max("crown_levels").alias("top_level"),
        )
        .select(
            "fromuserid", "valid_from", "valid_to", "tier", "gift_days", "top_level"
        )
    )


def compute_tier_transitions(daily_levels: DataFrame, report_date: date) -> DataFrame:
    """Count month-over-month transitions in senders' month-end tiers, where the following month is complete."""
    sender_window = Window.partitionBy("fromuserid").orderBy("day")
    month = col("month")
    month_end_tiers = (
        daily_levels.filter(col("day") < date_literal(month_start(report_date)))
        .withColumn("month", truncate_to_month("day"))
        .withColumn("is_last", ~lead(month).over(sender_window).eqNullSafe(month))
        .filter("is_last")
        .withColumn("from_tier", crown_tier(col("crown_levels")))
    )
    is_active_next_month = lead(month).over(sender_window) == add_months(month, 1)
    return (
        month_end_tiers.withColumn(
            "to_tier",
            when(is_active_next_month, lead("from_tier").over(sender_window)).otherwise(
                "inactive"
            ),
        )
        .filter(month < date_literal(month_start(report_date, -1)))
        .groupBy(month, "from_tier", "to_tier")
        .agg(count("*").alias("senders"))
        .withColumn(
            "share",
            col("senders")
            / F.sum("senders").over(Window.partitionBy(month, "from_tier")),
        )
    )


def join_crown_level_asof(checkouts: DataFrame, gifts: DataFrame) -> DataFrame:
    """Join each purchase to the crown level on the buyer's latest gift as of the purchase time."""
    purchase_rows = purchases(checkouts).select(
        "transactionid", "userid", "datecreated", "amountdollars"
    )
    levels = filter_gifts_with_level(gifts).select(
        col("fromuserid").alias("userid"),
        "datecreated",
        gift_crown_level().alias("level"),
    )
    return as_of_join(purchase_rows, levels, "userid", "datecreated").select(
        *purchase_rows.columns,
        col("state.datecreated").alias("level_time"),
        col("state.level").alias("crown_level")
    )
