"""Identify payments and compute their dollar amounts.

A payment is a checkout paid with cash or diamonds, or a gift subscription bought with diamonds. The warehouse
enforces no unique keys, and the reports match the fan-out of a plain join: a checkout counts once per paid booking
of its receipt, and again for each duplicate row of its account. Only ``build_payment_ledger`` materializes those
duplicates. Everywhere else, bookings and accounts are counted first and the amounts are multiplied by the counts.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date, zeroifnull

from tallygrid.functions.labels import (
    GIFT_SUBSCRIPTION,
    PAID_STATUSES,
    has_value,
    is_paid,
    payment_type,
)
from tallygrid.functions.money import DOLLARS_TYPE, diamond_dollars, multiply_dollars
from tallygrid.functions.periods import truncate_to_month
from tallygrid.operators.joins import bloom_prefilter, skew_safe_join
from tallygrid.operators.reuse import checkpoint_to_parquet, run_concurrently
from tallygrid.sources.schemas import BOOKINGS, CHECKOUTS, MOVEMENTS
from tallygrid.sources.tables import Tables

# Default values for gift subscriptions in the checkout-only columns.
SUBSCRIPTION_DEFAULTS = {
    "touserid": 0,
    "storename": "WEB",
    "amountdollars": 0,
    "productid": -1,
    "amountbars": 0,
}

# Columns required from each ledger to compute payments.
PAYMENT_COLUMNS = {
    CHECKOUTS: (
        "userid",
        "datecreated",
        "storename",
        "status",
        "amountdollars",
        "exttransactionid",
    ),
    BOOKINGS: ("exttransactionid", "status", "totaldiamonds"),
    MOVEMENTS: ("userid", "datecreated", "status", "type", "totaldiamonds"),
}

_PAYMENT_LEDGER_COLUMNS = (
    "userid",
    "touserid",
    "storename",
    "amountdollars",
    "datecreated",
    "status",
    "productid",
    "amountbars",
)


def get_gift_subscriptions(movements: DataFrame) -> DataFrame:
    """Return gift subscriptions of any status, with defaults for the checkout-only columns."""
    default_columns = {
        name: lit(value) for name, value in SUBSCRIPTION_DEFAULTS.items()
    }
    return movements.filter(col("type") == GIFT_SUBSCRIPTION).withColumns(
        default_columns
    )


def filter_paid_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.filter(is_paid() & col("exttransactionid").isNotNull())


def aggregate_booking_totals(bookings: DataFrame) -> DataFrame:
    """Count paid ``bookings`` and sum their ``diamond_dollars`` per receipt. The sum is null if all amounts are null."""
    return (
        filter_paid_bookings(bookings)
        .groupBy("exttransactionid")
        .agg(
            count("*").alias("bookings"),
            diamond_dollars(F.sum("totaldiamonds")).alias("diamond_dollars"),
        )
    )


def with_checkpoints(tables: Tables, overrides: Mapping[str, DataFrame]) -> Tables:
    """Checkpoint ``overrides`` and substitute them for the tables of the same name."""
    write_tasks = [partial(checkpoint_to_parquet, df) for df in overrides.values()]
    checkpoints = dict(
        zip(overrides, run_concurrently(tables[CHECKOUTS].sparkSession, write_tasks))
    )
    return Tables(
        lambda name: checkpoints[name] if name in checkpoints else tables[name]
    )


def filter_payments_to_days(tables: Tables, day_filter: Column) -> Tables:
    """Restrict checkouts and movements to the paid checkouts and gift subscriptions on days matching ``day_filter``.

    This scans the full history, so the results are checkpointed for reuse by downstream steps.
    """
    payment_filters = {
        CHECKOUTS: has_value(),
        MOVEMENTS: col("type") == GIFT_SUBSCRIPTION,
    }

    def filter_ledger(name: str) -> DataFrame:
        paid_rows = (
            tables[name]
            .filter(is_paid() & payment_filters[name])
            .withColumn("day", to_date("datecreated"))
        )
        return paid_rows.filter(day_filter).select(*PAYMENT_COLUMNS[name])

    return with_checkpoints(
        tables, {name: filter_ledger(name) for name in payment_filters}
    )


def prefilter_bookings_for_days(tables: Tables, day_filter: Column) -> Tables:
    """Use a Bloom filter to drop most bookings that have no paid checkout on the days matching ``day_filter``.

    A booking can have any date, so all are scanned, but the filter runs before the aggregation and shuffle.
    """
    paid_checkouts = (
        tables[CHECKOUTS]
        .filter(is_paid() & has_value())
        .withColumn("day", to_date("datecreated"))
    )
    return tables.changed(
        {
            BOOKINGS: lambda bookings: bloom_prefilter(
                bookings, paid_checkouts.filter(day_filter), "exttransactionid"
            )
        }
    )


def with_booking_totals(checkouts: DataFrame, booking_totals: DataFrame) -> DataFrame:
    """Left join checkouts to the output of ``aggregate_booking_totals`` by receipt, keeping one row per checkout."""
    return skew_safe_join(
        checkouts,
        booking_totals,
        ["exttransactionid"],
        "left",
        spread_nulls_by="datecreated",
    )


def build_payment_ledger(tables: Tables) -> DataFrame:
    """List payments of any status with their dollar amounts. A checkout appears once per paid booking of its receipt."""
    diamond_amount = diamond_dollars(col("totaldiamonds"))

    def to_ledger_entries(df: DataFrame, dollars: Column, flag: str) -> DataFrame:
        return df.select(
            dollars.alias("total_amountdollars"),
            *_PAYMENT_LEDGER_COLUMNS,
            lit(flag).alias("diamond_sub_flag"),
        )

    bookings = filter_paid_bookings(tables[BOOKINGS]).select(
        "exttransactionid", "totaldiamonds"
    )
    checkouts = (
        tables[CHECKOUTS].filter(has_value()).join(bookings, "exttransactionid", "left")
    )
    return to_ledger_entries(
        checkouts,
        col("amountdollars") + coalesce(diamond_amount, lit(0)),
        "non_diamond_sub",
    ).unionByName(
        to_ledger_entries(
            get_gift_subscriptions(tables[MOVEMENTS]), diamond_amount, "diamond_sub"
        )
    )


def get_paid_payments(
    tables: Tables,
    subscription_statuses: Sequence[str] = PAID_STATUSES,
    booking_totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per paid checkout or gift subscription, reusing precomputed ``booking_totals`` if given.

    ``payments`` is the number of ``build_payment_ledger`` rows each row represents; ``gross`` and ``cash`` are their sums.
    The bookings side is unique per receipt, so Spark eliminates the join when none of these three columns is used.
    """
    txn_type = payment_type(col("amountdollars")).alias("txn_type")
    common_columns = (
        "userid",
        to_date("datecreated").alias("day"),
        "storename",
        "status",
        txn_type,
    )

    checkouts = tables[CHECKOUTS].filter(is_paid() & has_value())
    booking_totals = (
        aggregate_booking_totals(tables[BOOKINGS])
        if booking_totals is None
        else booking_totals
    )
    payment_count_sql = "coalesce(bookings, 1)"
    cash = multiply_dollars("amountdollars", payment_count_sql)
    checkout_payments = with_booking_totals(checkouts, booking_totals).select(
        *common_columns,
        lit(False).alias("is_subscription"),
        expr(payment_count_sql).alias("payments"),
        (cash + zeroifnull("diamond_dollars")).cast(DOLLARS_TYPE).alias("gross"),
        cash.alias("cash"),
    )
    subscriptions = get_gift_subscriptions(tables[MOVEMENTS]).filter(
        col("status").isin(*subscription_statuses)
    )
    subscription_payments = subscriptions.select(
        *common_columns,
        lit(True).alias("is_subscription"),
        lit(1).alias("payments"),
        diamond_dollars(col("totaldiamonds")).alias("gross"),
        col("amountdollars").cast(DOLLARS_TYPE).alias("cash"),
    )
    return checkout_payments.unionByName(subscription_payments)


def get_active_accounts(accounts: DataFrame, *attributes: Column | str) -> DataFrame:
    """Return one row per active account and combination of ``attributes``, counting source rows in ``account_rows``."""
    return (
        accounts.filter("terminated = 0")
        .groupBy("userid", *attributes)
        .agg(count("*").alias("account_rows"))
    )


def purchases(checkouts: DataFrame) -> DataFrame:
    """Return paid checkouts with a positive cash amount and a non-null buyer and timestamp, adding a ``day`` column."""
    has_required_fields = col("userid").isNotNull() & col("datecreated").isNotNull()
    return checkouts.filter(
        is_paid() & (col("amountdollars") > 0) & has_required_fields
    ).withColumn("day", to_date("datecreated"))


def aggregate_daily_purchases(checkouts: DataFrame) -> DataFrame:
    """Sum ``dollars`` per buyer and day. This limits skew, as even a high-volume account has at most one row per day."""
    return (
        purchases(checkouts)
        .groupBy("userid", "day")
        .agg(F.sum("amountdollars").alias("dollars"))
    )


def aggregate_monthly_purchases(checkouts: DataFrame) -> DataFrame:
    """Sum ``dollars`` per buyer and month."""
    month = truncate_to_month("day").alias("month")
    return (
        purchases(checkouts)
        .groupBy("userid", month)
        .agg(F.sum("amountdollars").alias("dollars"))
    )
