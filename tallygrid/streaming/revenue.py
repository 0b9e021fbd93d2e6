"""Streaming revenue report, updated incrementally from checkouts and gift subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tallygrid.functions.labels import GIFT_SUBSCRIPTION, has_value, is_paid
from tallygrid.functions.money import cast_decimals_to_double
from tallygrid.functions.periods import (
    DayRange,
    date_literal,
    is_in_dates,
    truncate_to_month,
)
from tallygrid.operators.joins import union_all
from tallygrid.plans.incremental import (
    read_ledger_increment,
    get_pending_changes,
    restate_report,
    compute_revenue_for_days,
    get_affected_days,
)
from tallygrid.reports.revenue import get_account_profiles
from tallygrid.sources.schemas import (
    ACCOUNTS,
    BOOKINGS,
    CHECKOUTS,
    TABLE_SCHEMAS,
    GIFTS,
    MOVEMENTS,
)
from tallygrid.sources.stored_table import StoredTable
from tallygrid.sources.tables import Tables
from tallygrid.streaming.job import StreamJob, is_batch_committed


class LiveRevenueReport(StreamJob):
    """Appends each micro-batch to ``payments``, sorted by day, and restates the affected days.

    Bookings, gifts and accounts are reloaded for every batch and on every start, and the days affected by their changes
    are restated too. A payment is therefore counted once its account exists, and is valued using the bookings loaded so
    far. Days after ``window`` are also stored, so that they are complete when a later window includes them.
    """

    partition_by = ()

    def __init__(
        self, spark: SparkSession, folder: str, tables: Tables, window: DayRange
    ):
        super().__init__(spark, folder)
        self.payments = StoredTable(
            spark, f"{folder}/payments", ["month"], order=["day"]
        )
        self._tables, self._window = tables, window

    def prepare(self, checkouts: DataFrame, movements: DataFrame) -> DataFrame:
        subscriptions = movements.filter(col("type") == GIFT_SUBSCRIPTION)
        ledgers = {CHECKOUTS: checkouts.filter(has_value()), MOVEMENTS: subscriptions}
        payments = union_all(
            df.withColumn("ledger", lit(name)) for name, df in ledgers.items()
        )
        is_recent = col("datecreated") >= date_literal(self._window.start)
        period_columns = {
            "day": to_date("datecreated"),
            "month": truncate_to_month("datecreated"),
        }
        return payments.filter(is_paid() & is_recent).withColumns(period_columns)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.result.exists():
            self._restate(self.result.progress["batch"])
        return super().start(*streams, every=every)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.payments, batch_id):
            self.payments.append(
                batch.withColumn("batch", lit(batch_id).cast("long")), batch=batch_id
            )
        self._restate(batch_id)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(super().read().filter(self._window.holds("dt")))

    def _restate(self, batch_id: int) -> None:
        lookups = self._tables.reopened()
        payments = self.payments.read()
        pending_tables = _with_streamed_payments(
            lookups,
            payments.filter(col("batch") > self.result.progress.get("batch", -1)),
        )
        increment = read_ledger_increment(
            [self.result], pending_tables, (BOOKINGS, GIFTS), cutoff=None
        )
        changes = get_pending_changes(
            self.result, increment, get_account_profiles(lookups[ACCOUNTS])
        )
        progress = {"batch": batch_id, **changes.progress}
        if progress == self.result.progress:
            return
        days = get_affected_days(
            _with_streamed_payments(lookups, payments),
            changes,
            col("day") >= date_literal(self._window.start),
        )
        affected_tables = _with_streamed_payments(
            lookups, payments.filter(is_in_dates("day", days))
        )
        restate_report(
            self.result,
            compute_revenue_for_days(affected_tables, days),
            is_in_dates("dt", days),
            **progress,
        )


def _with_streamed_payments(lookups: Tables, payments: DataFrame) -> Tables:
    streamed = {
        name: payments.filter(col("ledger") == name).select(*TABLE_SCHEMAS[name])
        for name in (CHECKOUTS, MOVEMENTS)
    }
    return Tables(lambda name: streamed[name] if name in streamed else lookups[name])
