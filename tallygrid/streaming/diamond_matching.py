"""Match the stream of diamond checkouts to the stream of bookings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tallygrid.functions.labels import has_diamond_receipt, is_paid
from tallygrid.functions.money import diamond_dollars, cast_decimals_to_double
from tallygrid.functions.periods import micros_between, truncate_to_month, time_bucket
from tallygrid.operators.joins import skew_safe_join, union_all
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sources.stored_table import StoredTable
from tallygrid.streaming.job import StreamJob, is_batch_committed

MATCH_TOLERANCE = timedelta(hours=1)

_JOIN_KEY = ["exttransactionid", "slot", "month"]


class DiamondMatching(StreamJob):
    """Maintains a left join of checkouts to bookings with the same receipt and a timestamp within one hour.

    Events are grouped into two-hour buckets (``slot``). ``events`` stores a checkout in its own bucket and a booking
    in both buckets that its tolerance range overlaps. Either side may arrive first: each batch recomputes the join for
    the affected receipts and buckets, which also retracts a checkout's unmatched row once its booking arrives.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.events = StoredTable(spark, f"{output_dir}/events", ["month"])

    def prepare(self, checkouts: DataFrame, bookings: DataFrame) -> DataFrame:
        event_time = col("datecreated")
        bucket_time = col("filed_at")
        is_eligible = is_paid() & has_diamond_receipt() & event_time.isNotNull()
        checkout_events = checkouts.filter(is_eligible).select(
            "exttransactionid", "transactionid", "userid", event_time
        )
        booking_events = bookings.filter(is_eligible).select(
            "exttransactionid",
            col("transactionid").alias("booking_id"),
            "totaldiamonds",
            event_time,
            explode(
                array(event_time - MATCH_TOLERANCE, event_time + MATCH_TOLERANCE)
            ).alias("filed_at"),
        )
        events_df = union_all(
            [checkout_events.withColumn("filed_at", event_time), booking_events]
        )
        bucket_cols = {
            "slot": time_bucket(bucket_time, 2 * MATCH_TOLERANCE),
            "month": truncate_to_month(bucket_time),
        }
        return events_df.withColumns(bucket_cols).drop("filed_at")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.events, batch_id):
            self.events.append(batch_df, batch=batch_id)
        affected_keys = checkpoint_to_parquet(batch_df.select(*_JOIN_KEY).distinct())
        events_df = self.events.read(self.events.partitions_of(affected_keys))
        matches_df = _match_checkouts_to_bookings(
            skew_safe_join(events_df, affected_keys, _JOIN_KEY, "left_semi")
        )
        self.result.upsert(matches_df, _JOIN_KEY, retired=affected_keys, batch=batch_id)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(super().read().drop("slot"))


def _match_checkouts_to_bookings(events_df: DataFrame) -> DataFrame:
    is_booking = col("booking_id").isNotNull()
    checkouts = events_df.filter(~is_booking).alias("checkout")
    bookings = events_df.filter(is_booking).alias("booking")
    checkout_time = col("checkout.datecreated")
    booking_time = col("booking.datecreated")
    key_conditions = [
        col(f"checkout.{name}") == col(f"booking.{name}") for name in _JOIN_KEY
    ]
    within_tolerance = booking_time.between(
        checkout_time - MATCH_TOLERANCE, checkout_time + MATCH_TOLERANCE
    )
    return checkouts.join(bookings, [*key_conditions, within_tolerance], "left").select(
        "checkout.transactionid",
        "checkout.userid",
        *[f"checkout.{name}" for name in _JOIN_KEY],
        "booking.booking_id",
        diamond_dollars(col("booking.totaldiamonds")).alias("diamond_dollars"),
        micros_between(checkout_time, booking_time).alias("lag_micros"),
    )
