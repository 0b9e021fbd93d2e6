"""Streaming jobs on the checkout ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    window,
)

from tallygrid.functions.labels import payer_class
from tallygrid.functions.money import total, cast_decimals_to_double
from tallygrid.functions.periods import truncate_to_month
from tallygrid.operators.joins import skew_safe_join, union_all
from tallygrid.operators.partitioning import repartition_by_row_count
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics
from tallygrid.reports.payments import purchases
from tallygrid.sources.stored_table import StoredTable
from tallygrid.streaming.job import ChangeLogJob, StreamJob, is_batch_committed

ALERT_FAILURE_THRESHOLD = 3
ALERT_WINDOW_DURATION = "10 minutes"
ALERT_SLIDE_DURATION = "5 minutes"


class CheckoutDedup(StreamJob):
    """Deduplicates checkout messages, however late the duplicates arrive. A status change counts as a new message."""

    def prepare(self, checkouts: DataFrame) -> DataFrame:
        return checkouts.drop("dateloaded").withColumn(
            "month", truncate_to_month("datecreated")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.result.read(self.result.partitions_of(batch_df), like=batch_df)
        # Semi-join on the batch's IDs first so that a small batch does not shuffle the stored history.
        seen_df = skew_safe_join(
            stored_df,
            batch_df.select("transactionid").distinct(),
            ["transactionid"],
            "left_semi",
        )
        grouped = union_all(
            [batch_df, seen_df.withColumn("landed", lit(True))]
        ).groupBy(*batch_df.columns)
        new_df = (
            grouped.agg(count("landed").alias("landed"))
            .filter(col("landed") == 0)
            .drop("landed")
        )
        self.result.append(new_df, batch=batch_id)


class PayerLifecycle(ChangeLogJob):
    """Classifies each buyer's purchase days as new, continuing or reactivated, revising labels when late data arrives.

    Spark's state store holds each buyer's purchase days, so state is bounded by the number of calendar days. A batch
    logs its dollar amounts, and ``previous_day`` for each of its days and for the purchase day following each. It does
    not read the result table.
    """

    order = ("day",)
    output_mode = "update"

    def prepare(self, checkouts: DataFrame) -> DataFrame:
        paid_df = purchases(checkouts).select("userid", "day", "amountdollars")
        return union_all(
            [
                paid_df,
                paid_df.groupBy("userid").agg(
                    sort_array(collect_set("day")).alias("days")
                ),
            ]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, num_rows = checkpoint_with_metrics(batch_df, count("*"))
        paid_df = repartition_by_row_count(
            batch_df.filter("days IS NULL"), num_rows, "userid", "day"
        )
        daily_totals_df = paid_df.groupBy("userid", "day").agg(
            total("amountdollars").alias("dollars")
        )
        buyer_days_df = repartition_by_row_count(
            batch_df.filter("days IS NOT NULL").select("userid", "days"),
            num_rows,
            "userid",
        )
        current_day_expr = "struct(day, dollars, get(days, place - 2) AS previous_day)"
        next_day_expr = (
            "struct(get(days, place) AS day, NULL AS dollars, day AS previous_day)"
        )
        changes_df = (
            repartition_by_row_count(daily_totals_df, num_rows, "userid")
            .join(buyer_days_df.hint("merge"), "userid")
            .withColumn("place", array_position("days", col("day")).cast("int"))
            .selectExpr("userid", f"inline(array({current_day_expr}, {next_day_expr}))")
        )
        self.result.add(changes_df.filter("day IS NOT NULL"), batch=batch_id)

    def fold(self, logged: DataFrame) -> DataFrame:
        """Sum dollars per buyer and day, and take the latest ``previous_day``, since it can only move forward."""
        aggs = total("dollars").alias("dollars"), F.max("previous_day").alias(
            "previous_day"
        )
        return (
            repartition_by_row_count(logged, logged.count(), "userid", "day")
            .groupBy("userid", "day")
            .agg(*aggs)
        )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(super().read()).withColumn(
            "payer_class", payer_class(col("day"), col("previous_day"))
        )


class FailedPaymentAlerts(StreamJob):
    """Maintains one alert per buyer and ten-minute sliding window with three or more failed checkouts.

    ``failures`` stores each failure under both windows that contain it, so that redelivered ones can be deduplicated.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.failures = StoredTable(spark, f"{output_dir}/failures", ["month"])

    def prepare(self, checkouts: DataFrame) -> DataFrame:
        failed_df = (
            checkouts.filter(col("status") == "FAILED")
            .select("transactionid", "userid", "datecreated")
            .dropna()
        )
        windowed_df = failed_df.withColumn(
            "period_start",
            window("datecreated", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION)["start"],
        )
        return windowed_df.withColumn("month", truncate_to_month("period_start"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_key = ["userid", "period_start", "month"]
        incoming_df = checkpoint_to_parquet(batch_df.distinct())
        affected_partitions = self.failures.partitions_of(incoming_df)
        if not is_batch_committed(self.failures, batch_id):
            self.failures.append(incoming_df, batch=batch_id)
        alerts_df = (
            self.failures.read(affected_partitions)
            .join(incoming_df.select(*alert_key).distinct(), alert_key, "left_semi")
            .distinct()
            .groupBy(*alert_key)
            .agg(
                count("*").alias("failures"),
                F.min("datecreated").alias("first_failed"),
                F.max("datecreated").alias("last_failed"),
            )
            .filter(col("failures") >= ALERT_FAILURE_THRESHOLD)
        )
        self.result.upsert(alerts_df, alert_key, batch=batch_id)
