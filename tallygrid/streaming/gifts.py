"""Streaming jobs on the gift ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, to_date

from tallygrid.analytics.crowns import filter_gifts_with_level
from tallygrid.functions.labels import gift_crown_level
from tallygrid.functions.periods import interval_since_year_one, time_bucket
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics
from tallygrid.sources.change_log import latest_version_reducer
from tallygrid.streaming.job import ChangeLogJob

SESSION_GAP = timedelta(minutes=30)


class CurrentCrowns(ChangeLogJob):
    """Maintains each sender's current and highest crown level.

    State is only one small row per sender, so this job uses Spark's state store, which in update mode emits
    only the senders affected by a batch.
    """

    order = ("fromuserid",)
    output_mode = "update"

    def prepare(self, gifts: DataFrame) -> DataFrame:
        event_time = col("datecreated")
        level = gift_crown_level()
        return (
            filter_gifts_with_level(gifts)
            .groupBy("fromuserid")
            .agg(
                F.max(event_time).alias("last_gift_at"),
                max_by(level, struct(event_time, level)).alias("current_level"),
                F.max(level).alias("top_level"),
                max_by(
                    event_time, struct(level, -interval_since_year_one(event_time))
                ).alias("top_since"),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.add(batch_df, batch=batch_id)

    def fold(self, logged: DataFrame) -> DataFrame:
        return latest_version_reducer("fromuserid")(logged)


class GiftSessions(ChangeLogJob):
    """Sessionizes each sender's gifts with a 30-minute inactivity gap. A late gift can merge two sessions.

    A batch reads only the sessions that end late enough to merge with its gifts. It logs the resulting sessions, and
    retracts the ones they replace by logging them with negated metrics.
    """

    # Parquet data skipping works for filters on dates, but not for those on timestamp_ntz columns.
    order = ("ended_on",)

    def prepare(self, gifts: DataFrame) -> DataFrame:
        return gifts.dropna(subset=["fromuserid", "datecreated"]).select(
            "fromuserid",
            col("datecreated").alias("started_at"),
            col("datecreated").alias("ended_at"),
            lit(1).alias("gifts"),
            coalesce("amountbars", lit(0)).alias("bars"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Gifts in the same gap-sized time bucket share a session, so pre-aggregate to one span per sender and bucket.
        spans_df, min_date = checkpoint_with_metrics(
            _aggregate_spans(
                batch_df.withColumn("run", time_bucket(col("started_at"), SESSION_GAP))
            ),
            to_date(F.min("started_at") - SESSION_GAP).cast("string"),
        )
        reopened_df = spans_df.limit(0)
        if self.result.exists():
            recent_df = self.result.read().filter(
                col("ended_on") >= lit(min_date).cast("date")
            )
            bounds_df = spans_df.groupBy("fromuserid").agg(
                (F.min("started_at") - SESSION_GAP).alias("earliest"),
                (F.max("ended_at") + SESSION_GAP).alias("latest"),
            )
            overlap_df = recent_df.join(bounds_df, "fromuserid").filter(
                "ended_at >= earliest AND started_at <= latest"
            )
            reopened_df = checkpoint_to_parquet(
                self.fold(overlap_df).select(*spans_df.columns)
            )
        retractions_df = reopened_df.withColumns(
            {name: -col(name) for name in ("gifts", "bars")}
        )
        self.result.add(
            self.fold(
                _merge_overlapping_spans(spans_df.unionByName(reopened_df)).unionByName(
                    retractions_df
                )
            ),
            batch=batch_id,
        )

    def fold(self, logged: DataFrame) -> DataFrame:
        aggs = F.sum("gifts").alias("gifts"), F.sum("bars").alias("bars")
        sessions_df = (
            logged.groupBy("fromuserid", "started_at", "ended_at")
            .agg(*aggs)
            .filter("gifts != 0")
        )
        return sessions_df.withColumn("ended_on", to_date("ended_at"))

    def read(self) -> DataFrame:
        return super().read().drop("ended_on")


def _aggregate_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate to one span per sender and ``run``."""
    aggregated_df = spans_df.groupBy("fromuserid", "run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("gifts").alias("gifts"),
        F.sum("bars").alias("bars"),
    )
    return aggregated_df.drop("run")


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each sender's spans that overlap or are within ``SESSION_GAP`` of each other."""
    sender_window = Window.partitionBy("fromuserid").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "after_pause", col("started_at") > prev_max_end + SESSION_GAP
    )
    return _aggregate_spans(
        flagged_df.withColumn("run", count_if("after_pause").over(sender_window))
    )
