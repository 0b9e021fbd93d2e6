"""Ingest CSV exports of the checkout ledger into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
)

from tallygrid.functions.labels import first_matching_label
from tallygrid.functions.periods import truncate_to_month
from tallygrid.operators.joins import union_all
from tallygrid.operators.reuse import cached
from tallygrid.sources.csv_exports import RAW_LINE
from tallygrid.sources.stored_table import StoredTable
from tallygrid.streaming.job import StreamJob, is_batch_committed


class ExportIngest(StreamJob):
    """Writes valid checkouts to a table partitioned by month, and invalid ones to ``quarantine`` with a ``reason``.

    The stream checkpoint tracks which files were loaded, so rerunning on the same directory is idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.quarantine = StoredTable(spark, f"{output_dir}/quarantine")

    def prepare(self, exports: DataFrame) -> DataFrame:
        rejection_reason = first_matching_label(
            {
                "unparsable": isnotnull(RAW_LINE),
                "no_user": isnull("userid"),
                "no_time": isnull("datecreated"),
            }
        )
        return exports.withColumns(
            {"reason": rejection_reason, "month": truncate_to_month("datecreated")}
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not is_batch_committed(self.quarantine, batch_id):
                self.quarantine.append(
                    batch_df.filter(col("reason").isNotNull()).hint("rebalance"),
                    batch=batch_id,
                )
            self.result.append(
                batch_df.filter(col("reason").isNull()).drop("reason", RAW_LINE),
                batch=batch_id,
            )

    def control_totals(self) -> DataFrame:
        """Return totals of all stored rows by outcome and month, for reconciliation with the source system."""
        receipt = col("exttransactionid")
        return (
            union_all([self.result.read(), self.quarantine.read()])
            .groupBy(coalesce("reason", lit("accepted")).alias("outcome"), "month")
            .agg(
                count("*").alias("row_count"),
                F.sum("amountdollars").cast("double").alias("dollars"),
                count_if(receipt.isNull()).alias("null_receipts"),
                count_if(receipt == "").alias("empty_receipts"),
                coalesce(F.sum(length(receipt)), lit(0)).alias("receipt_chars"),
                F.max("datecreated").alias("last_created"),
            )
        )
