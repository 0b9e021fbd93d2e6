"""Streaming upserts of report rows into their spreadsheet cells, without a full refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from tallygrid.functions.periods import is_in_dates, truncate_to_month
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sheets.alignment import (
    map_series_to_cells,
    build_monthly_series,
    get_layout_row_months,
)
from tallygrid.sheets.grid import CELL_KEY, SHEET_ROW_KEY
from tallygrid.sheets.results import explode_result_metrics
from tallygrid.sources.stored_table import StoredTable
from tallygrid.streaming.job import StreamJob, is_batch_committed


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the row with the highest ``result_id`` per cell, evenly partitioned and sorted by month within partitions.

    Cells of the same sheet row and month share a shuffle partition, so that their common key compresses well. An
    explicit partition count stops Spark from coalescing partitions based on that compressed size.
    """
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest_first = Window.partitionBy("month", *CELL_KEY).orderBy(desc("result_id"))
    ranked = cells.repartition(num_partitions, "month", *SHEET_ROW_KEY).withColumn(
        "rank", row_number().over(latest_first)
    )
    return ranked.filter("rank = 1").select(
        *CELL_KEY, "month", "result_id", "cell_number"
    )


class SheetUpdates(StreamJob):
    """Upserts the value with the highest ``result_id`` into each cell that a report row maps to. Never clears cells.

    Rows with a null ``dt`` are written to ``quarantine``; the other rows of the same report are still processed.
    """

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame):
        super().__init__(spark, folder)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self._row_months = checkpoint_to_parquet(get_layout_row_months(cells))

    def open_result(self, path: str) -> StoredTable:
        return StoredTable(self.spark, path, self.partition_by, rebalance=False)

    def prepare(self, results: DataFrame) -> DataFrame:
        return results

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.append(
                batch.filter("dt IS NULL").withColumn("reason", lit("null_dt")),
                batch=batch_id,
            )
        aggregations = {
            "result_id": "max(result_id)",
            "value": "max_by(metric_value, result_id)",
        }
        series = build_monthly_series(explode_result_metrics(batch), **aggregations)
        months = self.result.partitions_of(
            batch.select(truncate_to_month("dt").alias("month"))
        )
        row_months = self._row_months.filter(
            is_in_dates("month", [date.fromisoformat(day) for (day,) in months if day])
        )
        updates = map_series_to_cells(row_months, series).withColumnRenamed(
            "value", "cell_number"
        )
        merged = get_latest_cells(
            self.result.read(months, like=updates).unionByName(updates)
        )
        self.result.replace_partitions(merged, months, batch=batch_id)
