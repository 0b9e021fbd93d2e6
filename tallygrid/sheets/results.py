"""Parse and validate external reports, delivered by other teams as ``(dt, region)`` rows with string-valued metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    max_by,
    sort_array,
    to_date,
    when,
)
from pyspark.sql.types import StringType

from tallygrid.functions.numbers import metric_value
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sheets.grid import SERIES_KEY


def get_report_spans(report_rows: DataFrame) -> DataFrame:
    """Return the earliest and latest ``dt`` per ``sql_key``. A report is ``accepted`` if it has no null ``dt``."""
    return report_rows.groupBy("sql_key").agg(
        F.min("dt").cast("timestamp_ntz").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        bool_and(isnotnull("dt")).alias("accepted"),
    )


def find_rejected_reports(results: DataFrame) -> DataFrame:
    """Return the reports that cannot be aligned with date headers because of a null ``dt``, with the reason."""
    null_dt_counts = (
        results.filter(col("dt").isNull())
        .groupBy("sql_key")
        .agg(count("*").alias("bad_rows"))
    )
    return null_dt_counts.withColumn("reason", lit("null_dt"))


def explode_result_metrics(results: DataFrame) -> DataFrame:
    """Explode result rows with a non-null date and region into one row per metric. Non-numeric values become 0.

    If a row contains duplicate metric names, the last entry is kept.
    """
    return (
        results.filter("dt IS NOT NULL AND region IS NOT NULL")
        .selectExpr("*", "reverse(metrics.metric) AS names_from_last")
        .selectExpr("*", "posexplode(metrics) AS (entry_no, entry)")
        .filter(
            "array_position(names_from_last, entry.metric) = size(names_from_last) - entry_no"
        )
        .select(
            "sql_key",
            "region",
            col("entry.metric").alias("column_name"),
            to_date("dt").alias("dt"),
            "result_id",
            metric_value(col("entry.raw_text"), StringType()).alias("metric_value"),
        )
    )


def extract_result_facts(results: DataFrame) -> DataFrame:
    """Return the latest value by ``result_id`` per report, region, metric and day, skipping reports with a null ``dt``."""
    accepted_results = results.join(
        checkpoint_to_parquet(find_rejected_reports(results)), "sql_key", "left_anti"
    )
    latest_value = max_by("metric_value", "result_id").alias("metric_value")
    return (
        explode_result_metrics(accepted_results)
        .groupBy(*SERIES_KEY, "dt")
        .agg(latest_value)
    )


def check_results(results: DataFrame) -> DataFrame:
    """Return each report's data quality counts for the sheet writer, metric names and earliest timestamp."""
    dt = col("dt")
    has_day_and_region = col("day").isNotNull() & col("region").isNotNull()
    per_day = results.groupBy("sql_key", "region", to_date(dt).alias("day")).agg(
        count("*").alias("rows"),
        count_if(dt != to_date(dt)).alias("timed_rows"),
        F.min(dt).alias("min_dt"),
    )
    row_count = col("rows")
    counts = per_day.groupBy("sql_key").agg(
        F.sum(row_count).alias("result_rows"),
        F.sum(when(col("day").isNull(), row_count).otherwise(0)).alias("null_dt_rows"),
        F.sum(when(col("region").isNull(), row_count).otherwise(0)).alias(
            "null_region_rows"
        ),
        F.sum("timed_rows").alias("timed_rows"),
        F.sum(when(has_day_and_region, row_count - 1).otherwise(0)).alias(
            "restated_rows"
        ),
        F.min("min_dt").alias("min_dt"),
    )
    metric_names = (
        results.select("sql_key", explode_outer("metrics.metric").alias("metric"))
        .distinct()
        .groupBy("sql_key")
        .agg(sort_array(collect_list("metric")).alias("column_names"))
    )
    return counts.join(metric_names, "sql_key").select(
        *counts.drop("min_dt").columns,
        "column_names",
        "min_dt",
        (col("null_dt_rows") == 0).alias("accepted")
    )
