"""Operators for ordered data that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from tallygrid.operators.reuse import checkpoint_to_parquet


def fill_missing_periods(
    df: DataFrame, group_cols: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row per group and entry of ``periods``, filling the values of missing periods with 0.

    ``df`` must have at most one row per group and period, so group size is bounded by the calendar. A row with a null
    period only ensures that its group is included. ``periods`` may reference the grouping columns and aggregates.
    """
    value_cols = [name for name in df.columns if name not in (*group_cols, period_col)]
    map_entry = when(
        col(period_col).isNotNull(), struct(period_col, struct(*value_cols))
    )
    values_by_period = map_from_entries(collect_list(map_entry))
    series_df = df.groupBy(*group_cols).agg(
        values_by_period.alias("known"), periods.alias("periods")
    )
    dense_df = series_df.select(
        *group_cols, "known", explode("periods").alias(period_col)
    )
    period_values = try_element_at("known", col(period_col))
    return dense_df.select(
        *group_cols,
        period_col,
        *[coalesce(period_values[name], lit(0)).alias(name) for name in value_cols],
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_below`` (sum of the group's preceding rows) and ``<col>_total`` (group total) for each value column.

    ``order_cols`` must be unique within a group, and group keys must be non-null. Rows are range-partitioned into
    roughly equal sizes regardless of skew. Cumulative sums are computed within each partition and then offset by the
    totals of the preceding partitions.
    """
    partitioned_df = checkpoint_to_parquet(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(*group_cols, "_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )

    group_window = Window.partitionBy(*group_cols)
    offsets_df = subtotals_df.select(
        *group_cols,
        "_range",
        *[
            (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                f"{name}_below"
            )
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    prefix_sums = {
        f"{name}_below": col(f"{name}_below")
        + F.sum(name).over(range_window)
        - col(name)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df, [*group_cols, "_range"])
        .withColumns(prefix_sums)
        .drop("_range")
    )
