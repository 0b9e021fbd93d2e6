"""Source table profiling: nulls, cardinality, skew and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from tallygrid.operators.joins import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, duplicate row, null, exact distinct and most-frequent-value counts per table and column."""
    return union_all(
        _profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    # Unpivot into one field per data type, so values keep their type and all columns share one scan and one shuffle.
    data_types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))

    def build_typed_field(name: str, data_type: str, field_type: str) -> Column:
        return (
            col(name) if field_type == data_type else lit(None).cast(field_type)
        ).alias(f"slot{data_types.index(field_type)}")

    column_structs = [
        struct(
            lit(position).alias("position"),
            col(name).isNull().alias("is_null"),
            *[
                build_typed_field(name, data_type, field_type)
                for field_type in data_types
            ],
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    unpivoted = df.select(inline(array(*column_structs)))
    is_null, count = col("is_null"), col("count")
    column_stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, count)).alias("top_count"),
        )
    )
    row_frequencies = df.groupBy(*df.columns).count()
    table_stats = row_frequencies.agg(
        F.sum(count).alias("row_count"), F.sum(count - 1).alias("repeated_rows")
    )
    columns_df = table_stats.select(
        posexplode(lit(df.columns)).alias("position", "column_name"), "*"
    )
    return columns_df.join(column_stats, "position", "left").drop("position").fillna(0)


def compute_arrival_delays(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Count each ledger's transactions by days from creation to first load, with the cumulative share arrived."""
    days_late = greatest(
        datediff(to_date(F.min("dateloaded")), to_date(F.min("datecreated"))), lit(0)
    )
    delays = union_all(
        df.filter(col("datecreated").isNotNull())
        .groupBy("transactionid")
        .agg(lit(name).alias("table_name"), days_late.alias("days_late"))
        for name, df in ledgers.items()
    )
    ledger_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("transactions").over(
        ledger_window.orderBy("days_late")
    ) / F.sum("transactions").over(ledger_window)
    delay_counts = delays.groupBy("table_name", "days_late").agg(
        F.count("*").alias("transactions")
    )
    return delay_counts.withColumn("share_arrived", cumulative_share)
