"""Unpivot reports into facts: one value per report, day, region and metric, the key that sheets use for lookups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
)

from tallygrid.functions.numbers import metric_value
from tallygrid.functions.periods import DayRange
from tallygrid.operators.joins import union_all
from tallygrid.reports.payers import compute_payer_kpis
from tallygrid.reports.revenue import compute_revenue_kpis
from tallygrid.sources.schemas import SchemaError
from tallygrid.sources.tables import Tables

# Key columns required in every report; all other columns are metrics.
REPORT_KEY = ("dt", "region")
METRICS_TYPE = "array<struct<column_name:string,metric_value:double>>"


def build_kpi_reports(
    tables: Tables, window: DayRange, history: Tables | None = None
) -> dict[str, DataFrame]:
    """Return both built-in reports, keyed by the names that sheets use. See ``compute_payer_kpis`` for ``history``."""
    return {
        "revenue": compute_revenue_kpis(tables, window.holds("day")),
        "payers": compute_payer_kpis(tables, window, history),
    }


def report_rows(report: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Normalize a report of any schema to ``(dt, region, metrics)``, with metrics as an array of name-value structs.

    Columns are selected by position because their names may be duplicated or contain special characters.
    """
    column_names = [name.lower() for name in report.columns]
    missing_keys = [name for name in REPORT_KEY if name not in column_names]
    if missing_keys:
        raise SchemaError(f"the report lacks {' and '.join(missing_keys)}")

    positional_df = report.toDF(
        *[f"c{position}" for position in range(len(column_names))]
    )
    dt, region = (positional_df[column_names.index(name)] for name in REPORT_KEY)
    metrics = [
        struct(
            lit(field.name),
            value.cast("double") if keep_nulls else metric_value(value, field.dataType),
        )
        for field, value in zip(report.schema, map(col, positional_df.columns))
        if field.name.lower() not in REPORT_KEY
    ]
    return positional_df.select(
        dt.cast("date").alias("dt"),
        region.cast("string").alias("region"),
        array(*metrics).cast(METRICS_TYPE).alias("metrics"),
    )


def unpivot_reports(
    reports: Mapping[str, DataFrame], keep_nulls: bool = False
) -> DataFrame:
    """Unpivot and union the reports, tagging each fact with its ``sql_key``. A null ``dt`` fails the job."""
    facts = union_all(
        report_rows(report, keep_nulls).select(
            lit(sql_key).alias("sql_key"), *REPORT_KEY, inline("metrics")
        )
        for sql_key, report in reports.items()
    )
    null_date_error = raise_error(concat(lit("a row without dt in report "), "sql_key"))
    return facts.withColumn("dt", coalesce("dt", null_date_error))
