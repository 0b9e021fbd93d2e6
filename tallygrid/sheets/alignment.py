"""Align report time series with a sheet's date headers.

A report's axis is its column range in a sheet. It starts at the leftmost header matching the report's earliest
date, falling back to the write anchor, and ends at the last header.

Layout rows are joined to facts at month granularity, with each month's headers and series values packed into arrays.
This shuffles about 1/30 as many rows as a cell-level join, skips months that appear only in the sheet or only
in the report, and limits every array to 31 days or 702 columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    dayofmonth,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallygrid.functions.a1 import LAST_COLUMN, column_letters
from tallygrid.functions.periods import truncate_to_month
from tallygrid.operators.joins import skew_safe_join
from tallygrid.sheets.grid import (
    SERIES_KEY,
    SHEET_KEY,
    SHEET_ROW_KEY,
    is_header,
    get_layout_rows,
    spread,
    with_header_dates,
)
from tallygrid.sheets.results import get_report_spans, explode_result_metrics

ROWS_PER_BAND = 256
MAX_BANDS = 1024

_BAND_KEY = [*SHEET_KEY, "band"]


def _with_band(df: DataFrame) -> DataFrame:
    """Bucket sheet rows into bands. Headers are replicated per band so a long sheet is split across tasks."""
    return df.withColumn(
        "band", pmod(floor(col("row_no") / ROWS_PER_BAND), lit(MAX_BANDS))
    )


def _collect_headers(
    cells: DataFrame, value_col: str, *extra_fields: Column
) -> DataFrame:
    """Collect each sheet's sorted ``(col_no, value)`` headers, last header column, and bands containing layout rows."""
    col_no = col("col_no")
    is_report_key_cell = col("col_no") == col("layout_col")
    header_text = when(is_header(), col("cell_text"))
    headers = with_header_dates(
        cells.filter(is_header() | is_report_key_cell).withColumn(
            "cell_text", header_text
        )
    )
    entry = when(
        col(value_col).isNotNull(),
        struct(col_no, col(value_col).alias("value"), *extra_fields),
    )
    return (
        _with_band(headers)
        .groupBy(*SHEET_KEY, col("start_col").alias("search_col"), "write_anchor")
        .agg(
            sort_array(collect_list(entry)).alias("headers"),
            F.max(when(col("cell_text").isNotNull(), col_no)).alias("last_col"),
            collect_set(when(is_report_key_cell, col("band"))).alias("bands"),
        )
    )


def _join_by_band(rows: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    return _with_band(rows).join(
        sheet_headers.withColumn("band", explode("bands")).drop("bands"), _BAND_KEY
    )


def get_sheet_dates(cells: DataFrame) -> DataFrame:
    """Return each sheet's candidate start columns and their dates, plus all date headers grouped by month.

    ``last_col`` is null for a sheet with a layout but no headers.
    """

    def filter_headers_by_month(month: Column) -> Column:
        return F.filter("headers", lambda header: header["month"] == month)

    def to_month_struct(headers: Column, month: Column) -> Column:
        return struct(
            month.alias("month"),
            headers["col_no"].alias("cols"),
            headers["day_no"].alias("day_nos"),
        )

    candidate_headers = F.filter(
        "headers", lambda header: header["col_no"] >= col("search_col")
    )
    months = array_distinct("headers.month")
    date_parts = truncate_to_month("header_date").alias("month"), dayofmonth(
        "header_date"
    ).alias("day_no")
    return _collect_headers(cells, "header_date", *date_parts).select(
        *SHEET_KEY,
        "bands",
        "write_anchor",
        "last_col",
        candidate_headers["col_no"].alias("searched_cols"),
        candidate_headers["value"].alias("searched_days"),
        zip_with(
            transform(months, filter_headers_by_month), months, to_month_struct
        ).alias("months"),
    )


def _with_axes(
    layout: DataFrame, sheet_dates: DataFrame, report_spans: DataFrame
) -> DataFrame:
    """Add the report's axis to each layout row. ``accepted`` is null if the report is unknown."""
    # Header dates represent midnight, so a report starting at any other time matches no header.
    first_day = when(col("min_dt") == to_date("min_dt"), to_date("min_dt"))
    return (
        _join_by_band(
            skew_safe_join(layout, report_spans, ["sql_key"], "left"), sheet_dates
        )
        .withColumn(
            "found_col",
            get(
                "searched_cols",
                array_position("searched_days", first_day).cast("int") - 1,
            ),
        )
        .withColumn("start_col", coalesce("found_col", "write_anchor"))
        .withColumn(
            "header_count", greatest(col("last_col") - col("start_col") + 1, lit(0))
        )
    )


def find_start_columns(cells: DataFrame, report_spans: DataFrame) -> DataFrame:
    """Return the axis of each accepted report in ``report_spans`` for every sheet that references it."""
    requested_reports = (
        get_layout_rows(cells)
        .groupBy(*SHEET_KEY, "sql_key")
        .agg(F.min("row_no").alias("row_no"))
    )
    return (
        _with_axes(requested_reports, get_sheet_dates(cells), report_spans)
        .filter("accepted")
        .select(
            *SHEET_KEY,
            "sql_key",
            "min_dt",
            "start_col",
            col("found_col").isNotNull().alias("matched"),
            column_letters(col("start_col")).alias("start_letters"),
            "header_count",
        )
    )


def with_empty_axis(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Add an ``empty_axis`` flag to rows that have a sheet key, their own sheet settings and a report's ``min_dt``."""
    header_row_key = [*SHEET_KEY, "start_row"]
    candidates = cells.select(
        *SHEET_KEY, col("row_no").alias("start_row"), "col_no", "cell_text"
    )
    headers = (
        with_header_dates(candidates.filter(col("col_no") <= LAST_COLUMN))
        .groupBy(*header_row_key)
        .agg(
            F.max("col_no").alias("last_col"),
            collect_list(struct("col_no", "header_date")).alias("headers"),
        )
    )
    has_start = expr(
        "exists(headers, header -> header.col_no >= start_col AND header.header_date = min_dt)"
    )
    has_axis = (has_start | (col("last_col") >= col("write_anchor"))).eqNullSafe(True)
    reports_with_headers = skew_safe_join(reports, headers, header_row_key, "left")
    return reports_with_headers.select(
        *reports.columns, (~has_axis).alias("empty_axis")
    )


def build_monthly_series(facts: DataFrame, **aggregates: str) -> DataFrame:
    """Group facts by series and ``month``, returning an array of daily values for each named SQL aggregate.

    Using one array element per day lets a single hash aggregate both deduplicate facts and collect the month.
    """

    def build_daily_array(aggregate: str) -> Column:
        daily_aggs = ", ".join(
            f"{aggregate} FILTER (WHERE day_no = {day_no})" for day_no in range(1, 32)
        )
        return expr(f"array({daily_aggs})")

    return (
        facts.withColumn("day_no", dayofmonth("dt"))
        .groupBy(*SERIES_KEY, truncate_to_month("dt").alias("month"))
        .agg(
            *[
                build_daily_array(aggregate).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
    )


def _with_cell_values(row_months: DataFrame, series: DataFrame, how: str) -> DataFrame:
    """Join on series and month, adding a ``figures`` array that pairs each ``col_no`` with the values for its date."""
    join_keys = [*SERIES_KEY, "month"]
    value_arrays = [
        expr(f"transform(day_nos, day_no -> element_at({name}, day_no))").alias(name)
        for name in series.columns
        if name not in join_keys
    ]
    cell_values = when(
        col("has_facts"), arrays_zip(col("cols").alias("col_no"), *value_arrays)
    )
    joined = skew_safe_join(
        row_months, series.withColumn("has_facts", lit(True)), join_keys, how
    )
    return joined.withColumn("figures", cell_values)


def _align_layout_rows(
    layout: DataFrame,
    sheet_dates: DataFrame,
    series: DataFrame,
    report_spans: DataFrame,
) -> DataFrame:
    group_cols = [*SHEET_ROW_KEY, *SERIES_KEY, "accepted", "start_col", "header_count"]
    months = expr(
        "filter(months, headers -> accepted AND headers.month BETWEEN first_month AND max_dt)"
    )
    layout_with_axes = _with_axes(
        layout,
        sheet_dates,
        report_spans.withColumn("first_month", truncate_to_month("min_dt")),
    )
    matched_values = expr(
        "filter(figures, figure -> figure.value IS NOT NULL AND figure.col_no >= start_col)"
    )
    matched_days = expr(
        "filter(day_nos, (day_no, at) -> cols[at] >= start_col AND value[day_no - 1] IS NOT NULL)"
    )
    return (
        _with_cell_values(
            layout_with_axes.select(*group_cols, inline_outer(months)), series, "left"
        )
        .groupBy(*group_cols)
        .agg(
            sort_array(flatten(collect_list(matched_values))).alias("figures"),
            zeroifnull(F.sum(array_size(array_distinct(matched_days)))).alias(
                "placed_days"
            ),
        )
    )


def align_facts(
    layout: DataFrame,
    cells: DataFrame,
    facts: DataFrame,
    sql_keys: Sequence[str] = (),
    sheet_dates: DataFrame | None = None,
) -> DataFrame:
    """Return each layout row with its axis and ``figures``, a ``(col_no, value)`` per header with a matching fact.

    ``placed_days`` counts the distinct matched dates. Computed facts are unordered, so duplicates for a date resolve
    to the maximum value. ``sql_keys`` lists reports to treat as accepted even if they have no facts. Pass
    ``sheet_dates`` to reuse a precomputed ``get_sheet_dates(cells)``.
    """
    sheet_dates = get_sheet_dates(cells) if sheet_dates is None else sheet_dates
    aligned = _align_layout_rows(
        layout,
        sheet_dates,
        build_monthly_series(facts, value="max(metric_value)"),
        get_report_spans(facts),
    )
    return aligned.withColumn(
        "accepted", coalesce("accepted", when(col("sql_key").isin(*sql_keys), True))
    )


def align_results(cells: DataFrame, results: DataFrame) -> DataFrame:
    """Like ``align_facts`` for external reports: the highest ``result_id`` wins, and rejected reports get no values."""
    series = build_monthly_series(
        explode_result_metrics(results), value="max_by(metric_value, result_id)"
    )
    return _align_layout_rows(
        get_layout_rows(cells),
        get_sheet_dates(cells),
        series,
        get_report_spans(results),
    )


def get_layout_row_months(cells: DataFrame) -> DataFrame:
    """Return one row per layout row and month of its sheet's date headers, without filtering by axis."""
    return _join_by_band(get_layout_rows(cells), get_sheet_dates(cells)).select(
        *SHEET_ROW_KEY, *SERIES_KEY, inline_outer("months")
    )


def map_series_to_cells(row_months: DataFrame, series: DataFrame) -> DataFrame:
    """Join ``get_layout_row_months`` to ``build_monthly_series``, returning a row per cell with a non-null ``value``."""
    cell_values = _with_cell_values(row_months, series, "inner").select(
        *SHEET_ROW_KEY, "month", inline_outer("figures")
    )
    return cell_values.filter("value IS NOT NULL")


def explode_axis_cells(aligned: DataFrame, cells: DataFrame) -> DataFrame:
    """Explode the aligned rows of accepted reports into one row per axis column, with null for missing values."""
    header_texts = spread(col("headers"), lit(1), lit("")).alias("texts")
    start_col = col("start_col")
    axis = arrays_zip(
        F.slice("texts", start_col, col("header_count")).alias("header"),
        spread(col("figures"), start_col, lit(None).cast("double")).alias(
            "metric_value"
        ),
    )
    return (
        _join_by_band(
            aligned.filter("accepted"),
            _collect_headers(cells, "normalized").select(
                *SHEET_KEY, "bands", header_texts
            ),
        )
        .select(
            *SHEET_ROW_KEY, "sql_key", start_col, posexplode(axis).alias("idx", "cell")
        )
        .select(
            *SHEET_ROW_KEY,
            (start_col + col("idx")).alias("col_no"),
            "sql_key",
            "idx",
            "cell.*",
        )
    )
