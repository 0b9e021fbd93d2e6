"""Audits that summarize a refresh and explain why rows or sheets received no values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    size,
    when,
    zeroifnull,
)

from tallygrid.functions.date_text import is_ambiguous
from tallygrid.functions.labels import first_matching_label
from tallygrid.functions.periods import DayRange
from tallygrid.operators.joins import skew_safe_join, union_all
from tallygrid.sheets.grid import (
    CELL_KEY,
    SERIES_KEY,
    SHEET_KEY,
    SHEET_ROW_KEY,
    get_header_cells,
    is_header,
    get_layout_rows,
)


def find_sheets_without_headers(
    sheets: DataFrame, cells: DataFrame, sheet_dates: DataFrame | None = None
) -> DataFrame:
    """Return the ``sheets`` that cannot be refreshed because their header row is blank.

    Pass ``sheet_dates`` to reuse a precomputed ``get_sheet_dates(cells)`` and avoid rescanning for headers.
    """
    if sheet_dates is None:
        sheets_with_headers = cells.filter(is_header()).select(*SHEET_KEY).distinct()
    else:
        sheets_with_headers = sheet_dates.filter(isnotnull("last_col")).select(
            *SHEET_KEY
        )
    return (
        sheets.select(*SHEET_KEY)
        .distinct()
        .join(sheets_with_headers, SHEET_KEY, "left_anti")
        .withColumn("reason", lit("no_headers"))
    )


def audit_headers(sheets: DataFrame, cells: DataFrame, window: DayRange) -> DataFrame:
    """Count each sheet's unparseable, duplicate, ambiguous and out-of-order headers, and missing ``window`` dates."""
    day = col("header_date")
    previous_day = last(day, ignorenulls=True).over(
        Window.partitionBy(*SHEET_KEY)
        .orderBy("col_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_day = (
        get_header_cells(cells)
        .select(
            *SHEET_KEY,
            "col_no",
            day,
            is_ambiguous(col("cell_text"), day).alias("ambiguous")
        )
        .withColumn("backward", day < previous_day)
        .groupBy(*SHEET_KEY, day)
        .agg(
            count("*").alias("headers"),
            *[count_if(name).alias(name) for name in ("ambiguous", "backward")]
        )
    )
    header_stats = per_day.groupBy(*SHEET_KEY).agg(
        F.sum("headers").alias("headers"),
        F.sum(when(day.isNull(), col("headers"))).alias("undated"),
        F.sum(when(day.isNotNull(), col("headers") - 1)).alias("repeated"),
        F.sum("ambiguous").alias("ambiguous"),
        F.sum("backward").alias("backward"),
        count_if(window.holds("header_date")).alias("shown_days"),
    )
    audited = (
        sheets.select(*SHEET_KEY)
        .distinct()
        .join(header_stats, SHEET_KEY, "left")
        .fillna(0)
    )
    return audited.withColumn(
        "missing_days", len(window.days()) - col("shown_days")
    ).drop("shown_days")


def audit_layout(aligned: DataFrame, cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each layout row's status, stale cell count, and the first row in its sheet with the same series key."""
    series = facts.select(*SERIES_KEY).distinct()
    regions = series.select("sql_key", "region").distinct()
    first_rows = (
        get_layout_rows(cells)
        .groupBy(*SHEET_KEY, *SERIES_KEY)
        .agg(F.min("row_no").alias("first_row_no"))
    )
    old_cell_counts = (
        cells.filter("col_no >= start_col")
        .groupBy(*SHEET_ROW_KEY)
        .agg(count("*").alias("old_cells"))
    )

    rows = aligned.select(
        *SHEET_ROW_KEY, *SERIES_KEY, "accepted", (size("figures") > 0).alias("written")
    )
    rows = skew_safe_join(
        rows, regions.withColumn("has_region", lit(True)), ["sql_key", "region"], "left"
    )
    rows = skew_safe_join(
        rows, series.withColumn("has_series", lit(True)), SERIES_KEY, "left"
    )
    rows = skew_safe_join(rows, first_rows, [*SHEET_KEY, *SERIES_KEY]).join(
        old_cell_counts, SHEET_ROW_KEY, "left"
    )
    status = first_matching_label(
        {
            "absent_report": col("accepted").isNull(),
            "rejected_report": ~col("accepted"),
            "unknown_region": col("has_region").isNull(),
            "unknown_column": col("has_series").isNull(),
            "no_dates": ~col("written"),
        },
        "ok",
    )
    stale_cells = zeroifnull(when(~col("written"), col("old_cells"))).alias(
        "stale_cells"
    )
    return rows.select(
        *SHEET_ROW_KEY, "sql_key", status.alias("verdict"), stale_cells, "first_row_no"
    )


def summarize_run_outcomes(aligned: DataFrame) -> DataFrame:
    """Return the outcome and matched, written and cleared counts per sheet and delivered report it references."""
    value_count = size("figures")
    counts = (
        aligned.filter(col("accepted").isNotNull())
        .groupBy(*SHEET_KEY, "sql_key", "accepted", "header_count")
        .agg(
            count("*").alias("rows_matched"),
            count_if(value_count > 0).alias("rows_written"),
            F.sum(value_count).alias("cells_written"),
        )
    )
    outcome = first_matching_label(
        {
            "rejected": ~col("accepted"),
            "no_headers": col("header_count") == 0,
            "no_data": col("rows_written") == 0,
        },
        "written",
    )
    cells_cleared = col("rows_written") * col("header_count")
    return counts.withColumns(
        {"cells_cleared": cells_cleared, "outcome": outcome}
    ).drop("accepted", "header_count")


def compare_grids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count written, kept and lost cells per sheet between the raw cells ``before`` a refresh and the grid ``after``.

    Each 64-column block of a row is aggregated into a bitmask of non-empty cells before the grids are compared.
    """
    column_bit = expr("shiftleft(1L, pmod(col_no, 64))")
    old_cells = before.select(
        *CELL_KEY, when(col("cell_text") != "", column_bit).alias("was")
    )
    new_cells = after.select(
        *CELL_KEY,
        column_bit.alias("now"),
        col("cell_text").isNotNull().alias("kept"),
        "cell_number"
    )
    block_stats = (
        union_all([old_cells, new_cells])
        .groupBy(*SHEET_ROW_KEY, floor(col("col_no") / 64))
        .agg(
            count("cell_number").alias("written_cells"),
            F.sum("cell_number").alias("written_total"),
            count_if("kept").alias("kept_cells"),
            expr("bit_count(bit_or(was) & ~ifnull(bit_or(now), 0))").alias(
                "lost_cells"
            ),
        )
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("written_cells", "written_total", "kept_cells", "lost_cells")
    ]
    return block_stats.groupBy(*SHEET_KEY).agg(*totals).fillna(0)
