"""Extract headers, layout rows and values from a table of cells.

Cells are collected into arrays only within a single sheet row and only up to column ZZ, so no array exceeds 702
elements regardless of the sheet's row count.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    transform,
    when,
)

from tallygrid.functions.a1 import LAST_COLUMN
from tallygrid.functions.date_text import header_date, normalize_header
from tallygrid.functions.numbers import parse_number
from tallygrid.operators.joins import skew_safe_join
from tallygrid.sheets.settings import LAYOUT_WIDTH, SheetSettings

SHEET_KEY = ["spreadsheet_id", "sheet_name"]
SHEET_ROW_KEY = [*SHEET_KEY, "row_no"]
CELL_KEY = [*SHEET_ROW_KEY, "col_no"]
SERIES_KEY = ["sql_key", "region", "column_name"]


def filled_cells(
    cells: DataFrame, settings: SheetSettings | DataFrame = SheetSettings()
) -> DataFrame:
    """Drop null and empty cells and add each sheet's settings as columns.

    ``settings`` is either a ``SheetSettings`` applied to all sheets as literals, which allows predicate pushdown, or
    a DataFrame with one row per sheet to keep. The other functions in this package expect cells in this format.

    If the input is a grid from a previous refresh, ``cell_number`` is preserved and also copied to ``cell_text``.
    """
    if "cell_number" in cells.columns:
        cells = cells.withColumn(
            "cell_text", coalesce(col("cell_number").cast("string"), "cell_text")
        )
    non_empty_cells = cells.filter(col("cell_text") != "")
    if isinstance(settings, SheetSettings):
        return non_empty_cells.withColumns(
            {name: lit(value) for name, value in asdict(settings).items()}
        )
    return skew_safe_join(non_empty_cells, settings, SHEET_KEY)


def with_header_dates(cells: DataFrame) -> DataFrame:
    """Add each cell's ``header_date`` and its ``normalized`` text."""
    text = col("cell_text")
    parsed_cells = cells.withColumn("header_date", header_date(text))
    return parsed_cells.withColumn(
        "normalized", normalize_header(text, col("header_date"))
    )


def is_header() -> Column:
    """Match cells in the header row, from the leftmost of the start column and write anchor through column ZZ."""
    return expr(
        f"row_no = start_row AND col_no >= least(start_col, write_anchor) AND col_no <= {LAST_COLUMN}"
    )


def is_layout() -> Column:
    return expr(f"col_no BETWEEN layout_col AND layout_col + {LAYOUT_WIDTH - 1}")


def get_header_cells(cells: DataFrame) -> DataFrame:
    return with_header_dates(cells.filter(is_header()))


def get_date_columns(cells: DataFrame) -> DataFrame:
    """Return the date ``dt`` of every column whose header is a valid date."""
    header_dates = get_header_cells(cells).select(
        *SHEET_KEY, "col_no", col("header_date").alias("dt")
    )
    return header_dates.filter(col("dt").isNotNull())


def get_layout_rows(cells: DataFrame, *settings_cols: str) -> DataFrame:
    """Return the series key for each sheet row. A blank region matches the region '' and is not a wildcard."""
    col_no = col("col_no")
    first_col = col("layout_col")
    key_aggs = [
        F.max(when(col_no == first_col + offset, col("cell_text"))).alias(name)
        for offset, name in enumerate(SERIES_KEY)
    ]
    # Layout rows are small but each expands to hundreds of cells. An explicit partition count prevents AQE coalescing.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cells.filter(is_layout())
        .repartition(num_partitions, *SHEET_ROW_KEY)
        .groupBy(*SHEET_ROW_KEY, *settings_cols)
        .agg(*key_aggs)
        .dropna(subset=["sql_key", "column_name"])
        .fillna({"region": ""})
    )


def spread(entries: Column, first_col: Column, fill_value: Column) -> Column:
    """Convert sorted, sparse ``(col_no, value)`` entries to a dense array from ``first_col`` through the last entry."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap_start = coalesce(get(entries, index - 1)["col_no"] + 1, first_col)
        return concat(
            array_repeat(fill_value, entry["col_no"] - gap_start), array(entry["value"])
        )

    return flatten(transform(entries, pad_entry))


def extract_existing_facts(cells: DataFrame) -> DataFrame:
    """Extract facts from cells with both a date header and a layout row. Non-numeric text gives a null ``metric_value``."""
    data_cells = cells.filter(
        f"row_no != start_row AND col_no >= start_col AND col_no <= {LAST_COLUMN}"
    )
    return (
        data_cells.select(
            *CELL_KEY, parse_number(col("cell_text")).alias("metric_value")
        )
        .join(get_date_columns(cells), [*SHEET_KEY, "col_no"])
        .join(get_layout_rows(cells), SHEET_ROW_KEY)
        .select(*CELL_KEY, *SERIES_KEY, "dt", "metric_value")
    )
