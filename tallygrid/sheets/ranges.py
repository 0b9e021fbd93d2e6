"""Convert between cells and A1 ranges with value arrays, the format used by spreadsheet APIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallygrid.functions.a1 import LAST_COLUMN, parse_range, format_row_range
from tallygrid.sheets.grid import CELL_KEY, SHEET_ROW_KEY, spread


def cells_to_row_ranges(cells: DataFrame) -> DataFrame:
    """Convert each sheet row to a range from column A through its last non-empty cell, filling gaps with ''."""
    entry = struct("col_no", col("cell_text").alias("value"))
    rows = (
        cells.filter(col("col_no").between(1, LAST_COLUMN))
        .groupBy(*SHEET_ROW_KEY)
        .agg(
            F.max("col_no").alias("last_col"),
            sort_array(collect_list(entry)).alias("entries"),
        )
    )
    return rows.select(
        *SHEET_ROW_KEY,
        "last_col",
        spread(col("entries"), lit(1), lit("")).alias("cells"),
        size("entries").alias("filled_cells"),
        format_row_range(lit(1), col("last_col")).alias("range_text"),
    )


def ranges_to_cells(ranges: DataFrame) -> DataFrame:
    """Explode ``(spreadsheet_id, range, values)`` rows into non-empty cells. ``values`` is a 2D array of strings.

    The inner arrays may differ in length because spreadsheet APIs omit trailing empty cells.
    """
    return (
        ranges.withColumns(parse_range(col("range")))
        .select("*", posexplode("values").alias("rows_down", "texts"))
        .select("*", posexplode("texts").alias("cols_across", "cell_text"))
        .filter(col("cell_text") != "")
        .withColumns(
            {
                "row_no": expr("row_no + rows_down"),
                "col_no": expr("first_col + cols_across"),
            }
        )
        .select(*CELL_KEY, "cell_text")
    )
