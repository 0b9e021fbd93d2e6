"""Merge jagged, overlapping ranges fetched from a spreadsheet service into a single table of cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_substr,
    replace,
    substring,
    substring_index,
    upper,
    when,
)

from tallygrid.functions.a1 import column_number
from tallygrid.functions.labels import first_matching_label
from tallygrid.operators.joins import skew_safe_join
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sheets.grid import CELL_KEY, SHEET_KEY, SHEET_ROW_KEY

_COLUMN, _ROW = "[A-Za-z]{1,3}", "[0-9]{1,7}"
# Matches a single cell (A1), a cell range (A1:B2) or a column range (A:B).
_A1_RANGE_PATTERN = rf"\A(?:{_COLUMN}{_ROW}(?::{_COLUMN}{_ROW})?|{_COLUMN}:{_COLUMN})\z"
_BOUND_COLUMNS = ["first_row", "last_row", "first_col", "last_col"]

# The range join bins rows into bands of 2 ** scale. A range uses the smallest scale it fits, so spans at most two bands.
_SCALES = (0, 4, 8, 12, 16, 20, 31)
_ALL_ROWS = 2**31 - 1


def parse_fetched_ranges(fetched_ranges: DataFrame) -> DataFrame:
    """Parse each range into ``sheet_name`` and row and column bounds, adding a rejection ``reason`` if it is invalid."""
    name, area = col("name"), col("area")
    range_parts = {
        "name": regexp_extract("range_text", r"(?s)\A(.*)!", 1),
        "area": upper(
            regexp_substr(
                substring_index("range_text", "!", -1), lit(_A1_RANGE_PATTERN)
            )
        ),
    }

    def parse_row_number(cell_ref: Column, default: int) -> Column:
        return coalesce(regexp_substr(cell_ref, lit(_ROW)).cast("int"), lit(default))

    start_ref = substring_index(area, ":", 1)
    end_ref = substring_index(area, ":", -1)
    unquoted_name = replace(
        substring(name, lit(2), length(name) - 2), lit("''"), lit("'")
    )
    parsed_cols = {
        "sheet_name": when(name.like("'%'"), unquoted_name).otherwise(name),
        "first_row": parse_row_number(start_ref, 1),
        "last_row": parse_row_number(end_ref, _ALL_ROWS),
        "first_col": column_number(start_ref),
        "last_col": column_number(end_ref),
    }
    reason = first_matching_label(
        {
            "no_spreadsheet": isnull("spreadsheet_id"),
            "no_range": isnull("range_text"),
            "no_sheet_name": col("sheet_name") == "",
            "bad_area": area.isNull() | (least("first_row", "last_row") < 1),
            "reversed_area": expr("last_row < first_row OR last_col < first_col"),
        },
        None,
    )
    return (
        fetched_ranges.withColumns(range_parts)
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
        .drop(*range_parts)
    )


def rejected_ranges(parsed_ranges: DataFrame) -> DataFrame:
    """Return the deduplicated rejected ranges with their rejection reasons."""
    return (
        parsed_ranges.filter(isnotnull("reason"))
        .drop("sheet_name", *_BOUND_COLUMNS)
        .distinct()
    )


def resolve_imported_cells(parsed_ranges: DataFrame) -> DataFrame:
    """Return the non-empty cells, each with the ``fetch_id`` of the latest fetch that covers it.

    A fetch covers the cells it returns plus its entire range, and clears any cell in that range it omits. Ranges are
    never exploded into cells because they may span every row. Repeated fetches of a range are deduplicated to the
    latest before the join, so frequent polling does not inflate it.
    """
    valid_ranges = parsed_ranges.filter(isnull("reason"))
    latest_cells = checkpoint_to_parquet(
        valid_ranges.select("*", posexplode("cell_values").alias("rows_down", "texts"))
        .select("*", posexplode("texts").alias("cols_across", "cell_text"))
        .withColumns(
            {
                "row_no": expr("first_row + rows_down"),
                "col_no": expr("first_col + cols_across"),
            }
        )
        .groupBy(*CELL_KEY)
        .agg(
            max_by("cell_text", "fetch_id").alias("cell_text"),
            F.max("fetch_id").alias("fetch_id"),
        )
        .filter(col("cell_text") != "")
    )
    latest_ranges = valid_ranges.groupBy(*SHEET_KEY, *_BOUND_COLUMNS).agg(
        F.max("fetch_id").alias("covered_by")
    )
    column_spans = _get_covered_column_spans(
        latest_cells.select(*SHEET_ROW_KEY).distinct(), latest_ranges
    )
    row_conditions = [
        col(f"cell.{name}") == col(f"stretch.{name}") for name in SHEET_ROW_KEY
    ]
    is_cleared = expr("col_no BETWEEN first_col AND last_col AND covered_by > fetch_id")
    return latest_cells.alias("cell").join(
        column_spans.alias("stretch"), [*row_conditions, is_cleared], "left_anti"
    )


def _get_covered_column_spans(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the latest fetch ID per sheet row and distinct column span among the ranges covering that row."""
    scale = coalesce(
        *[
            when(col("last_row") - col("first_row") < 2**scale, scale)
            for scale in _SCALES
        ]
    )
    bands = expr("sequence(shiftright(first_row, scale), shiftright(last_row, scale))")
    banded_ranges = ranges.withColumn("scale", scale).withColumn("band", explode(bands))
    scaled_rows = rows.withColumn("scale", explode(lit(list(_SCALES))))
    banded_rows = scaled_rows.withColumn("band", expr("shiftright(row_no, scale)"))
    return (
        skew_safe_join(banded_rows, banded_ranges, [*SHEET_KEY, "scale", "band"])
        .filter("row_no BETWEEN first_row AND last_row")
        .groupBy(*SHEET_ROW_KEY, "first_col", "last_col")
        .agg(F.max("covered_by").alias("covered_by"))
    )
