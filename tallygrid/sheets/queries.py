"""Entry points for aligning and auditing sheets against external reports, read from a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.periods import REPORT_DATE, report_window
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sheets.alignment import (
    align_results,
    explode_axis_cells,
    find_start_columns,
)
from tallygrid.sheets.audits import audit_headers, audit_layout
from tallygrid.sheets.grid import (
    CELL_KEY,
    filled_cells,
    get_layout_rows,
    extract_existing_facts,
    with_header_dates,
)
from tallygrid.sheets.range_import import (
    resolve_imported_cells,
    parse_fetched_ranges,
    rejected_ranges,
)
from tallygrid.sheets.ranges import cells_to_row_ranges
from tallygrid.sheets.results import (
    check_results,
    get_report_spans,
    explode_result_metrics,
    extract_result_facts,
)
from tallygrid.sheets.settings import SheetSettings
from tallygrid.sources.published import publish, publish_all
from tallygrid.sources.schemas import REPORT_ROWS, SHEET_CELLS, SHEET_RANGES
from tallygrid.sources.tables import read_table
from tallygrid.sources.workspace import fresh_folder


def _read_cells(
    spark: SparkSession, data_dir: str, settings: SheetSettings = SheetSettings()
) -> DataFrame:
    return filled_cells(read_table(spark, data_dir, SHEET_CELLS), settings)


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_ROWS)


def report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per external report, region, metric and day."""
    return extract_result_facts(_read_results(spark, data_dir))


def report_result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each external report against the sheet writer's requirements and return its earliest timestamp."""
    return check_results(_read_results(spark, data_dir))


def header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-empty cell as a header, returning its ISO-normalized text and its date, if valid."""
    return with_header_dates(_read_cells(spark, data_dir)).select(
        *CELL_KEY, "normalized", "header_date"
    )


def sheet_layout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report, region and metric referenced by each sheet row."""
    return get_layout_rows(_read_cells(spark, data_dir))


def sheet_row_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row as an A1 range and an array of cell values."""
    return cells_to_row_ranges(_read_cells(spark, data_dir))


def sheet_range_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ranges fetched from a spreadsheet service as a ``grid`` of cells, using the latest fetch per cell."""
    parsed_ranges = parse_fetched_ranges(read_table(spark, data_dir, SHEET_RANGES))
    output_dir = output or fresh_folder(spark, "ranges")
    return publish_all(
        output_dir,
        grid=resolve_imported_cells(parsed_ranges),
        rejected_ranges=rejected_ranges(parsed_ranges),
    )[0]


def sheet_history_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read existing sheet values as dated facts. Dates before the reporting window are retained only in the sheets."""
    return extract_existing_facts(_read_cells(spark, data_dir))


def sheet_start_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start column of each report in each sheet."""
    return find_start_columns(
        _read_cells(spark, data_dir), get_report_spans(_read_results(spark, data_dir))
    )


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each requested series with its sheet's headers, with nulls where the report has no value."""
    cells = _read_cells(spark, data_dir)
    return explode_axis_cells(
        align_results(cells, _read_results(spark, data_dir)), cells
    )


def sheet_layout_audit(
    spark: SparkSession, data_dir: str, settings: SheetSettings = SheetSettings()
) -> DataFrame:
    """Report why layout rows receive no values and how many stale cells they retain."""
    cells = _read_cells(spark, data_dir, settings)
    results = _read_results(spark, data_dir)
    return audit_layout(
        align_results(cells, results), cells, explode_result_metrics(results)
    )


def sheet_header_audit(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    settings: SheetSettings = SheetSettings(),
) -> DataFrame:
    """Count the header issues in each sheet that would cause misaligned or dropped values."""
    raw_cells = read_table(spark, data_dir, SHEET_CELLS)
    return audit_headers(
        raw_cells, filled_cells(raw_cells, settings), report_window(report_date)
    )
