"""Tests for sheet alignment and refresh, using hand-computed expected values."""

import json
from datetime import date

import pytest
from tallygrid.sheets.grid import CELL_KEY, filled_cells
from tallygrid.sheets.queries import (
    sheet_header_audit,
    sheet_layout_audit,
    sheet_range_import,
)
from tallygrid.sheets.ranges import ranges_to_cells, cells_to_row_ranges
from tallygrid.sheets.settings import SheetSettings
from tallygrid.sources.schemas import REPORT_ROWS, SHEET_CELLS
from tallygrid.sources.tables import read_table
from tests.builders import make_df, result, sheet_row, values, write_tables

STALE_CELLS = ["old"] * 9
CELLS = [
    *sheet_row(
        2, 11, "2/28/2025", "2025-03-01", "2025/3/2", "", "2025年3月4日", "Total"
    ),
    *sheet_row(3, 8, "sales", "en", "n", *STALE_CELLS),
    *sheet_row(4, 8, "sales", "", "n", *STALE_CELLS),
    *sheet_row(5, 8, "sales", "fr", "n", *STALE_CELLS),
    *sheet_row(6, 8, "broken", "en", "n", *STALE_CELLS),
    *sheet_row(7000, 8, "timed", "en", "n", *STALE_CELLS),
    *sheet_row(3, 8, "sales", "en", "n", "old", sheet_name="no headers"),
]
RESULTS = [
    result(1, "sales", "2025-03-01", None, n="99"),
    result(2, "sales", "2025-03-02 18:00", n="1"),
    result(3, "sales", "2025-03-02", n="2"),
    result(4, "sales", "2025-03-04", n=None),
    result(5, "sales", "2025-03-01", "", n="5"),
    result(6, "broken", "2025-03-01", n="6"),
    result(7, "broken", None, n="7"),
    result(8, "timed", "2025-03-02 09:00", n="8"),
]
EXPECTED_REFRESHED_ROWS = {
    3: ["old", "old", 2.0, None, 0.0, None, None, "old", "old"],
    4: ["old", 5.0, None, None, None, None, "old", "old", "old"],
    5: STALE_CELLS,
    6: STALE_CELLS,
    7000: ["old", "old", 8.0, None, None, None, None, None, "old"],
}


def get_displayed_values(grid_df):
    """Return the values in columns K to S for each layout row of the 'report' sheet."""
    rows = grid_df.filter("sheet_name = 'report'").collect()
    cells = {(row.row_no, row.col_no): row.cell_text or row.cell_number for row in rows}
    assert len(cells) == len(rows)
    return {
        row_no: [cells.get((row_no, col_no)) for col_no in range(11, 20)]
        for row_no in EXPECTED_REFRESHED_ROWS
    }


@pytest.fixture(scope="module")
def inputs(spark):
    return (
        make_df(spark, SHEET_CELLS, CELLS),
        make_df(spark, REPORT_ROWS, RESULTS),
        SheetSettings(),
    )


def documents(folder):
    return [
        json.loads(line)
        for file in folder.rglob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_range_import_overwrites_older_fetches_and_quarantines_invalid_ranges(
    spark, tmp_path
):
    fetches = [
        ("'s'!A1", [["a", "b"], ["c", "d"]]),
        ("s!B:B", [["new"]]),
        ("s!B2:A1", []),
        ("s!B0", []),
        ("''!A1", []),
    ]
    ranges = [
        {
            "fetch_id": fetch_id,
            "spreadsheet_id": "wb",
            "range_text": range_text,
            "cell_values": cells,
        }
        for fetch_id, (range_text, cells) in enumerate(fetches)
    ]
    grid_df = sheet_range_import(
        spark, write_tables(tmp_path / "data", sheet_ranges=ranges * 2), str(tmp_path)
    )
    assert values(grid_df, "row_no", "col_no", "cell_text") == [
        (1, 1, "a"),
        (1, 2, "new"),
        (2, 1, "c"),
    ]
    rejected_rows = values(
        spark.read.parquet(str(tmp_path / "rejected_ranges")), "fetch_id", "reason"
    )
    assert rejected_rows == [
        (2, "reversed_area"),
        (3, "bad_area"),
        (4, "no_sheet_name"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        *((cell, 11, "H:J") for cell in ("k2", "2K", "K0", "K2\n")),
        ("K2", 703, "H:J"),
        ("K2", 11, "H:K"),
    ],
)
def test_malformed_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        SheetSettings.parse(*settings)


def test_cells_round_trip_through_ranges(spark, data_dir):
    cells_df = filled_cells(read_table(spark, data_dir, SHEET_CELLS))
    ranges_df = cells_to_row_ranges(cells_df).selectExpr(
        "spreadsheet_id", "range_text AS range", "array(cells) AS values"
    )
    assert values(ranges_to_cells(ranges_df)) == values(
        cells_df.filter("col_no <= 702"), *CELL_KEY, "cell_text"
    )
