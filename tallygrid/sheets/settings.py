"""Settings for the position of a sheet's header row and layout columns."""

import re
from dataclasses import dataclass

from tallygrid.functions.a1 import (
    COLUMN_NUMBERS,
    COLUMN_RANGE_PATTERN,
    LAST_COLUMN,
    START_CELL_PATTERN,
)

# A layout range has one column each for the report, region and metric.
LAYOUT_WIDTH = 3


@dataclass(frozen=True)
class SheetSettings:
    """Header and layout positions. By default, headers start at K2, the write anchor is K and the layout is in H:J."""

    start_row: int = 2
    start_col: int = 11
    write_anchor: int = 11
    layout_col: int = 8

    @classmethod
    def parse(
        cls, start_cell: str, write_anchor: int, layout_range: str
    ) -> "SheetSettings":
        cell_match = re.fullmatch(START_CELL_PATTERN, start_cell)
        range_match = re.fullmatch(COLUMN_RANGE_PATTERN, layout_range)
        if not cell_match or int(cell_match[2]) < 1:
            raise ValueError(f"the start cell must look like K2, not {start_cell!r}")
        if (
            not range_match
            or COLUMN_NUMBERS[range_match[2]] - COLUMN_NUMBERS[range_match[1]] + 1
            != LAYOUT_WIDTH
        ):
            raise ValueError(
                f"the layout range must span {LAYOUT_WIDTH} columns like H:J, not {layout_range!r}"
            )
        if not 1 <= write_anchor <= LAST_COLUMN:
            raise ValueError(
                f"the write anchor must lie between 1 and {LAST_COLUMN}, not {write_anchor}"
            )
        return cls(
            int(cell_match[2]),
            COLUMN_NUMBERS[cell_match[1]],
            write_anchor,
            COLUMN_NUMBERS[range_match[1]],
        )
