"""Pure-Python reference implementation of a cell-by-cell refresh of one requested sheet."""

from dataclasses import dataclass


def to_column_letters(col_no: int) -> str:
    return (
        to_column_letters((col_no - 1) // 26) + chr(ord("A") + (col_no - 1) % 26)
        if col_no
        else ""
    )


@dataclass
class SheetModel:
    """Reference model of a single sheet refresh request.

    ``cells`` maps ``(row, col)`` to ``(text, day)``. ``reports`` maps each report key to its verdict and a list of
    ``(dt, region, metric, value)`` facts.
    """

    request_id: int
    sql_dir: str
    spreadsheet_id: str
    sheet_name: str
    write_anchor: int
    start_col: int
    start_row: int
    layout_col: int
    cells: dict
    reports: dict

    @property
    def name(self) -> tuple[str, str]:
        return self.spreadsheet_id, self.sheet_name

    def filled(self, row_no: int) -> dict[int, tuple]:
        return {
            col: cell
            for (row, col), cell in self.cells.items()
            if row == row_no and cell[0]
        }

    def facts(self, sql_key: str) -> list[tuple]:
        return self.reports.get(sql_key, (None, []))[1]

    def axis(self, sql_key: str) -> dict[int, str | None]:
        headers = {
            col: day
            for col, (_, day) in self.filled(self.start_row).items()
            if col <= 702
        }
        first_day = min((fact[0] for fact in self.facts(sql_key)), default="none")
        start_cols = [
            col
            for col, day in headers.items()
            if day == first_day and col >= self.start_col
        ]
        return {
            col: headers.get(col)
            for col in range(
                min(start_cols, default=self.write_anchor), max([0, *headers]) + 1
            )
        }

    def rows(self):
        """Yield each layout row's number, report key, region, values by day, cells to write and columns to clear."""
        for row_no in sorted({row for row, _ in self.cells}):
            sql_key, region, metric = (
                self.cells.get((row_no, self.layout_col + offset), [""])[0] or ""
                for offset in range(3)
            )
            if sql_key and metric:
                values_by_day = dict(
                    sorted(
                        (fact[0], fact[3])
                        for fact in self.facts(sql_key)
                        if fact[1:3] == (region, metric)
                    )
                )
                axis = self.axis(sql_key)
                written = {
                    col: values_by_day[day]
                    for col, day in axis.items()
                    if day in values_by_day
                }
                cleared = (
                    range(min(written), min(written) + len(axis)) if written else ()
                )
                yield row_no, sql_key, region, values_by_day, written, cleared

    def deliveries(self):
        rows = list(self.rows())
        for sql_key, (verdict, _) in self.reports.items():
            report_rows = [
                (row_no, written, cleared)
                for row_no, row_key, _, _, written, cleared in rows
                if row_key == sql_key
            ]
            bounds = [
                (
                    f"{to_column_letters(cols[0])}{row_no}",
                    f"{to_column_letters(cols[-1])}{row_no}",
                )
                for row_no, _, cols in report_rows
                if cols
            ]
            written_values = [
                value for _, written, _ in report_rows for value in written.values()
            ]
            outcome = (
                "no_headers"
                if not self.axis(sql_key)
                else "written" if bounds else "no_data"
            )
            clear_ranges = [
                f"{self.sheet_name}!{first}:{last}" for first, last in bounds
            ]
            write_ranges = [f"{self.sheet_name}!{first}" for first, _ in bounds]
            summary = (
                len(report_rows),
                clear_ranges,
                write_ranges,
                len(written_values),
                sum(written_values),
            )
            yield self.request_id, sql_key, *self.name, (
                outcome if verdict == "ok" else verdict
            ), *summary

    def previews(self):
        for row_no, sql_key, region, values_by_day, written, cleared in self.rows():
            existing_cols = self.filled(row_no).keys()
            axis = self.axis(sql_key)
            reasons = {
                "absent_report": sql_key not in self.reports,
                "rejected_report": self.reports.get(sql_key, [None])[0] != "ok",
                "unknown_region": region
                not in {fact[1] for fact in self.facts(sql_key)},
                "unknown_column": not values_by_day,
                "no_headers": not axis,
                "no_dates": not written,
            }
            verdict = next(
                (reason for reason, applies in reasons.items() if applies), "ok"
            )
            changes = (
                written.keys() - existing_cols,
                written.keys() & existing_cols,
                (existing_cols & set(cleared)) - written.keys(),
            )
            unmatched_days = values_by_day.keys() - axis.values()
            yield self.request_id, row_no, *self.name, sql_key, verdict, *map(
                len, changes
            ), len(unmatched_days)
