"""Generate small random tables from a few edge-case values, so nulls, duplicates, ties and boundaries often coincide.

All content, including the malformed request bodies, is synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tallygrid.sources import schemas
from tests.builders import write_rows

DAYS = [
    date.fromisoformat(day)
    for day in """2023-12-31 2024-02-29 2024-11-03 2025-01-31 2025-02-01 2025-02-21 2025-02-22 2025-02-28 2025-03-01
    2025-03-02 2025-03-08 2025-03-09 2025-03-30 2025-03-31 2025-04-01 2025-04-16 2025-04-30 2025-05-15 2025-05-16
    2025-05-30 2025-05-31 2025-06-01 2025-06-07 2025-06-08 2025-06-14 2025-06-15 2025-07-02""".split()
]
ONE_MICROSECOND = timedelta(microseconds=1)
TIMES_OF_DAY = [
    *(
        timedelta(minutes=minutes)
        for minutes in (0, 0, 1, 4, 5, 10, 30, 60, 119.5, 120, 150, 180, 1410, 1439.5)
    ),
    *(timedelta(minutes=minutes) + ONE_MICROSECOND for minutes in (1, 30, 60)),
    timedelta(days=1) - ONE_MICROSECOND,
]
USERS = [None, -3, 0, *range(1, 25), *[7] * 12, 2**62]
STATUSES = [
    *["COMPLETED"] * 8,
    *["AUTHORIZED", "FAILED"] * 3,
    *("PENDING", "REFUNDED", "CANCELLED", "completed", "COMPLETED ", "", "é", None),
]
RECEIPTS = [
    *(f"diamond{number}" for number in range(40)),
    *(f"card-{number}" for number in range(60)),
    *(
        None,
        None,
        "",
        "",
        "diamond",
        "Diamond1",
        " diamond1",
        'a "b", c',
        "two\nlines\r\n",
        "\\N",
        "😀 ",
        "x" * 5000,
    ),
    *(" ", '"', '""', "\r", "a\rb", "\n", "\t", "#", "a\0b", "\\", '\\"', "null"),
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        (
            "0",
            "0",
            "0",
            "-4.5",
            "0.0001",
            "0.99",
            "4.99",
            "4.99",
            "4.99",
            "20",
            "1234.5678",
        ),
    ),
]
DIAMONDS = [
    None,
    *map(Decimal, ("0", "-0.0001", "-9999", "-10000", "-49900.5", "25000")),
]

REPORTS = ["a", "A", "a ", "b", "timed", "undated", "ü"]
REGIONS = ["en", "en", "de", "EN", "", None]
METRICS = ["x", "y", "X", "", None]
NUMERIC_STRINGS = [
    *"1 0 -2.5 +6 .75 8. 2.5e3 1e999 1e-999 3d NaN １ .".split(),
    " 7 ",
    "7\n",
    "",
    None,
]
SHEET_DAYS = [date(2025, 2, 26) + timedelta(days=offset) for offset in range(18)]
HEADER_FORMATS = [
    "{0}",
    "{0.year}/{0.month}/{0.day}",
    "{0:%m/%d/%Y}",
    "{0:%d/%m/%Y}",
    "{0.year}年{0.month}月{0.day}日",
]
NON_DATE_HEADERS = [
    "Total",
    " ",
    "",
    None,
    "2025-2-30",
    "31/04/2025",
    "2025年2月30日",
    "2025-03-01\n",
    "２０２５-03-01",
    "0/0/2025",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    sheets = [
        (workbook, name)
        for workbook in ("wb-1", "wb-2", "WB-1")
        for name in ("report", "q2!draft", 'it\'s "營收"', " ")
    ]
    tables = {
        **_generate_ledgers(rng),
        schemas.REPORT_ROWS: _generate_results(rng),
        schemas.SHEET_CELLS: [
            cell
            for index, sheet in enumerate(sheets)
            for cell in _generate_sheet(rng, index, *sheet)
        ],
        schemas.REQUESTS: _generate_requests(rng, sheets),
        schemas.REPORT_FILES: _generate_report_files(),
        schemas.ACCOUNT_CHANGES: _generate_account_changes(rng),
        schemas.SHEET_RANGES: _generate_fetched_ranges(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def _generate_ledgers(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [
        datetime.combine(day, datetime.min.time()) + offset
        for day in DAYS
        for offset in TIMES_OF_DAY
    ]
    choices = {
        "transactionid": range(-5, 900),
        "userid": USERS,
        "touserid": [*USERS, 40, 41],
        "fromuserid": USERS,
        "storename": ["WEB", "WEB", "web", "APP", "", None],
        "amountdollars": AMOUNTS,
        "datecreated": [*timestamps, *[None] * 15],
        "dateloaded": [
            *timestamps[::40],
            *(datetime(2025, 5, 31) + timedelta(days=days) for days in (0, 1, 9)),
        ],
        "status": STATUSES,
        "productid": [1, 1, 2, None],
        "amountbars": [None, -5, 0, 10, 10, 700],
        "exttransactionid": RECEIPTS,
        "totaldiamonds": DIAMONDS,
        "type": [
            "BUY_GIFT_SUBSCRIPTION",
            "BUY_GIFT_SUBSCRIPTION",
            "buy_gift_subscription",
            "CASH_OUT",
            None,
        ],
        "reserved_int_5": [None, -2, -1, 0, 1, 5, 6, 10, 11, 15],
        "locale": REGIONS,
        "language": ["en", "es", "de", "tr", "ar", "ar", "ar", "fr", "AR", None],
        "country": ["SA", "MA", "FR", "EG", "sa", None],
        "terminated": [0, 0, 0, 0, 0, 1, -1, None],
        "globalspenderrank": [None, -2, 0, 3, 3, 11],
    }
    ledgers = {}
    for table, row_count in zip(schemas.WAREHOUSE_TABLES, (2500, 300, 400, 700, 45)):
        rows = [
            {
                column: rng.choice(choices[column])
                for column in schemas.TABLE_SCHEMAS[table]
            }
            for _ in range(row_count)
        ]
        redelivered = [
            row | {"dateloaded": rng.choice(choices["dateloaded"])}
            for row in rng.sample(rows, row_count // 8)
        ]
        ledgers[table] = rows + redelivered + rng.sample(rows, row_count // 8)
    return ledgers


def _generate_results(rng: random.Random) -> list[dict]:
    rows = []
    for result_id in rng.sample(range(-500, 500), 400):
        sql_key = rng.choice(REPORTS)
        dt = datetime.combine(rng.choice(SHEET_DAYS[2:]), datetime.min.time())
        dt += timedelta(hours=9 if sql_key == "timed" or rng.random() < 0.1 else 0)
        entries = [
            {"metric": rng.choice(METRICS), "raw_text": rng.choice(NUMERIC_STRINGS)}
            for _ in range(rng.randrange(6))
        ]
        rows.append(
            {
                "result_id": result_id * 2**53,
                "sql_key": sql_key,
                "dt": None if sql_key == "undated" and rng.random() < 0.2 else dt,
                "region": rng.choice(REGIONS),
                "metrics": rng.choice([entries] * 8 + [[*entries, None], None]),
            }
        )
    return rows


def _generate_sheet(
    rng: random.Random, sheet_index: int, spreadsheet_id: str, sheet_name: str
) -> list[dict]:
    """Generate one sheet's cells. Sheet 0 is blank, sheet 1 has no headers, and every third has headers past ZZ."""
    cells = {(1, 1): ""}
    first_col = 690 if sheet_index % 3 == 0 else rng.choice([9, 11, 14])
    if sheet_index >= 2:
        for col_no, day in enumerate(
            [*SHEET_DAYS[rng.randrange(5) :], *rng.sample(SHEET_DAYS, 4)], first_col
        ):
            date_header = rng.choice(HEADER_FORMATS).format(day)
            cells[2, col_no] = (
                date_header if rng.random() < 0.8 else rng.choice(NON_DATE_HEADERS)
            )
    report_metrics = [
        *(
            (report, metric)
            for report in (*REPORTS, "unknown", "", None)
            for metric in ("x", *METRICS)
        ),
        *[
            ("revenue", "interanl_payers"),
            ("revenue", "total_gross"),
            ("payers", "new_payers_gross"),
        ]
        * 6,
    ]
    for row_no in (
        [1, *range(3, 30), 255, 256, 5000, 9_999_999, *[2] * (sheet_index % 2)]
        if sheet_index
        else []
    ):
        (cells[row_no, 8], cells[row_no, 10]), cells[row_no, 9] = rng.choice(
            report_metrics
        ), rng.choice(REGIONS)
        for col_no in rng.sample(range(max(first_col, 11), first_col + 45), 8):
            cells[row_no, col_no] = rng.choice([*NUMERIC_STRINGS, "remark"])
    sheet_key = {"spreadsheet_id": spreadsheet_id, "sheet_name": sheet_name}
    return [
        sheet_key | {"row_no": row, "col_no": col, "cell_text": text}
        for (row, col), text in cells.items()
    ]


def _generate_requests(rng: random.Random, sheets: list[tuple[str, str]]) -> list[dict]:
    rows = []
    for request_id in range(120):
        spreadsheet_id, sheet_name = rng.choice([*sheets, ("wb-9", "report")])
        fields = {
            "sql_dir": rng.choice(["one", "one", "two", "two", "one/deep", "nowhere"]),
            "spreadsheet_id": spreadsheet_id,
            "sheet_name": sheet_name,
            "write_anchor": rng.choice(
                [1, 9, 11, 11, 20, 100, 702, 703, 0, "11", 11.0, True]
            ),
            "start_search_column": rng.choice(
                ["K2", "K2", "A2", "P02", "ZZ2", "K3", "K0", "k2", "K2\n", "AAA2"]
            ),
            "query_parameter_range": rng.choice(
                [*["H:J"] * 7, "Y:AA", "H:K", "J:H", "H5:J", ""]
            ),
        }
        body = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        body = rng.choice([*[body] * 16, body[:-3], f"{body} x", f"[{body}]", None])
        row = {
            "request_id": request_id,
            "received_at": datetime(2025, 6, rng.randint(1, 3)),
            "body": body,
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_report_files() -> list[dict]:
    from_clause = "FROM store_transaction t JOIN users_data USING (userid) WHERE t.datecreated >= DATE '2025-03-01'"
    sql_by_path = {
        "one/a.sql": f"""SELECT t.datecreated AS dt, locale AS region, count(*) AS x, min(status) AS y
                         {from_clause} GROUP BY ALL""",
        "one/deep/b.sql": "SELECT DATE '2025-03-01' AS dt, 'en' AS region, 1 AS x",
        "two/a.sql": f"""SELECT CAST(t.datecreated AS DATE) AS dt, '' AS region, sum(amountdollars) AS x
                         {from_clause} GROUP BY ALL;""",
        "two/b.sql": "SELECT datecreated AS dt, locale AS region, 1 AS x FROM missing_table",
        "two/undated.sql": "SELECT datecreated AS dt, 'en' AS region, amountbars AS x FROM goodie_transaction",
        "two/locked.sql": None,
        "one/b.sql": "SELECT datecreated AS dt, locale AS region, 1 AS x FROM users_data WHERE false",
        "one/timed.sql": None,
    }
    return [{"file_path": path, "file_text": sql} for path, sql in sql_by_path.items()]


def _generate_account_changes(rng: random.Random) -> list[dict]:
    timestamps = [datetime(2025, 6, day) for day in range(15, 20)]
    choices = {
        "userid": USERS,
        "locale": [*REGIONS, "ja"],
        "language": ["en", "ar", None],
        "country": ["SA", "FR", None],
        "terminated": [0, 0, 0, 1, None],
        "globalspenderrank": [None, 0, 11],
        "changed_at": [*timestamps, None],
        "dateloaded": timestamps,
    }
    rows = [
        {"change_id": change_id}
        | {column: rng.choice(choices[column]) for column in choices}
        for change_id in range(40)
    ]
    return rows + rng.sample(rows, 5)


def _generate_fetched_ranges(rng: random.Random) -> list[dict]:
    sheet_names = [
        *["report", "'report'"] * 3,
        "Report",
        "q2!draft",
        "'it''s'",
        "it''s",
        "'",
        "''",
        "",
        "' \n'",
    ]
    cell_ranges = (
        "A1 b2 C15:e17 A15:A16 D300:E5000 E4095 B:B d:E ZZZ9999999 A1:A9999999".split()
    )
    cell_ranges += ["A0", "B2:A2", "A2:A1", "A", "A1:B", "AAAA1", "A1\n"]
    rows = []
    for fetch_id in rng.sample(range(-200, 200), 300):
        cell_values = [
            rng.choices(["x", "y", " ", "", None], k=rng.randrange(5))
            for _ in range(rng.randrange(5))
        ]
        range_text = f"{rng.choice(sheet_names)}!{rng.choice(cell_ranges)}"
        rows.append(
            {
                "fetch_id": fetch_id,
                "spreadsheet_id": rng.choice([*["wb-1"] * 8, "", None]),
                "range_text": rng.choice([*[range_text] * 20, "A1", None]),
                "cell_values": rng.choice(
                    [*[cell_values] * 6, [None, *cell_values], None]
                ),
            }
        )
    return rows + rng.sample(rows, 30)
