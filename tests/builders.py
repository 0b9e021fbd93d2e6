"""Builders for test input rows. Columns that a test does not specify get neutral defaults."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources import schemas
from tallygrid.sources.tables import Tables

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
    "array<struct<metric:string,raw_text:string>>": pa.list_(
        pa.struct({"metric": "string", "raw_text": "string"})
    ),
}
_CONVERTERS = {"decimal(18,4)": Decimal, "timestamp_ntz": datetime.fromisoformat}
_LEDGER_ROW_DEFAULTS = {
    "transactionid": 1,
    "status": "COMPLETED",
    "dateloaded": "2025-01-01",
}


def checkout(userid, datecreated, amountdollars=5, **overrides) -> dict:
    fields = {
        "userid": userid,
        "datecreated": datecreated,
        "amountdollars": amountdollars,
    }
    return (
        _LEDGER_ROW_DEFAULTS
        | {"storename": "WEB", "productid": 1, "exttransactionid": "card"}
        | fields
        | overrides
    )


def booking(exttransactionid, totaldiamonds, **overrides) -> dict:
    return (
        _LEDGER_ROW_DEFAULTS
        | {"exttransactionid": exttransactionid, "totaldiamonds": totaldiamonds}
        | overrides
    )


def subscription(userid, datecreated, totaldiamonds, **overrides) -> dict:
    fields = {
        "userid": userid,
        "datecreated": datecreated,
        "totaldiamonds": totaldiamonds,
    }
    return _LEDGER_ROW_DEFAULTS | {"type": "BUY_GIFT_SUBSCRIPTION"} | fields | overrides


def gift(fromuserid, datecreated, level=0, **overrides) -> dict:
    fields = {
        "fromuserid": fromuserid,
        "datecreated": datecreated,
        "reserved_int_5": level,
    }
    return (
        _LEDGER_ROW_DEFAULTS | {"touserid": 99, "amountbars": 10} | fields | overrides
    )


def account(userid, **overrides) -> dict:
    return {
        "userid": userid,
        "locale": "en",
        "language": "en",
        "terminated": 0,
        "globalspenderrank": 0,
    } | overrides


def account_change(change_id, userid, changed_at="2025-06-16", **overrides) -> dict:
    return (
        account(userid)
        | {"change_id": change_id, "changed_at": changed_at, "dateloaded": "2025-06-16"}
        | overrides
    )


def result(result_id, sql_key, dt, region="en", **metrics) -> dict:
    entries = [{"metric": name, "raw_text": text} for name, text in metrics.items()]
    return {
        "result_id": result_id,
        "sql_key": sql_key,
        "dt": dt,
        "region": region,
        "metrics": entries,
    }


def sheet_row(row_no: int, first_col: int, *texts, sheet_name="report") -> list[dict]:
    row_key = {"spreadsheet_id": "wb", "sheet_name": sheet_name, "row_no": row_no}
    return [
        row_key | {"col_no": col_no, "cell_text": text}
        for col_no, text in enumerate(texts, first_col)
    ]


def to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in _CONVERTERS:
            values = [
                None if value is None else _CONVERTERS[data_type](str(value))
                for value in values
            ]
        return pa.array(values, ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in schemas.TABLE_SCHEMAS[table].items()
        }
    )


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write the given tables to ``data_dir`` and return its path. Omitted ledger and account tables are written empty."""
    for table, rows in (
        dict.fromkeys(schemas.WAREHOUSE_TABLES, ()) | rows_by_table
    ).items():
        write_rows(data_dir / f"{table}.parquet" / "first.parquet", table, rows)
    return str(data_dir)


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table, rows), schemas.get_schema_ddl(table)
    )


def make_tables(
    spark: SparkSession,
    checkouts=(),
    bookings=(),
    subscriptions=(),
    gifts=(),
    accounts=(),
) -> Tables:
    rows_by_table = dict(
        zip(
            schemas.WAREHOUSE_TABLES,
            (checkouts, bookings, subscriptions, gifts, accounts),
        )
    )
    return Tables.from_frames(
        {table: make_df(spark, table, rows_by_table[table]) for table in rows_by_table}
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns as sorted tuples, nulls first, with dates and timestamps as strings and decimals as floats."""
    selected = df.select(*(columns or df.columns)).toArrow()
    return sort_rows(
        zip(*[map(_normalize_value, column.to_pylist()) for column in selected.columns])
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value: object) -> object:
    if isinstance(value, date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value
